"""Find the matching holidays for a batch of search requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    explode,
    lit,
    regexp_extract,
    when,
)

from daymark.functions.keys import month_prefix, year_key
from daymark.functions.places import applies_everywhere, nationwide_regions
from daymark.operators.holidays.items import PARTITION_KEY, with_derived_attributes
from daymark.operators.joins import SkewedKeys
from daymark.operators.keyed import build_key_filter
from daymark.operators.pages import PageBoundaries

SUMMARY_COLUMNS = ["holiday_date", "holiday_name", "holiday_type", "is_weekend"]
FULL_RECORD_COLUMNS = [
    *SUMMARY_COLUMNS,
    "day_of_week",
    "country",
    "country_name",
    "regions",
    "is_fixed",
]

# Columns that identify a query. An unset filter is an empty string (wildcard), so every column can be a join key.
_QUERY_KEY = [*PARTITION_KEY, "_month", "_type", "_region"]
_INDEX_KEY = [*PARTITION_KEY, "_month", "_type", "_filed_under"]


def _explode_with_wildcard(values: Column) -> Column:
    """Explode an array into one row per distinct non-null value, plus one for the wildcard."""
    return explode(array_union(array_compact(values), lit([""])))


def _build_search_index(items: DataFrame) -> DataFrame:
    """Explode each item into one row per index key that matches it: 4 * (region count + 1) rows."""
    month = regexp_extract("sk", "^HOLIDAY#[0-9]+-[0-9]{2}", 0)
    regions = when(applies_everywhere("regions"), nationwide_regions()).otherwise(
        col("regions")
    )
    return (
        items.withColumn("_month", _explode_with_wildcard(array(month)))
        .withColumn("_type", _explode_with_wildcard(array("holiday_type")))
        .withColumn("_filed_under", _explode_with_wildcard(regions))
    )


def find_holidays(
    requests: DataFrame, store: DataFrame, full_record: bool = False
) -> DataFrame:
    """Return each accepted request's matching items, numbered in key order, or one placeholder row if none match.

    Many requests share a query, so each distinct query is matched, sorted and counted once, and the results
    are joined back to the requests. Queries are equi-joined to the search index, so non-matching pairs are never
    compared. No intermediate results are materialized. A single count of requests and items detects skewed
    calendar years; their keys are salted for both joins, and their items are sorted page by page.
    """
    output_columns = FULL_RECORD_COLUMNS if full_record else SUMMARY_COLUMNS
    queries = requests.select(
        "request_id",
        "calendar_id",
        year_key("country", "year_no").alias("pk"),
        month_prefix("year_no", "month_no").alias("_month"),
        col("holiday_type").alias("_type"),
        col("region_code").alias("_region"),
    ).fillna("")
    # An item is indexed either as nationwide or under its own regions, so probing both yields no duplicates.
    probe_regions = when(col("_region") == "", lit([""])).otherwise(
        array_union(array("_region"), nationwide_regions())
    )
    probes = queries.withColumn("_filed_under", explode(probe_regions))
    items = build_key_filter(queries, PARTITION_KEY)(store)
    search_index = _build_search_index(with_derived_attributes(items)).select(
        *_INDEX_KEY, "sk", *output_columns
    )
    skewed_keys = SkewedKeys.of(queries, items, PARTITION_KEY)
    salts = skewed_keys.salts(probes, search_index, _INDEX_KEY)
    # Spark estimates the index at its pre-explode size; the hint prevents a broadcast based on that underestimate.
    distinct_probes = probes.drop("request_id").distinct().hint("shuffle_hash")
    matches = salts.join(distinct_probes, search_index, "_region", "sk", "left")
    numbered_matches = PageBoundaries.of(skewed_keys, items, "sk").number(
        matches, _QUERY_KEY, "seq_no", size="match_count"
    )
    # The left join leaves a placeholder row per unmatched probe. A query with no matches keeps the one for its own region.
    query_results = numbered_matches.filter(
        "seq_no > 0 or (match_count = 0 and _filed_under = _region)"
    )
    request_results = salts.join(
        probes, query_results, "request_id", "seq_no", "inner", also=["_region"]
    )
    return request_results.select(
        "request_id", "seq_no", "match_count", *output_columns
    )
