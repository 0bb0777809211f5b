"""Stage, audit, seed and search the records that map locations to time zones."""

from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from daymark.functions.columns import (
    first_failed_check,
    first_match,
    null_to_false,
    alias_columns,
    null_to_zero,
    translate,
)
from daymark.functions.instants import HOUR
from daymark.functions.keys import country_key, key
from daymark.functions.places import country_code, country_name
from daymark.functions.text import empty_to_null
from daymark.operators.joins import lookup_join, salted_join
from daymark.operators.keyed import get_latest_per_key
from daymark.operators.requests import filter_by_kind
from daymark.operators.zones.offsets import (
    seasonal_offsets,
    utc_offset,
    with_offsets,
    build_zone_lookup,
)
from daymark.vocabulary import CURATED_COUNTRIES, FEDERAL_COUNTRY

ZONE_STORE = "zone_store"
ZONE_KEY = ["calendar_id", "country", "timezone"]
SEARCH_CRITERIA = ("timezone", "country", "city")

# For seeding without a time zone database: abbreviations by offset, and Australian cities that do not observe DST.
SEED_ABBREVIATIONS = {
    0: "GMT",
    3600: "CET",
    28800: "AWST",
    36000: "AEST",
    39600: "AEDT",
}
CITIES_WITHOUT_DST = ("Brisbane", "Perth")


def enrich_records(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Enrich records with their zone's actual offsets at ``as_of``, and set ``problem`` on invalid records.

    Offsets are computed once per zone rather than per record.
    """
    zones = with_offsets(
        build_zone_lookup(feed.sparkSession, abbreviated_at=as_of), lit(as_of)
    )
    checks = {
        "unknown_zone": col("rules_id").isNotNull(),
        "no_country": col("country").isNotNull(),
    }
    derived_columns = {
        "country_name": coalesce(country_name("country", CURATED_COUNTRIES), "country"),
        "utc_offset_hours": col("utc_offset") / HOUR,
        "has_dst": col("is_dst_active"),
        "problem": first_failed_check(checks),
    }
    return (
        feed.join(zones, "timezone", "left")
        .withColumns(derived_columns)
        .drop("rules_id")
    )


def build_zone_items(records: DataFrame) -> DataFrame:
    """Build keyed zone table items from the latest record for each calendar, country and zone."""
    key_columns = {"pk": country_key("country"), "sk": key("TIMEZONE", "timezone")}
    return get_latest_per_key(records, ZONE_KEY, ["record_id"]).withColumns(key_columns)


def build_seed_items(feed: DataFrame) -> DataFrame:
    """Build zone items for an initial load, using the publisher's stated offsets without verifying them."""
    offset = col("stated_offset")
    is_dst_exempt = (col("country") == FEDERAL_COUNTRY) & col("city").isin(
        *CITIES_WITHOUT_DST
    )
    derived_columns = {
        "utc_offset": offset,
        "utc_offset_hours": offset / HOUR,
        "timezone_abbr": translate(offset, SEED_ABBREVIATIONS, "UTC"),
        "dst_offset": when(offset > 0, HOUR).otherwise(0),
        "has_dst": ~null_to_false(is_dst_exempt),
    }
    items = build_zone_items(
        feed.dropna(subset=["timezone", "country", "stated_offset"]).drop("state_code")
    )
    return items.select(
        *ZONE_KEY, "record_id", "pk", "sk", "city", *alias_columns(derived_columns)
    )


def audit_offsets(feed: DataFrame, year: int) -> DataFrame:
    """Compare each record's stated offset with its zone's standard and summer (DST) offsets for the given year."""
    offsets = seasonal_offsets(lit(year))
    zones = build_zone_lookup(feed.sparkSession).select(
        "timezone",
        least(*offsets).alias("standard_offset"),
        greatest(*offsets).alias("summer_offset"),
    )
    stated_offset = col("stated_offset")
    standard_offset = col("standard_offset")
    summer_offset = col("summer_offset")
    verdict = first_match(
        [
            (standard_offset.isNull(), "unknown_zone"),
            (stated_offset.isNull(), "missing"),
            (stated_offset == standard_offset, "standard"),
            (stated_offset == summer_offset, "summer"),
        ],
        "wrong",
    )
    return feed.join(zones, "timezone", "left").select(
        "record_id",
        verdict.alias("verdict"),
        standard_offset,
        summer_offset,
        (standard_offset != summer_offset).alias("observes_dst"),
    )


def search_records(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per search and matching record, with the UTC offset at request time.

    A search with no matches returns one row with null record columns. All three criteria are optional.
    Each record is indexed under up to eight join keys, with an empty string as the wildcard, so matching
    is an equi-join and a search never scans records it does not return.
    """
    criteria = {
        name: country_code(name) if name == "country" else col(name)
        for name in SEARCH_CRITERIA
    }
    searches = filter_by_kind(requests, "zone_search").select(
        "request_id",
        "ts",
        "calendar_id",
        *(
            coalesce(value, lit("")).alias(f"_{name}")
            for name, value in criteria.items()
        ),
    )
    join_keys = ["calendar_id", *(f"_{name}" for name in SEARCH_CRITERIA)]
    key_options = (
        [value.alias(f"_{name}") for value in (empty_to_null(name), lit(""))]
        for name in SEARCH_CRITERIA
    )
    search_index = (
        feed.filter(col("country").isNotNull())
        .join(build_zone_lookup(feed.sparkSession), "timezone")
        .select(
            "*",
            inline(
                array(*(struct(*combination) for combination in product(*key_options)))
            ),
        )
        .select(*join_keys, "record_id", *SEARCH_CRITERIA, "rules_id")
        .dropna(subset=join_keys)
    )
    index_with_counts = lookup_join(
        search_index, search_index.groupBy(join_keys).count(), join_keys
    )
    return salted_join(
        searches, index_with_counts, join_keys, "request_id", "record_id"
    ).select(
        "request_id",
        "record_id",
        null_to_zero("count").alias("match_count"),
        *SEARCH_CRITERIA,
        utc_offset(col("ts")).alias("utc_offset"),
    )
