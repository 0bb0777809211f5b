"""Consolidate the unified feed's per-state lines into holidays and merge them with version checks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    upper,
    when,
    year,
)

from daymark.functions.columns import first_match, null_to_false, translate
from daymark.functions.dates import day_name, is_weekend
from daymark.functions.keys import holiday_key, year_key
from daymark.functions.places import nationwide_regions, state_count
from daymark.operators.holidays.items import (
    ITEM_KEY,
    PARTITION_KEY,
    with_derived_attributes,
)
from daymark.operators.keyed import get_latest_per_key, build_key_filter
from daymark.operators.tallies import sum_by_key
from daymark.session import materialize
from daymark.sources.documents import fetch_failure_reason
from daymark.vocabulary import (
    FEDERAL_COUNTRY,
    NATIONAL_HOLIDAYS,
    MIN_STATES_FOR_NATIONAL,
    NATIONWIDE,
    STATES,
)

# Maps the feed's alternative spellings to canonical holiday names.
NAME_ALIASES = {
    "ANZAC Day": "Anzac Day",
    "New Years Day": "New Year's Day",
    "Australia Day Holiday": "Australia Day",
    "Christmas Day Holiday": "Christmas Day",
    "Boxing Day Holiday": "Boxing Day",
}

# Jurisdictions that mean the whole country.
NATIONAL_JURISDICTIONS = ("NAT", "NATIONAL", "FEDERAL", "COMMONWEALTH", "ALL")

# The holidays that this feed treats as national once enough states list them.
FEED_NATIONAL_HOLIDAYS = (*NATIONAL_HOLIDAYS, "Queen's Birthday")

# Maps each merge outcome to the run counter it increments.
OUTCOME_COUNTERS = {
    "new": "new_records",
    "updated": "updated_records",
    "unchanged": "duplicates_found",
    "conflict": "duplicates_prevented",
}


def _infer_region() -> Column:
    """Derive the region from the jurisdiction, falling back to the holiday name and source URL."""
    jurisdiction = upper("jurisdiction")
    name = col("holiday_name")
    return first_match(
        [
            (jurisdiction.isin(*STATES), jurisdiction),
            (jurisdiction.isin(*NATIONAL_JURISDICTIONS), NATIONWIDE),
            (name.contains("Melbourne Cup"), "VIC"),
            (name.contains("Bank Holiday") & col("url").contains("NSW"), "NSW"),
        ],
        NATIONWIDE,
    )


def normalise_lines(lines: DataFrame) -> DataFrame:
    """Map each feed line to its canonical holiday name and region code."""
    return lines.select(
        "file_id",
        "line_no",
        "calendar_id",
        "holiday_date",
        translate("holiday_name", NAME_ALIASES, col("holiday_name")).alias(
            "holiday_name"
        ),
        _infer_region().alias("region_code"),
    )


def consolidate_lines(
    lines: DataFrame, national_names: Sequence[str] = FEED_NATIONAL_HOLIDAYS
) -> DataFrame:
    """Collect the regions per calendar, date and name. National holidays listed by enough states become nationwide."""
    is_national = col("holiday_name").isin(*national_names) & (
        col("state_count") >= MIN_STATES_FOR_NATIONAL
    )
    return (
        lines.groupBy("calendar_id", "holiday_date", "holiday_name")
        .agg(
            sort_array(collect_set("region_code")).alias("regions"),
            state_count(collect_set("region_code")).alias("state_count"),
            count("*").alias("feed_rows"),
        )
        .withColumns(
            {
                "regions": when(is_national, nationwide_regions()).otherwise(
                    col("regions")
                ),
                "day_of_week": day_name("holiday_date"),
                "is_weekend": is_weekend("holiday_date"),
            }
        )
    )


def build_unified_items(
    holidays: DataFrame, run_id: str, run_time: datetime
) -> DataFrame:
    """Convert consolidated holidays to table items tagged with the run's id and timestamp."""
    attributes = {
        "pk": year_key(lit(FEDERAL_COUNTRY), year("holiday_date")),
        "sk": holiday_key("holiday_date", "holiday_name", "regions"),
        "country": lit(FEDERAL_COUNTRY),
        "holiday_type": lit("public"),
        "is_fixed": lit(True),
        "data_source": lit("unified"),
        "etl_run_id": lit(run_id),
        "last_updated": lit(run_time),
    }
    return with_derived_attributes(holidays.withColumns(attributes))


def plan_versioned_merge(items: DataFrame, store: DataFrame) -> DataFrame:
    """Determine each item's merge ``outcome`` and new version. The items' regions must be sorted.

    Items are matched on partition, date, name and regions rather than on the item key. An item is
    ``unchanged`` if its match has the same values, ``updated`` if the match is versioned and has the
    same key, and ``new`` if it has no match and its key is unused. Anything else would overwrite data
    that was never compared, and is a ``conflict``. Only new and updated items should be written.
    """
    items = materialize(items, "incoming-items")
    store = build_key_filter(items, PARTITION_KEY)(store)
    natural_key = [*PARTITION_KEY, "holiday_date", "holiday_name", "regions"]
    payload = struct("holiday_type", "is_fixed", "regions")
    candidates = store.select(
        *natural_key[:-1],
        sort_array("regions").alias("regions"),
        struct("sk", "item_version", "etl_run_id", payload.alias("says")).alias(
            "_match"
        ),
    )
    match = col("_match")
    is_unmatched = match.isNull()
    # Names that differ only in spaces and underscores collide on one key, which goes to the name that sorts first.
    min_name = F.min(when(is_unmatched, col("holiday_name"))).over(
        Window.partitionBy(*ITEM_KEY)
    )
    outcome = first_match(
        [
            (
                is_unmatched
                & ~null_to_false(col("_key_taken"))
                & (col("holiday_name") == min_name),
                "new",
            ),
            (match["says"].eqNullSafe(payload), "unchanged"),
            ((match["sk"] == col("sk")) & match["item_version"].isNotNull(), "updated"),
        ],
        "conflict",
    )
    return (
        items.join(
            get_latest_per_key(candidates, natural_key, [match["sk"]]),
            natural_key,
            "left",
        )
        .join(store.select(*ITEM_KEY, lit(True).alias("_key_taken")), ITEM_KEY, "left")
        .withColumn("outcome", outcome)
        .withColumn(
            "item_version",
            translate("outcome", {"new": 1, "updated": match["item_version"] + 1}),
        )
        .withColumn(
            "previous_etl_run_id",
            translate("outcome", {"updated": match["etl_run_id"]}),
        )
        .drop("_match", "_key_taken")
    )


def select_items_to_write(plan: DataFrame) -> DataFrame:
    """Return the new and updated items of a merge plan."""
    return plan.filter(col("outcome").isin("new", "updated"))


def compute_run_counters(
    sources: DataFrame, plan: DataFrame, store: DataFrame
) -> DataFrame:
    """Compute the seven load counters for each calendar with a source or items. Failed sources count as errors."""
    outcome_flags = {
        counter: col("outcome") == outcome
        for outcome, counter in OUTCOME_COUNTERS.items()
    }
    return sum_by_key(
        ["calendar_id"],
        (plan, {"extracted": col("feed_rows"), "transformed": True, **outcome_flags}),
        (sources, {"errors": fetch_failure_reason().isNotNull()}),
        (store, {}),
    )
