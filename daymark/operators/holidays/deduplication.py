"""Deduplicate stored holidays by merging each duplicate group into one item that covers all its regions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, struct, when

from daymark.functions.columns import null_to_false, null_to_zero
from daymark.functions.keys import holiday_key
from daymark.functions.places import is_nationwide, nationwide_regions, state_count
from daymark.operators.holidays.items import ITEM_KEY, aggregate_item_groups, is_holiday
from daymark.operators.joins import lookup_join
from daymark.operators.keyed import Edits
from daymark.operators.tallies import sum_by_key
from daymark.vocabulary import MIN_STATES_FOR_NATIONAL

DEDUP_KEY = ["calendar_id", "pk", "holiday_date", "holiday_name"]


def find_duplicates(store: DataFrame) -> DataFrame:
    """Return the holidays that are duplicated within a partition, with their counts."""
    counts = (
        store.filter(is_holiday()).groupBy(DEDUP_KEY).agg(count("*").alias("instances"))
    )
    return counts.filter(col("instances") > 1)


def plan_merges(items: DataFrame, run_id: str) -> DataFrame:
    """Build the merged item for each duplicate group, with the group's size as ``merged_from``.

    ``items`` must contain complete table partitions. A merge is ``blocked`` if its new key collides with
    another merge or with a different holiday, since applying it would overwrite one of them.
    """
    regions_covered = col("regions_covered")
    is_national = is_nationwide(regions_covered) | (
        state_count(regions_covered) >= MIN_STATES_FOR_NATIONAL
    )
    holiday = struct("holiday_date", "holiday_name")
    has_key_collision = count("*").over(Window.partitionBy(*ITEM_KEY)) > 1
    return (
        aggregate_item_groups(items.filter(is_holiday()), DEDUP_KEY)
        .filter(col("item_count") > 1)
        .select("first.*", col("item_count").alias("merged_from"), regions_covered)
        .withColumn(
            "regions",
            when(is_national, nationwide_regions()).otherwise(regions_covered),
        )
        .withColumns(
            {
                "sk": holiday_key("holiday_date", "holiday_name", "regions"),
                "item_version": null_to_zero("item_version") + 1,
                "etl_run_id": lit(run_id),
            }
        )
        .join(items.select(*ITEM_KEY, holiday.alias("_occupant")), ITEM_KEY, "left")
        .withColumn(
            "blocked", has_key_collision | null_to_false(col("_occupant") != holiday)
        )
        .select(*items.columns, "merged_from", "blocked")
    )


def build_merge_edits(items: DataFrame, merges: DataFrame) -> Edits:
    """Build edits that upsert the unblocked merged items and delete the duplicates they replace."""
    merged_items = merges.filter(~col("blocked"))
    return Edits(
        merged_items,
        lookup_join(items, merged_items.select(DEDUP_KEY), DEDUP_KEY, "left_semi"),
    )


def build_merge_report(items: DataFrame, merges: DataFrame) -> DataFrame:
    """Compute deduplication metrics per calendar. Duplicate counts exclude the first item of each group."""
    duplicate_count = col("merged_from") - 1
    is_blocked = col("blocked")
    merge_metrics = {
        "duplicates_found": duplicate_count,
        "duplicates_removed": when(~is_blocked, duplicate_count),
        "consolidations": ~is_blocked,
        "groups_untouched": is_blocked,
    }
    return sum_by_key(
        ["calendar_id"], (items, {"items_processed": True}), (merges, merge_metrics)
    )
