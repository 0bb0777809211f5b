"""Deduplication of raw events into API calls, and column expressions for tiers and their limits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from daymark.functions.columns import ColumnOrName, column, alias_columns, translate
from daymark.functions.instants import MINUTE, period_number
from daymark.vocabulary import DEFAULT_TIER, TIERS


def deduplicate_calls(
    events: DataFrame, *columns: str, **derived_columns: Column
) -> DataFrame:
    """Return one row per call, with its ``event_id`` and the requested columns.

    Redelivered events are exact duplicates, so it is safe to project first, which reduces shuffle size.
    Duplicates within a task are removed map-side.
    """
    return events.select(
        "event_id", *columns, *alias_columns(derived_columns)
    ).distinct()


def drop_duplicate_rows(events: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, keeping all columns.

    Duplicates are rare, so map-side deduplication would save little and make each task buffer all of its
    decompressed input. Repartitioning first lets each task sort one shuffle partition without a hash table.
    """
    row_number = F.row_number().over(
        Window.partitionBy(events.columns).orderBy("event_id")
    )
    return (
        events.repartition("event_id")
        .withColumn("_copy_no", row_number)
        .filter("_copy_no = 1")
        .drop("_copy_no")
    )


def arrival_minute() -> Column:
    """Return the minute in which a call was first received, which is the same for all of its duplicates."""
    return period_number("received_at", MINUTE)


def reported_tier(tier: ColumnOrName = "tier") -> Column:
    """Return the recorded tier for reporting. Only nulls fall back to the default tier."""
    return coalesce(tier, lit(DEFAULT_TIER))


def enforced_tier(tier: ColumnOrName = "tier") -> Column:
    """Return the tier whose limits apply. Null and unknown values fall back to the default tier."""
    return when(column(tier).isin(*TIERS), column(tier)).otherwise(DEFAULT_TIER)


def tier_limit(limit_name: str) -> Column:
    """Look up a limit, by its ``Tier`` field name, for the row's enforced ``tier``."""
    return translate(
        "tier", {name: getattr(tier, limit_name) for name, tier in TIERS.items()}
    )


def is_server_error() -> Column:
    """Return whether the call has a 5xx status code."""
    return col("status_code").between(500, 599)
