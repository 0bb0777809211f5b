"""Usage items, their retention, and totals by user, tier and endpoint. Days and months are UTC."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    dayofmonth,
    dense_rank,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lead,
    lit,
    sequence,
    timestamp_millis,
    trunc,
    unix_millis,
    unix_seconds,
    when,
)

from daymark.functions.columns import bit_mask, null_to_zero, percentage
from daymark.functions.instants import (
    DAY,
    FIVE_MINUTES,
    format_iso_millis,
    period_start,
    to_utc_date,
)
from daymark.functions.keys import key
from daymark.operators.tallies import sum_by_key
from daymark.operators.usage.calls import (
    deduplicate_calls,
    is_server_error,
    reported_tier,
    drop_duplicate_rows,
)

RETENTION_DAYS = 90
ACTIVE_USER_DAYS = 30

# HyperLogLog sketches with 2^14 registers have a standard error below 1% and use at most 16 KB each.
_SKETCH_PRECISION = 14


def usage_items(events: DataFrame, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Build one item per user and millisecond from the last call received. ``calls`` counts the key's distinct calls.

    A single shuffle, range-partitioned by time, co-locates duplicates and key collisions and clusters rows by day.
    """
    detail_columns = [
        "endpoint",
        "http_method",
        "status_code",
        "response_ms",
        "bytes_sent",
        "api_key",
    ]
    item_key = ["ts", "user_id"]
    call_columns = ["received_at", "event_id", "tier", *detail_columns]
    keyed_events = events.select(
        timestamp_millis(unix_millis("ts")).alias("ts"), "user_id", *call_columns
    )
    # Duplicates share a dense rank, so the rank of a key's last row is its distinct call count.
    window = Window.partitionBy(item_key).orderBy(call_columns)
    window_columns = {
        "calls": dense_rank().over(window).cast("bigint"),
        "_next": lead(lit(1)).over(window),
    }
    latest_calls = (
        keyed_events.repartitionByRange(*item_key)
        .withColumns(window_columns)
        .filter(isnull("_next"))
    )
    return latest_calls.select(
        key("USER", "user_id").alias("pk"),
        key("USAGE", format_iso_millis("ts")).alias("sk"),
        "user_id",
        "event_id",
        *detail_columns,
        reported_tier().alias("tier"),
        key("DATE", to_utc_date("ts")).alias("date_pk"),
        key("TIER", reported_tier()).alias("tier_pk"),
        (unix_seconds("ts") + retention_days * DAY).alias("expires_epoch"),
        "calls",
        to_utc_date("ts").alias("usage_day"),
    )


def has_expired(as_of: datetime) -> Column:
    """Return whether an item has expired, as a simple comparison that enables data skipping."""
    return col("expires_epoch") <= math.floor(as_of.timestamp())


def build_maintenance_report(
    before: DataFrame, loaded: DataFrame, inserted: DataFrame, after: DataFrame
) -> DataFrame:
    """Summarise a run's changes to the table per day. ``inserted`` is the subset of ``loaded`` with new keys."""
    counts = sum_by_key(
        ["usage_day"],
        (loaded, {"calls_loaded": col("calls"), "items_loaded": True}),
        (before, {"items_before": True}),
        (inserted, {"inserted": True}),
        (after, {"items_after": True, "bytes_after": col("bytes_sent")}),
    )
    replaced = (col("items_loaded") - col("inserted")).alias("replaced")
    expired = (col("items_before") + col("inserted") - col("items_after")).alias(
        "expired"
    )
    return counts.select(
        "usage_day",
        "calls_loaded",
        "items_before",
        "inserted",
        replaced,
        expired,
        "items_after",
        "bytes_after",
    )


def is_retained(as_of: datetime, retention_days: int = RETENTION_DAYS) -> Column:
    """Return whether a call is within the retention period, as a simple comparison that enables predicate pushdown."""
    return col("ts") > lit(as_of - timedelta(days=retention_days))


def build_retention_report(
    retained_calls: DataFrame, expired_events: DataFrame
) -> DataFrame:
    """Count retained and expired calls per day."""
    retained = col("kept")
    calls = retained_calls.select("ts", lit(True).alias("kept")).union(
        drop_duplicate_rows(expired_events.select("event_id", "ts")).select(
            "ts", lit(False)
        )
    )
    return calls.groupBy(to_utc_date("ts").alias("usage_day")).agg(
        count_if(retained).alias("kept_calls"),
        count_if(~retained).alias("expired_calls"),
        F.min(when(retained, col("ts"))).alias("oldest_kept"),
    )


def compute_monthly_totals(events: DataFrame) -> DataFrame:
    """Compute calls, bytes and active days per user and month. Active days are counted with a bitmask."""
    return (
        deduplicate_calls(events, "user_id", "bytes_sent", day=to_utc_date("ts"))
        .groupBy("user_id", trunc("day", "month").alias("month_start"))
        .agg(
            count("*").alias("calls"),
            null_to_zero(F.sum("bytes_sent")).alias("total_bytes"),
            bit_count(bit_or(bit_mask(dayofmonth("day") - 1))).alias("active_days"),
        )
    )


def compute_tier_totals(events: DataFrame) -> DataFrame:
    """Compute calls, bytes and exact distinct counts of endpoints and users per tier and day."""
    return (
        deduplicate_calls(
            events,
            "user_id",
            "endpoint",
            "bytes_sent",
            tier=reported_tier(),
            usage_day=to_utc_date("ts"),
        )
        .groupBy("tier", "usage_day", "user_id", "endpoint")
        .agg(count("*").alias("calls"), F.sum("bytes_sent").alias("bytes"))
        .groupBy("tier", "usage_day")
        .agg(
            F.sum("calls").alias("api_calls"),
            null_to_zero(F.sum("bytes")).alias("data_transfer"),
            count_distinct("endpoint").alias("unique_endpoints"),
            count_distinct("user_id").alias("unique_users"),
        )
    )


def estimate_active_users(
    events: DataFrame, lookback_days: int = ACTIVE_USER_DAYS
) -> DataFrame:
    """Estimate distinct users per tier for each day and its trailing ``lookback_days`` using HyperLogLog.

    Events are scanned once into one sketch per tier and day, and those sketches are merged for the trailing count.
    Duplicate rows do not affect a sketch, so individual calls are never shuffled.
    """
    is_current_day = col("_age") == 0
    return (
        events.groupBy(reported_tier().alias("tier"), to_utc_date("ts").alias("_day"))
        .agg(hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("_users"))
        .withColumn("_age", explode(sequence(lit(0), lit(lookback_days - 1))))
        .groupBy("tier", date_add("_day", "_age").alias("usage_day"))
        .agg(
            F.max(when(is_current_day, hll_sketch_estimate("_users"))).alias(
                "daily_users"
            ),
            hll_sketch_estimate(hll_union_agg("_users")).alias(
                f"users_{lookback_days}d"
            ),
        )
        .filter(col("daily_users").isNotNull())
    )


def aggregate_traffic_by_period(
    events: DataFrame, period_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Aggregate calls, client errors, server errors and mean latency per endpoint and period."""
    return (
        deduplicate_calls(events, "endpoint", "status_code", "response_ms", "ts")
        .withColumn("period_start", period_start("ts", period_seconds))
        .groupBy("endpoint", "period_start")
        .agg(
            count("*").alias("calls"),
            count_if(col("status_code").between(400, 499)).alias("client_errors"),
            count_if(is_server_error()).alias("server_errors"),
            avg("response_ms").alias("avg_ms"),
        )
    )


def count_outcomes_by_tier(events: DataFrame) -> DataFrame:
    """Count requests, successes and errors per endpoint and tier."""
    return (
        deduplicate_calls(
            events, "endpoint", tier=reported_tier(), failed=col("status_code") >= 400
        )
        .groupBy("endpoint", "tier")
        .agg(
            count("*").alias("requests"),
            count_if(~col("failed")).alias("successes"),
            count_if("failed").alias("errors"),
        )
        .withColumn("error_rate", percentage("errors", "requests"))
    )
