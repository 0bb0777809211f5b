"""Latency statistics, service-level objectives (SLOs) and latency alarms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, try_divide, when

from daymark.functions.columns import alias_columns, null_to_zero, percentage, translate
from daymark.functions.instants import (
    FIVE_MINUTES,
    period_number,
    start_of_period,
    to_utc_date,
)
from daymark.operators.monitoring.alarms import with_sustained_breach
from daymark.operators.percentiles import compute_exact_statistics
from daymark.operators.usage.calls import deduplicate_calls

PERCENTILES = (50, 90, 99)

# SLO targets: p99 latency in milliseconds per endpoint, and availability in basis points.
LATENCY_TARGETS = {"/holidays": 50, "/business-days": 100, "/timezones": 30}
AVAILABILITY_TARGET = 9_995

# The alarm fires when p99 latency is at or above this threshold for this many consecutive periods.
ALARM_MS = 1_000
ALARM_PERIODS = 3

# Approximate percentiles have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 5_000


def _filter_timed_calls(events: DataFrame) -> DataFrame:
    return events.filter(col("response_ms").isNotNull())


def compute_endpoint_latency(events: DataFrame) -> DataFrame:
    """Compute the exact min, max, mean and percentiles of latency per endpoint."""
    calls = deduplicate_calls(_filter_timed_calls(events), "endpoint", "response_ms")
    statistics = compute_exact_statistics(
        calls, ["endpoint"], "response_ms", PERCENTILES
    )
    return statistics.withColumnsRenamed(
        {name: f"{name}_ms" for name in statistics.columns[2:]}
    )


def compute_cache_effect(events: DataFrame) -> DataFrame:
    """Compare mean and p99 latency of direct and cached calls per endpoint, including the percentage reduction."""
    comparable_events = _filter_timed_calls(events).filter(
        col("from_cache").isNotNull()
    )
    calls = deduplicate_calls(
        comparable_events, "endpoint", "from_cache", "response_ms"
    )
    segments = {"direct": ~col("from_cache"), "cached": col("from_cache")}

    def pivot_metric(segment: str, metric: str) -> Column:
        return F.max(when(segments[segment], col(metric)))

    columns = {
        f"{segment}_calls": null_to_zero(pivot_metric(segment, "samples"))
        for segment in segments
    }
    columns |= {
        f"{segment}_{metric}": pivot_metric(segment, metric)
        for metric in ("avg", "p99")
        for segment in segments
    }
    reductions = {
        f"{metric}_reduction": (1 - try_divide(f"cached_{metric}", f"direct_{metric}"))
        * 100
        for metric in ("avg", "p99")
    }
    statistics = compute_exact_statistics(
        calls, ["endpoint", "from_cache"], "response_ms", [99]
    )
    return (
        statistics.groupBy("endpoint")
        .agg(*alias_columns(columns))
        .withColumns(reductions)
    )


def evaluate_p99_alarm(
    events: DataFrame, threshold_ms: int = ALARM_MS, periods: int = ALARM_PERIODS
) -> DataFrame:
    """Compute overall p99 latency per five-minute period and flag an alarm after ``periods`` consecutive breaches."""
    calls = deduplicate_calls(
        _filter_timed_calls(events),
        "response_ms",
        period=period_number("ts", FIVE_MINUTES),
    )
    stats = compute_exact_statistics(calls, ["period"], "response_ms", [99]).withColumn(
        "breaching", col("p99") >= threshold_ms
    )
    return with_sustained_breach(stats, [], periods).select(
        start_of_period(col("period"), FIVE_MINUTES).alias("period_start"),
        "samples",
        col("p99").alias("p99_ms"),
        "breaching",
        "in_alarm",
    )


def compute_service_levels(events: DataFrame) -> DataFrame:
    """Compare each endpoint's daily availability and p99 latency against its SLO targets."""
    calls = deduplicate_calls(
        events,
        "endpoint",
        "response_ms",
        up=col("status_code") < 500,
        usage_day=to_utc_date("ts"),
    )
    counters = {"calls": lit(True), "available": col("up")}
    target_ms = translate("endpoint", LATENCY_TARGETS)
    return compute_exact_statistics(
        calls, ["endpoint", "usage_day"], "response_ms", [99], counters
    ).select(
        "endpoint",
        "usage_day",
        "calls",
        percentage("available", "calls").alias("availability"),
        (col("available") * 10_000 >= col("calls") * AVAILABILITY_TARGET).alias(
            "availability_met"
        ),
        col("p99").alias("p99_ms"),
        target_ms.alias("target_ms"),
        (col("p99") < target_ms).alias("latency_met"),
    )


def estimate_percentiles(events: DataFrame) -> DataFrame:
    """Estimate percentiles per endpoint and day using mergeable sketches, whose size is independent of the values."""
    estimates = percentile_approx(
        "response_ms",
        [percentile / 100 for percentile in PERCENTILES],
        _SKETCH_ACCURACY,
    )
    return (
        deduplicate_calls(
            _filter_timed_calls(events),
            "endpoint",
            "response_ms",
            usage_day=to_utc_date("ts"),
        )
        .groupBy("endpoint", "usage_day")
        .agg(
            count("*").alias("samples"),
            *(
                estimates[index].alias(f"p{p}_ms")
                for index, p in enumerate(PERCENTILES)
            ),
        )
    )
