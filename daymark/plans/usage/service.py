"""Endpoint traffic, latency and service level reports."""

from pyspark.sql import DataFrame, SparkSession

from daymark.operators.usage import latency, metering
from daymark.sources.tables import read_table


def endpoint_traffic(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate calls, errors and mean latency per endpoint in five-minute windows."""
    return metering.aggregate_traffic_by_period(
        read_table(spark, source, "usage_events")
    )


def endpoint_tier_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Count requests, successes and errors per endpoint and tier."""
    return metering.count_outcomes_by_tier(read_table(spark, source, "usage_events"))


def latency_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the minimum, maximum, mean and exact percentiles of latency per endpoint."""
    return latency.compute_endpoint_latency(read_table(spark, source, "usage_events"))


def latency_percentiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate latency percentiles per endpoint and day, for dashboards."""
    return latency.estimate_percentiles(read_table(spark, source, "usage_events"))


def latency_cache_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much caching reduces mean and p99 latency for each endpoint."""
    return latency.compute_cache_effect(read_table(spark, source, "usage_events"))


def latency_p99_alarm(
    spark: SparkSession, source: str, threshold_ms: int = latency.ALARM_MS
) -> DataFrame:
    """Compute p99 latency per five-minute window, and flag an alarm after three consecutive threshold breaches."""
    return latency.evaluate_p99_alarm(
        read_table(spark, source, "usage_events"), threshold_ms
    )


def service_level_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each endpoint's daily availability and p99 latency against its targets."""
    return latency.compute_service_levels(read_table(spark, source, "usage_events"))
