"""Audit recorded calls against API keys, quotas and rate limits."""

from pyspark.sql import DataFrame, SparkSession

from daymark.operators.usage import quotas, rate_limits
from daymark.operators.usage.api_keys import identify_callers
from daymark.operators.usage.token_bucket import throttle_recorded_calls
from daymark.operators.usage.usage_plan import UsagePlan
from daymark.sources.tables import read_table


def daily_quota_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's daily and month-to-date call counts, and whether their tier's quota allows another call."""
    return quotas.compute_quota_status(read_table(spark, source, "usage_events"))


def call_authorization(spark: SparkSession, source: str) -> DataFrame:
    """Identify the caller of each recorded call, and check whether its API key and quota should have allowed it."""
    events, keys = (
        read_table(spark, source, table) for table in ("usage_events", "api_keys")
    )
    return quotas.enforce_quotas(identify_callers(events, keys))


def key_quota_audit(
    spark: SparkSession, source: str, limit: int = quotas.KEY_DAILY_LIMIT
) -> DataFrame:
    """Report each API key's daily usage against the usage plan's daily quota."""
    return quotas.compute_key_quota_usage(
        read_table(spark, source, "usage_events"), limit
    )


def tier_rate_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find the seconds in which a user exceeded their tier's rate limit."""
    return rate_limits.find_rate_limit_breaches(
        read_table(spark, source, "usage_events")
    )


def source_rate_audit(
    spark: SparkSession,
    source: str,
    limit: int = rate_limits.SOURCE_LIMIT,
    window_seconds: int = rate_limits.SOURCE_WINDOW_SECONDS,
) -> DataFrame:
    """Report each source address's peak load over a trailing window, and when it exceeded the limit."""
    return rate_limits.compute_peak_source_loads(
        read_table(spark, source, "usage_events"), limit, window_seconds
    )


def token_bucket_throttle(
    spark: SparkSession,
    source: str,
    rate: int = UsagePlan.rate,
    burst: int = UsagePlan.burst,
) -> DataFrame:
    """Determine whether the usage plan's token bucket would have throttled each recorded call."""
    return throttle_recorded_calls(
        read_table(spark, source, "usage_events"), UsagePlan(rate, burst)
    )


def concurrency_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compare each user's daily peak concurrency with their tier's limit."""
    return rate_limits.compute_peak_concurrency(
        read_table(spark, source, "usage_events")
    )
