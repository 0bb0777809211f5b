"""Saved queries over the service logs."""

from pyspark.sql import DataFrame, SparkSession

from daymark.operators.monitoring import logs
from daymark.sources.tables import read_table


def errors_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Count and rank the query services' error log lines by error name."""
    return logs.count_errors(read_table(spark, source, "log_lines"))


def requests_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Count and rank logged requests by the country in the log message."""
    return logs.count_countries(read_table(spark, source, "log_lines"))


def slow_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return the 100 slowest requests that took more than a second."""
    return logs.find_slowest_requests(read_table(spark, source, "log_lines"))


def top_api_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten API keys that appear in the most log lines."""
    return logs.find_top_api_keys(read_table(spark, source, "log_lines"))


def latest_fetch_errors(spark: SparkSession, source: str) -> DataFrame:
    """Return the source fetcher's 20 most recent error log lines."""
    return logs.get_latest_errors(read_table(spark, source, "log_lines"))
