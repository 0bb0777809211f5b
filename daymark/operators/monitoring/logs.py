"""Queries over the service logs. Repeated log messages are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc
from pyspark.sql.types import StringType

from daymark.functions import json_text
from daymark.functions.columns import is_finite
from daymark.functions.text import extract_quoted_value
from daymark.operators.ordering import with_global_row_number, top

CALENDAR_SERVICES = ("holidays", "business-days")
QUERY_SERVICES = (*CALENDAR_SERVICES, "timezone")
FETCH_SERVICE = "fetcher"


def _filter_services(logs: DataFrame, *services: str) -> DataFrame:
    return logs.filter(col("service").isin(*services))


def _errors(logs: DataFrame) -> DataFrame:
    return logs.filter(col("message").contains("ERROR"))


def _count_lines_by(lines: DataFrame, group_col: str) -> DataFrame:
    return lines.groupBy(group_col).agg(count("*").alias("line_count"))


def _most_frequent_first(tiebreak_col: str) -> list:
    return [desc("line_count"), asc_nulls_last(tiebreak_col)]


def count_errors(logs: DataFrame) -> DataFrame:
    """Count query service error lines by error name, grouping unnamed errors under null."""
    lines = (
        json_text.with_parsed_json(
            _errors(_filter_services(logs, *QUERY_SERVICES)), "message", "parsed"
        )
        .select(json_text.get_json_field("parsed", "error.name").alias("name"))
        .select(json_text.strict_cast(col("name"), StringType()).alias("error_name"))
    )
    return with_global_row_number(
        _count_lines_by(lines, "error_name"),
        _most_frequent_first("error_name"),
        "error_rank",
    )


def count_countries(logs: DataFrame) -> DataFrame:
    """Count calendar service log lines by the first country in each message."""
    lines = _filter_services(logs, *CALENDAR_SERVICES).select(
        extract_quoted_value("message", "country").alias("country")
    )
    return with_global_row_number(
        _count_lines_by(lines, "country"),
        _most_frequent_first("country"),
        "country_rank",
    )


def find_top_api_keys(logs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the API keys that appear in the most log lines."""
    header = "x-api-key"
    lines = logs.filter(col("message").contains(header)).select(
        extract_quoted_value("message", header).alias("api_key")
    )
    return top(
        _count_lines_by(lines, "api_key").dropna(),
        _most_frequent_first("api_key"),
        limit,
        "key_rank",
    )


def find_slowest_requests(
    logs: DataFrame, threshold_ms: float = 1_000, limit: int = 100
) -> DataFrame:
    """Return the slowest query service requests that took longer than ``threshold_ms``."""
    slow = _filter_services(logs, *QUERY_SERVICES).filter(
        (col("duration_ms") > threshold_ms) & is_finite("duration_ms")
    )
    projected = slow.select("log_id", "ts", "service", "duration_ms", "message")
    return top(projected, [desc("duration_ms"), "log_id"], limit, "slow_rank")


def get_latest_errors(
    logs: DataFrame, service: str = FETCH_SERVICE, limit: int = 20
) -> DataFrame:
    """Return a service's most recent error lines."""
    errors = _errors(_filter_services(logs, service)).select("log_id", "ts", "message")
    return top(errors, [desc("ts"), desc("log_id")], limit, "recent_rank")
