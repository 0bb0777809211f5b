"""Validate and process holiday and business-day API requests in batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.operators import requests
from daymark.operators.calendars import business_days
from daymark.operators.calendars.search import find_holidays
from daymark.operators.holidays.items import STORE
from daymark.operators.keyed import build_key_filter
from daymark.plans.runs import REPORTING_TIME, Run
from daymark.session import run_in_parallel
from daymark.sources.tables import read_table


def holiday_request_validation(
    spark: SparkSession, source: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each holiday request in normalized form, or with its first validation error."""
    return requests.validate_holiday_requests(
        read_table(spark, source, "api_requests"), as_of.year
    ).drop("calendar_id")


def holiday_lookup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    full_record: bool = False,
) -> DataFrame:
    """Return the holidays matching each valid request; write invalid requests and errors to ``rejected_requests``.

    Set ``full_record`` to include each holiday's weekday, country, regions and whether its date is fixed.
    """
    run = Run.start(
        spark, "holiday_lookup", source, output, run_time, reads=["api_requests", STORE]
    )
    validated = run.write(
        "holiday_requests",
        requests.validate_holiday_requests(run.read("api_requests"), run.time.year),
    )
    is_valid = col("error_code").isNull()
    rejected = validated.filter(~is_valid).select(
        "request_id", "calendar_id", "error_code"
    )
    holidays, _ = run_in_parallel(
        lambda: find_holidays(
            validated.filter(is_valid), run.current(STORE), full_record
        ),
        lambda: run.record("rejected_requests", rejected),
    )
    return holidays


def business_day_request_validation(spark: SparkSession, source: str) -> DataFrame:
    """Return each add-business-days request in normalized form, or with its first validation error."""
    return requests.validate_add_requests(
        read_table(spark, source, "api_requests")
    ).drop("calendar_id")


def _read_requested_calendars(
    spark: SparkSession, source: str, requests_df: DataFrame
) -> DataFrame:
    return build_key_filter(requests_df, ["calendar_id"])(
        read_table(spark, source, STORE)
    )


def business_days_add(spark: SparkSession, source: str) -> DataFrame:
    """Add the requested number of business days to each start date, and report the days skipped."""
    validated = requests.validate_add_requests(
        read_table(spark, source, "api_requests")
    )
    return business_days.add_business_days(
        validated, _read_requested_calendars(spark, source, validated)
    )


def business_days_between(spark: SparkSession, source: str) -> DataFrame:
    """Count the weekend days, holidays and business days in each requested date range, of any length."""
    validated = requests.validate_span_requests(
        read_table(spark, source, "api_requests")
    )
    return business_days.count_business_days(
        validated, _read_requested_calendars(spark, source, validated)
    )


def request_parameter_typing(spark: SparkSession, source: str) -> DataFrame:
    """Parse each raw request parameter as a boolean, number or string."""
    return requests.infer_parameter_types(read_table(spark, source, "api_requests"))
