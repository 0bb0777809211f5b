"""Derive calendars from rules and stored holidays, and apply them to fact tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daymark.operators.calendars import (
    business_days,
    fact_dates,
    observed,
    prediction,
    rules,
)
from daymark.operators.holidays.items import STORE
from daymark.plans.runs import REPORTING_TIME, get_served_years
from daymark.sources.tables import read_table
from daymark.vocabulary import FEDERAL_COUNTRY, LOOKUP_YEARS


def rule_calendar_expand(
    spark: SparkSession, source: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Expand each calendar's recurrence rules into holiday dates for all years that lookups support."""
    expanded = rules.expand_rules(
        read_table(spark, source, "holiday_rules"),
        as_of.year - LOOKUP_YEARS,
        as_of.year + LOOKUP_YEARS,
    )
    passthrough_columns = ["calendar_id", "country", "holiday_name", "holiday_type"]
    return expanded.select(
        "rule_id",
        "rule_year",
        *passthrough_columns,
        "holiday_date",
        "day_of_week",
        "is_weekend"
    )


def observed_holidays(spark: SparkSession, source: str) -> DataFrame:
    """Return the substitute weekday for each nationwide public holiday that falls on a weekend."""
    return observed.assign_substitute_days(read_table(spark, source, STORE))


def monthly_working_days(spark: SparkSession, source: str) -> DataFrame:
    """Count working days per month, calendar, country and state, for payroll and scheduling."""
    return business_days.working_days_by_month(read_table(spark, source, STORE))


def holiday_date_prediction(
    spark: SparkSession, source: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Predict each holiday's date in the last served year from earlier years, and return it with the stored date."""
    _, last_year = get_served_years(as_of)
    return prediction.predict_holiday_dates(read_table(spark, source, STORE), last_year)


def order_due_dates(
    spark: SparkSession,
    source: str,
    days: int = fact_dates.PAYMENT_TERM_DAYS,
    country: str = FEDERAL_COUNTRY,
    region: str = fact_dates.DEFAULT_REGION,
) -> DataFrame:
    """Compute each order's due date by adding ``days`` business days, using the region's statutory calendar."""
    return fact_dates.compute_due_dates(
        read_table(spark, source, "orders"), days, country, region
    )


def shipment_lead_times(
    spark: SparkSession,
    source: str,
    country: str = FEDERAL_COUNTRY,
    region: str = fact_dates.DEFAULT_REGION,
) -> DataFrame:
    """Compute each order's minimum and maximum shipment lead time in the region's business days."""
    orders, line_items = (
        read_table(spark, source, table) for table in ("orders", "lineitem")
    )
    return fact_dates.compute_lead_times(orders, line_items, country, region)
