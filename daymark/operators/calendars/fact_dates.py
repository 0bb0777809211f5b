"""Business-day calculations for fact tables, using the statutory calendar for the years in the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    collect_list,
    datediff,
    explode,
    lit,
    make_date,
    sequence,
    struct,
    weekday,
    when,
)

from daymark.functions import workdays
from daymark.functions.columns import null_to_false, null_to_zero
from daymark.functions.places import applies_to_region
from daymark.operators.calendars.rules import build_statutory_holidays
from daymark.operators.joins import broadcast_if_small, lookup_join
from daymark.operators.ordering import preceding_window
from daymark.vocabulary import FEDERAL_COUNTRY

DEFAULT_REGION = "NSW"
PAYMENT_TERM_DAYS = 10

_MAX_DAYS_PER_YEAR = 366
_MIN_BUSINESS_DAYS_PER_YEAR = 240


def _collect_distinct_years(dates: DataFrame) -> set[int]:
    """Collect the distinct years from a single-column DataFrame of dates. The result is small for any input size."""
    (date_col,) = dates.columns
    return {
        year for (year,) in dates.dropna().select(F.year(date_col)).distinct().collect()
    }


def build_day_calendar(
    spark: SparkSession, years: set[int], country: str, region: str
) -> DataFrame:
    """Build a date dimension for the given years: one row per ``day``, with ``is_business_day`` and ``business_no``.

    ``business_no`` is the cumulative business-day count through that day, including any gap years, so subtracting
    two values gives the business days between them. The only running total is over one row per year.
    """
    year = col("holiday_year")
    holiday_positions = col("_closed")
    days_of_year = sequence(
        make_date(year, lit(1), lit(1)), make_date(year, lit(12), lit(31))
    )
    position = workdays.date_to_position("day")
    return (
        build_statutory_holidays(
            spark, [country], min(years, default=1), max(years, default=0)
        )
        .filter(applies_to_region("regions", lit(region)))
        .groupBy(year)
        .agg(workdays.holiday_positions(collect_list("holiday_date")).alias("_closed"))
        .withColumn(
            "_closed_before",
            null_to_zero(
                F.sum(array_size(holiday_positions)).over(preceding_window([], year))
            ),
        )
        .filter(year.isin(sorted(years)))
        .withColumn("day", explode(days_of_year))
        .select(
            "day",
            (
                (weekday("day") < workdays.WEEKDAYS_PER_WEEK)
                & ~array_contains(holiday_positions, position)
            ).alias("is_business_day"),
            (
                workdays.position_to_business_number(holiday_positions, position)
                - col("_closed_before")
            )
            .cast("int")
            .alias("business_no"),
        )
    )


def compute_due_dates(
    orders: DataFrame,
    days: int = PAYMENT_TERM_DAYS,
    country: str = FEDERAL_COUNTRY,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Compute the due date ``days`` business days after each order, and count the skipped weekend days and holidays."""
    if days < 1:
        raise ValueError("A due date lies at least one business day after the order.")
    order_dates = orders.select(
        "o_orderkey", col("o_orderdate").cast("date").alias("order_date")
    )
    year_offsets = range(days // _MIN_BUSINESS_DAYS_PER_YEAR + 2)
    years = {
        year + offset
        for year in _collect_distinct_years(order_dates.select("order_date"))
        for offset in year_offsets
    }
    calendar = build_day_calendar(orders.sparkSession, years, country, region)
    weekday_count = workdays.date_to_position("due_date") - workdays.date_to_position(
        "order_date"
    )
    due_date_lookup = (
        calendar.select(
            col("day").alias("order_date"),
            (col("business_no") + days).alias("business_no"),
        )
        .join(
            calendar.filter("is_business_day").withColumnRenamed("day", "due_date"),
            "business_no",
        )
        .select(
            "order_date",
            "due_date",
            (datediff("due_date", "order_date") - weekday_count).alias("weekend_days"),
            (weekday_count - days).alias("holiday_days"),
        )
    )
    joined = lookup_join(
        order_dates,
        broadcast_if_small(due_date_lookup, len(years) * _MAX_DAYS_PER_YEAR),
        ["order_date"],
    )
    return joined.select("o_orderkey", *due_date_lookup.columns)


def compute_lead_times(
    orders: DataFrame,
    line_items: DataFrame,
    country: str = FEDERAL_COUNTRY,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Compute each order's minimum and maximum lead time in business days, including the order and ship dates.

    Line items are pre-aggregated by order and ship date before the join to orders. Lead time never decreases
    with a later ship date, so only each order's first and last shipments are looked up in the calendar.
    """
    order_dates = orders.select(
        "o_orderkey", col("o_orderdate").cast("date").alias("ordered")
    )
    shipments = line_items.select(
        col("l_orderkey").alias("o_orderkey"),
        col("l_shipdate").cast("date").alias("shipped"),
    )
    years = _collect_distinct_years(
        order_dates.select("ordered").union(shipments.select("shipped"))
    )
    calendar = build_day_calendar(orders.sparkSession, years, country, region).select(
        "day", struct("business_no", "is_business_day").alias("entry")
    )
    is_valid = null_to_false(col("shipped") >= col("ordered"))
    order_stats = (
        order_dates.join(
            shipments.groupBy("o_orderkey", "shipped").count(), "o_orderkey", "left"
        )
        .groupBy("o_orderkey", "ordered")
        .agg(
            null_to_zero(F.sum("count")).alias("line_count"),
            null_to_zero(F.sum(when(~is_valid, col("count")))).alias("invalid_lines"),
            F.min(when(is_valid, col("shipped"))).alias("min"),
            F.max(when(is_valid, col("shipped"))).alias("max"),
        )
    )
    for date_col in ("ordered", "min", "max"):
        calendar_lookup = broadcast_if_small(
            calendar.toDF(date_col, f"_{date_col}"), len(years) * _MAX_DAYS_PER_YEAR
        )
        order_stats = lookup_join(order_stats, calendar_lookup, [date_col])
    business_no_before_order = col("_ordered.business_no") - col(
        "_ordered.is_business_day"
    ).cast("int")
    return order_stats.select(
        "o_orderkey",
        "line_count",
        "invalid_lines",
        *(
            (col(f"_{bound}.business_no") - business_no_before_order).alias(
                f"{bound}_business_days"
            )
            for bound in ("min", "max")
        ),
    )
