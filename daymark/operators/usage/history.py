"""Batch lookups of usage items by user and day or month."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    create_map,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    row_number,
    substring,
    trunc,
    when,
)

from daymark.functions.columns import bit_mask, null_to_false, null_to_zero
from daymark.functions.instants import to_utc_date
from daymark.operators.keyed import build_key_filter
from daymark.operators.ordering import preceding_window
from daymark.operators.tallies import union_all

QUERY_KEY = ["user_id", "period_kind", "period_start"]

_OUTPUT_COLUMNS = [
    "sk",
    "event_id",
    "endpoint",
    "http_method",
    "status_code",
    "response_ms",
    "bytes_sent",
    "api_key",
    "tier",
]
_HOUR_OFFSET = len("USAGE#2025-03-04T")
_USER_MONTH_KEY = ["user_id", "_month"]
_USER_HOUR_KEY = ["user_id", "usage_day", "_hour"]

# A month's periods are encoded as a bitmask: bit 0 for the whole month, then one bit per day.
_WHOLE_MONTH_BIT = 1


def explode_day_and_month(day: Column) -> Column:
    """Explode a date into two (``period_kind``, ``period_start``) rows, one for the day and one for its month."""
    periods = create_map(lit("day"), day, lit("month"), trunc(day, "month"))
    return explode(periods).alias("period_kind", "period_start")


def build_usage_queries(requests: DataFrame) -> DataFrame:
    """Build the daily and monthly usage queries that a user's dashboard issues for each request."""
    return requests.select("user_id", explode_day_and_month(to_utc_date("ts")))


def _day_bit(date_column: str) -> Column:
    return bit_mask(dayofmonth(date_column))


def _in_period_mask(period_bit: Column | int) -> Column:
    return null_to_false(col("_periods").bitwiseAND(period_bit) != 0)


def _compute_hour_offsets(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the row offset and total item count within the day and the month for each queried user and hour.

    Both values are null for a period that was not queried.
    """
    query_masks = queries.groupBy(_USER_MONTH_KEY).agg(
        bit_or("_period").alias("_periods")
    )
    hourly_counts = (
        items.groupBy(*_USER_HOUR_KEY, "_month")
        .count()
        .join(query_masks.hint("merge"), _USER_MONTH_KEY)
    )
    is_day_queried = _in_period_mask(_day_bit("usage_day"))
    is_month_queried = _in_period_mask(_WHOLE_MONTH_BIT)

    def build_count_columns(
        period_kind: str, is_queried: Column, offset_window: WindowSpec
    ) -> list[Column]:
        total_window = offset_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        frames = {
            f"_{period_kind}_before": offset_window,
            f"_{period_kind}_count": total_window,
        }
        return [
            when(is_queried, null_to_zero(F.sum("count").over(frame))).alias(name)
            for name, frame in frames.items()
        ]

    return hourly_counts.filter(is_day_queried | is_month_queried).select(
        *_USER_HOUR_KEY,
        *build_count_columns(
            "day",
            is_day_queried,
            preceding_window([*_USER_MONTH_KEY, "usage_day"], "_hour"),
        ),
        *build_count_columns(
            "month",
            is_month_queried,
            preceding_window(_USER_MONTH_KEY, "usage_day", "_hour"),
        ),
    )


def _find_unmatched_queries(queries: DataFrame, items: DataFrame) -> DataFrame:
    item_masks = items.groupBy(_USER_MONTH_KEY).agg(
        bit_or(_day_bit("usage_day") + _WHOLE_MONTH_BIT).alias("_periods")
    )
    return queries.join(item_masks.hint("merge"), _USER_MONTH_KEY, "left").filter(
        ~_in_period_mask(col("_period"))
    )


def find_usage(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items matching each distinct query, numbered in time order, or one placeholder row if none match.

    A user has at most one item per millisecond, so partitioning the sort by hour bounds each task's input. Items are
    shuffled once, to rank them within their hour. Daily and monthly sequence numbers are derived from hourly counts.
    """
    period_kind = col("period_kind")
    month = trunc("period_start", "month")
    is_month = (period_kind == "month") & (col("period_start") == month)
    period_bit = when(period_kind == "day", _day_bit("period_start")).when(
        is_month, _WHOLE_MONTH_BIT
    )
    distinct_queries = (
        queries.select(QUERY_KEY)
        .distinct()
        .withColumns({"_month": month, "_period": period_bit})
    )
    time_columns = {
        "_month": trunc("usage_day", "month"),
        "_hour": substring("sk", _HOUR_OFFSET + 1, 2),
    }
    items = build_key_filter(queries, ["user_id"])(items).withColumns(time_columns)

    def get_period_column(suffix: str) -> Column:
        return when(period_kind == "day", col(f"_day_{suffix}")).otherwise(
            col(f"_month_{suffix}")
        )

    matches = (
        items.join(
            _compute_hour_offsets(distinct_queries, items).hint("merge"), _USER_HOUR_KEY
        )
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(_USER_HOUR_KEY).orderBy("sk")),
        )
        .select("*", explode_day_and_month(col("usage_day")))
        .withColumns(
            {
                "seq_no": get_period_column("before") + col("_place"),
                "match_count": get_period_column("count"),
            }
        )
        .filter(isnotnull("match_count"))
    )
    results = union_all(matches, _find_unmatched_queries(distinct_queries, items))
    return results.select(
        *QUERY_KEY,
        *(null_to_zero(name).alias(name) for name in ("seq_no", "match_count")),
        *_OUTPUT_COLUMNS,
    )


def summarise_stored_usage(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return stored usage totals and the earliest expiry for each distinct ``user_id`` and ``month_start`` queried.

    Days are aggregated as a bitmask, so a high-volume user's month reduces to one row per task before the shuffle.
    """
    join_keys = ["user_id", "month_start"]
    monthly_totals = items.groupBy(
        "user_id", trunc("usage_day", "month").alias("month_start")
    ).agg(
        count("*").alias("items_held"),
        bit_count(bit_or(bit_mask(dayofmonth("usage_day") - 1)))
        .cast("bigint")
        .alias("days_held"),
        F.sum("bytes_sent").alias("bytes_held"),
        F.min("sk").alias("first_sk"),
        F.max("sk").alias("last_sk"),
        F.min("expires_epoch").alias("next_expiry"),
    )
    results = (
        queries.select(join_keys).distinct().join(monthly_totals, join_keys, "left")
    )
    return results.fillna(0, ["items_held", "days_held", "bytes_held"])
