"""Substitute days for nationwide public holidays that fall on a weekend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_if,
    lit,
    row_number,
    when,
)

from daymark.functions import workdays
from daymark.functions.columns import null_to_zero
from daymark.functions.dates import is_weekend
from daymark.functions.places import applies_everywhere
from daymark.operators.holidays.items import is_holiday
from daymark.operators.joins import lookup_join
from daymark.operators.ordering import preceding_window, cumulative_window

_CALENDAR_KEYS = ["calendar_id", "country"]
_DAY_KEYS = [*_CALENDAR_KEYS, "holiday_date"]


def assign_substitute_days(store: DataFrame) -> DataFrame:
    """Assign each weekend holiday the next weekday that is neither a holiday nor another substitute day.

    Free weekdays are numbered and assigned in date order. A date's start index is the count of earlier weekend
    holidays plus the running maximum offset (next free weekday minus that count). This takes two windows
    over one row per date instead of a loop over the holidays.
    """
    is_public = (
        (col("holiday_type") == "public")
        & applies_everywhere("regions")
        & col("country").isNotNull()
    )
    holidays = (
        store.filter(is_public & is_holiday())
        .select(*_DAY_KEYS, "holiday_name")
        .distinct()
    )
    date_counts = holidays.groupBy(_DAY_KEYS).count()
    on_weekend = is_weekend("holiday_date")
    running_window = cumulative_window(_CALENDAR_KEYS, "holiday_date")
    queue_columns = {
        "_next_free": workdays.date_to_position("holiday_date")
        - count_if(~on_weekend).over(running_window)
        + 1,
        "_queued": null_to_zero(
            F.sum(when(on_weekend, col("count"))).over(
                preceding_window(_CALENDAR_KEYS, "holiday_date")
            )
        ),
    }
    max_offset = F.max(when(on_weekend, col("_next_free") - col("_queued"))).over(
        running_window
    )
    start_indexes = date_counts.withColumns(queue_columns).select(
        *_DAY_KEYS, (col("_queued") + max_offset).alias("_start")
    )
    holiday_positions = date_counts.groupBy(_CALENDAR_KEYS).agg(
        workdays.holiday_positions(collect_list("holiday_date")).alias("_closed")
    )
    numbered_holidays = (
        holidays.filter(on_weekend)
        .join(start_indexes, _DAY_KEYS)
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(_DAY_KEYS).orderBy("holiday_name")),
        )
        .withColumn("_number", col("_start") + col("_place") - 1)
    )
    return (
        lookup_join(numbered_holidays, holiday_positions, _CALENDAR_KEYS)
        .withColumn(
            "_position", workdays.business_number_to_position("_closed", "_number")
        )
        .select(
            *_DAY_KEYS,
            "holiday_name",
            workdays.position_to_date(col("_position")).alias("observed_date"),
            concat("holiday_name", lit(" Holiday")).alias("observed_name"),
        )
    )
