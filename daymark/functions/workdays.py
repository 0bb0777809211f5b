"""Business-day arithmetic without iterating over dates.

Dates are indexed in two ways. A *position* counts only days in the five- or seven-day working week,
so weekends are skipped arithmetically. A *business number* also excludes holidays, which are passed
as ``holidays``, a sorted array of distinct positions. Adding or counting business days then reduces
to addition or subtraction, and each conversion takes one binary search regardless of the date range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    date_from_unix_date,
    floor,
    least,
    lit,
    pmod,
    sort_array,
    transform,
    unix_date,
    weekday,
    when,
)

from daymark.functions.columns import ColumnOrName, column, count_at_most

WEEKDAYS_PER_WEEK = 5
DAYS_PER_WEEK = 7

# Weekday of the Unix epoch (1970-01-01), where Monday is 0.
_EPOCH_WEEKDAY = 3


def week_length(include_weekends: ColumnOrName) -> Column:
    """Return the number of days in the working week."""
    return when(column(include_weekends), DAYS_PER_WEEK).otherwise(WEEKDAYS_PER_WEEK)


def date_to_position(
    date: ColumnOrName, workweek_days: Column | int = WEEKDAYS_PER_WEEK
) -> Column:
    """Convert a date to its position. Dates outside the working week map to the preceding Friday."""
    weeks = floor((unix_date(date) + _EPOCH_WEEKDAY) / DAYS_PER_WEEK)
    return (weeks * workweek_days + least(weekday(date), lit(workweek_days - 1))).cast(
        "int"
    )


def position_to_date(
    position: Column, workweek_days: Column | int = WEEKDAYS_PER_WEEK
) -> Column:
    """Convert a position to its date."""
    days = (
        floor(position / workweek_days) * DAYS_PER_WEEK
        + pmod(position, lit(workweek_days))
        - _EPOCH_WEEKDAY
    )
    return date_from_unix_date(days.cast("int"))


def holiday_positions(
    holiday_dates: ColumnOrName, workweek_days: Column | int = WEEKDAYS_PER_WEEK
) -> Column:
    """Convert holiday dates to a sorted array of distinct positions, dropping dates outside the working week."""
    workweek_dates = F.filter(holiday_dates, lambda date: weekday(date) < workweek_days)
    return sort_array(
        array_distinct(
            transform(
                workweek_dates, lambda date: date_to_position(date, workweek_days)
            )
        )
    )


def count_holidays_through(holidays: ColumnOrName, position: ColumnOrName) -> Column:
    """Count the holidays at or before the position. A null ``holidays`` array is treated as empty."""
    return count_at_most(holidays, column(position), lambda holiday, _rank: holiday)


def count_holidays_before_business_day(
    holidays: ColumnOrName, business_number: ColumnOrName
) -> Column:
    """Count the holidays before the day with the given business number."""
    return count_at_most(
        holidays, column(business_number), lambda holiday, rank: holiday - rank + 1
    )


def position_to_business_number(
    holidays: ColumnOrName, position: ColumnOrName
) -> Column:
    """Return the business number of the last business day at or before the position."""
    return column(position) - count_holidays_through(holidays, position)


def business_number_to_position(
    holidays: ColumnOrName, business_number: ColumnOrName
) -> Column:
    """Convert a business number to its position."""
    return column(business_number) + count_holidays_before_business_day(
        holidays, business_number
    )
