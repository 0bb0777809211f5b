"""Date calculations for recurring holidays. Weekdays use ISO numbering, from 1 (Monday) to 7 (Sunday)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_sub,
    dayofmonth,
    last_day,
    lit,
    make_date,
    next_day,
    pmod,
    when,
)

from daymark.functions.columns import ColumnOrName, column, truncating_divide


def _null_outside_range(value: ColumnOrName, min_value: int, max_value: int) -> Column:
    return when(column(value).between(min_value, max_value), column(value))


def first_of_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the month is invalid."""
    return make_date(year, _null_outside_range(month, 1, 12), lit(1))


def _add_days_within_month(month_start: Column, offset_days: Column) -> Column:
    return when(
        offset_days < dayofmonth(last_day(month_start)),
        date_add(month_start, offset_days),
    )


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter, the Sunday after the paschal full moon, with the Gauss-Lichtenberg algorithm."""
    century = truncating_divide(year, 100)
    metonic_year = pmod(year, lit(19))
    century_shift = truncating_divide(century * 3 + 3, 4) - truncating_divide(
        century * 8 + 13, 25
    )
    moon_offset = pmod(metonic_year * 19 + century_shift + 15, lit(30))
    days_after_equinox = moon_offset - truncating_divide(
        moon_offset + truncating_divide(metonic_year, 11), 29
    )
    full_moon = date_add(
        make_date(year, lit(3), lit(21)), days_after_equinox.cast("int")
    )
    return next_day(full_moon, "Sunday")


def easter_relative(year: Column, offset_days: ColumnOrName) -> Column:
    """Return Easter Sunday plus ``offset_days``, or null if the offset exceeds 366 days in either direction."""
    return date_add(easter_sunday(year), _null_outside_range(offset_days, -366, 366))


def fixed_day(month_start: Column, day: ColumnOrName) -> Column:
    """Return the date for the given day of the month, or null if the month has no such day."""
    return _add_days_within_month(month_start, _null_outside_range(day, 1, 31) - 1)


def nth_weekday(
    month_start: Column, weekday: ColumnOrName, nth: ColumnOrName
) -> Column:
    """Return the ``nth`` occurrence of the weekday in the month, or null if it does not exist."""
    days_to_first_occurrence = pmod(
        _null_outside_range(weekday, 1, 7) - 1 - F.weekday(month_start), lit(7)
    )
    return _add_days_within_month(
        month_start, days_to_first_occurrence + (_null_outside_range(nth, 1, 5) - 1) * 7
    )


def last_weekday(month_start: Column, weekday: ColumnOrName) -> Column:
    """Return the last occurrence of the weekday in the month."""
    month_end = last_day(month_start)
    return date_sub(
        month_end,
        pmod(F.weekday(month_end) + 1 - _null_outside_range(weekday, 1, 7), lit(7)),
    )
