"""Date parsing, formatting and calendar attributes."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    explode,
    get,
    lit,
    month,
    regexp_replace,
    sequence,
    weekday,
    year,
)

from daymark.functions.columns import ColumnOrName, column, first_match
from daymark.functions.text import is_full_match

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


class DateFormat(NamedTuple):
    """A date regex and an optional replacement string that rewrites its capture groups as year-month-day."""

    pattern: str
    rearranged: str | None = None


_YEAR_PATTERN = "((?!0000)[0-9]{4})"
ISO = DateFormat(_YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}")
LOOSE_ISO = DateFormat(_YEAR_PATTERN + "-[0-9]{1,2}-[0-9]{1,2}")
COMPACT = DateFormat(_YEAR_PATTERN + "([0-9]{2})([0-9]{2})", "$1-$2-$3")
DAY_FIRST_SLASHES = DateFormat("([0-9]{1,2})/([0-9]{1,2})/" + _YEAR_PATTERN, "$3-$2-$1")
DAY_FIRST_DASHES = DateFormat("([0-9]{1,2})-([0-9]{1,2})-" + _YEAR_PATTERN, "$3-$2-$1")


def parse_date(text: ColumnOrName, formats: tuple[DateFormat, ...] = (ISO,)) -> Column:
    """Parse text that fully matches one of ``formats``. Return null if none matches or the date is invalid."""
    cases = (
        (
            is_full_match(text, fmt.pattern),
            (
                regexp_replace(text, fmt.pattern, fmt.rearranged)
                if fmt.rearranged
                else column(text)
            ),
        )
        for fmt in formats
    )
    return first_match(cases).try_cast("date")


def format_iso_date(date: ColumnOrName) -> Column:
    """Format the date as yyyy-MM-dd."""
    return column(date).cast("string")


def day_name(date: ColumnOrName) -> Column:
    """Return the full English weekday name for the date."""
    return get(lit(list(DAY_NAMES)), weekday(date))


def is_weekend(date: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(date) >= DAY_NAMES.index("Saturday")


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return the calendar attribute columns for a holiday date."""
    return {
        "holiday_year": year(date),
        "month_no": month(date),
        "day_no": dayofmonth(date),
        "day_of_week": day_name(date),
        "is_weekend": is_weekend(date),
    }


def explode_years(first_year: int, last_year: int) -> Column:
    """Generate one row per year in the inclusive range."""
    if first_year > last_year:
        raise ValueError(f"The year range {first_year} to {last_year} is empty.")
    return explode(sequence(lit(first_year), lit(last_year)))
