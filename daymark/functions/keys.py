"""Partition key and sort key expressions for the keyed tables. A key is null if any component is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    endswith,
    length,
    lit,
    lpad,
    startswith,
    substr,
    when,
)

from daymark.functions.columns import ColumnOrName, column
from daymark.functions.text import spaces_to_underscores


def key(prefix: str, *parts: ColumnOrName) -> Column:
    """Build a composite key of the form ``PREFIX#part#part``, formatting dates as yyyy-MM-dd."""
    segments = [lit(prefix)]
    for part in parts:
        segments += [lit("#"), column(part).cast("string")]
    return concat(*segments)


def country_key(country: ColumnOrName) -> Column:
    """Build the partition key for time zones and for holidays in the legacy layout."""
    return key("COUNTRY", country)


def year_key(country: ColumnOrName, year: ColumnOrName) -> Column:
    """Build the partition key used to look up holidays by country and year."""
    return key("COUNTRY", country, year)


def in_year_partitions(country: str, first_year: int, last_year: int) -> Column:
    """Check whether ``pk`` matches the country and year range. Spark constant-folds this into a scan filter."""
    return col("pk").isin(
        [year_key(lit(country), lit(year)) for year in range(first_year, last_year + 1)]
    )


def holiday_key(
    date: ColumnOrName, name: ColumnOrName, regions: ColumnOrName | None = None
) -> Column:
    """Build a holiday's sort key. If ``regions`` is provided, append them in the given order."""
    suffix_parts = [] if regions is None else [array_join(regions, "_")]
    return key("HOLIDAY", date, spaces_to_underscores(name), *suffix_parts)


def month_prefix(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Build the sort key prefix shared by all holidays in a month."""
    return concat(
        key("HOLIDAY", year), lit("-"), lpad(column(month).cast("string"), 2, "0")
    )


def year_index_keys(date: ColumnOrName, year: ColumnOrName) -> dict[str, Column]:
    """Build the secondary index keys used to list holidays across all countries."""
    return {"index_pk": key("YEAR", year), "index_sk": key("DATE", date)}


def country_from_key(pk: ColumnOrName, date: ColumnOrName) -> Column:
    """Extract the country from a partition key, or return null if the key does not match the date's year."""
    prefix, suffix = lit("COUNTRY#"), concat(lit("#"), F.year(date).cast("string"))
    country_length = length(pk) - length(prefix) - length(suffix)
    is_match = startswith(pk, prefix) & endswith(pk, suffix) & (country_length >= 0)
    return when(is_match, substr(pk, length(prefix) + 1, country_length))
