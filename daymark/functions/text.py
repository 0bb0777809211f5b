"""Strict string parsing and normalization."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from daymark.functions.columns import ColumnOrName, column, null_to_false, is_finite

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ASCII_WHITE_SPACE = " \t\n\v\f\r"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches the entire string, including any trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that the string is neither null nor empty."""
    return null_to_false(column(text) != "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as an int. Return null for any other input or on overflow."""
    return when(is_full_match(text, INTEGER_PATTERN), column(text).try_cast("int"))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double. Return null for padded text, NaN, Infinity or other invalid input."""
    value = column(text).try_cast("double")
    return when(is_full_match(text, DECIMAL_PATTERN) & is_finite(value), value)


def strip(text: ColumnOrName, characters: str = ASCII_WHITE_SPACE) -> Column:
    """Trim the given characters from both ends of the string."""
    return btrim(text, lit(characters))


def spaces_to_underscores(text: ColumnOrName) -> Column:
    """Replace each space with an underscore."""
    return replace(text, lit(" "), lit("_"))


def slugify(text: ColumnOrName) -> Column:
    """Lowercase the string and replace spaces with underscores for lenient name matching."""
    return spaces_to_underscores(lower(text))


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Lowercase the string and keep only Unicode letters and decimal digits."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct code point trigrams, or an array of just the string if it is shorter than a trigram."""
    distinct_trigrams = array_distinct(
        regexp_extract_all(text, lit("(?s)(?=(.{3}))."), 1)
    )
    return when(length(text) < 3, array(text)).otherwise(distinct_trigrams)


def join_with_commas(values: ColumnOrName) -> Column:
    """Join an array into a comma-separated string, skipping null elements. Return null for a null array."""
    return array_join(column(values).cast("array<string>"), ",")


def extract_quoted_value(text: ColumnOrName, name: str) -> Column:
    """Extract the first non-empty value matching ``"name":"value"``, even from malformed JSON."""
    return empty_to_null(regexp_extract(text, f'"{re.escape(name)}":"([^"]++)"', 1))
