"""Parsing of JSON string columns using Spark's variant type, which preserves JSON value types.

``from_json`` would coerce the number 5 to the string "5", but validation needs to distinguish them.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    left,
    lit,
    octet_length,
    schema_of_variant,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, StringType

from daymark.functions.columns import ColumnOrName, column, let

# Maps the three-letter prefix of a parsed value's Spark type to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
}

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Valid JSON up to this size cannot exceed the variant size limit.
_MAX_SAFE_JSON_BYTES = 16 << 20

_conf_lock = threading.Lock()


@contextmanager
def _allow_duplicate_keys(spark: SparkSession) -> Iterator[None]:
    with _conf_lock:
        previous_value = spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None)
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(_ALLOW_DUPLICATE_KEYS_CONF)
            else:
                spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, previous_value)


def _parse_json_array(text: Column) -> Column:
    """Parse a JSON array into an array of variants, or return null if it is invalid.

    ``try_parse_json`` rejects duplicate keys unless the session allows them at execution time. ``from_json``
    captures that setting at analysis time but fails on malformed input, so it only receives validated JSON.
    """
    within_size_limit = octet_length(text) <= _MAX_SAFE_JSON_BYTES
    is_valid = (
        within_size_limit
        & from_json(text, ArrayType(StringType()), _STRICT_JSON_OPTIONS).isNotNull()
    )
    return elements(
        coalesce(try_parse_json(text), from_json(when(is_valid, text), "variant"))
    )


def with_parsed_json(df: DataFrame, text: ColumnOrName, output_col: str) -> DataFrame:
    """Parse ``text`` into the variant column ``output_col``, which is null unless it is exactly one valid JSON value.

    For input up to 16 MB, duplicate keys resolve to the last value regardless of the session configuration.
    The configuration is left unchanged.

    Spark stops parsing after the first value and ignores trailing content. To detect such content, the text is
    parsed as the first element of a two-element array, with its own hash as a sentinel in the second. Trailing
    content either causes a syntax error or displaces the sentinel.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = _parse_json_array(
        concat(lit("["), column(text), lit(","), sentinel, lit("]"))
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            (array_size(parsed) == 2) & (to_json(get(parsed, 1)) == sentinel),
            get(parsed, 0),
        )

    value = let(wrapped, unwrap_if_valid)
    with _allow_duplicate_keys(df.sparkSession):
        return df.withColumn(output_col, value)


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, array or object), or null for a JSON null or missing value."""
    type_map = create_map(*(lit(text) for pair in _JSON_TYPES.items() for text in pair))
    return try_element_at(type_map, left(schema_of_variant(value), lit(3)))


def get_json_field(value: ColumnOrName, path: str) -> Column:
    """Extract the field at a dot-separated, case-sensitive path as a variant."""
    return try_variant_get(value, f"$.{path}", "variant")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null if the value is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, or return null on a type mismatch. Mismatched array elements are dropped."""
    if isinstance(data_type, ArrayType):
        return array_compact(
            transform(elements(value), lambda x: strict_cast(x, data_type.elementType))
        )
    expected_type = {
        StringType(): "string",
        DoubleType(): "number",
        BooleanType(): "boolean",
    }[data_type]
    return when(json_type(value) == expected_type, value.try_cast(data_type))
