"""General-purpose helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    lit,
    log2,
    nullif,
    pmod,
    sequence,
    transform,
    try_divide,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [value.alias(name) for name, value in columns.items()]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition, or ``default``."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def translate(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``value`` in a small literal mapping."""
    return first_match(
        ((column(value) == key, result) for key, result in mapping.items()), default
    )


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return first_match((~null_to_false(check), name) for name, check in checks.items())


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return column(value) - pmod(value, lit(step))


def floor_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding down."""
    return truncating_divide(floor_to_multiple(dividend, divisor), divisor)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers, rounding half up without floating-point arithmetic."""
    return truncating_divide(dividend * 2 + divisor, nullif(divisor * 2, lit(0)))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(column(part) * 100.0, total)


def null_to_zero(value: ColumnOrName) -> Column:
    """Coalesce a null value to zero."""
    return coalesce(value, lit(0))


def bit_mask(bit_index: Column) -> Column:
    """Return an int mask with only the bit at the zero-based ``bit_index`` set."""
    return call_function("shiftleft", lit(1), bit_index)


def count_at_most(
    values: ColumnOrName, bound: Column, key: Callable[[Column, Column], Column]
) -> Column:
    """Count the elements of ``values`` where ``key(value, rank) <= bound`` using binary search.

    ``rank`` is one-based, and ``key`` must be non-decreasing over the array.
    """

    def search_step(acc: Column, bit_index: Column) -> Column:
        rank = acc + bit_mask(bit_index)
        return when(key(get(values, rank - 1), rank) <= bound, rank).otherwise(acc)

    highest_bit = ceil(log2(greatest(array_size(values), lit(1)))).cast("int")
    return when(
        bound.isNotNull(),
        aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), search_step),
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check that a double is neither NaN nor infinite, using a range predicate that supports Parquet pushdown."""
    return (column(value) > float("-inf")) & (column(value) < float("inf"))


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the expression, which evaluates it
    twice. Filters on a generator's output are not pushed below the generator.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used repeatedly or inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def literal_struct_array(rows: Iterable[Mapping[str, Any]], fields: str) -> Column:
    """Build a literal array of structs with the schema given by ``fields``, for use with ``inline``."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{fields}>>")
