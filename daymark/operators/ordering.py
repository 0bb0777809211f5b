"""Skew-resistant ranks and running totals that, unlike a plain window, avoid shuffling a whole group to one task."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    xxhash64,
)

from daymark.functions.columns import ColumnOrName, null_to_zero
from daymark.operators.joins import lookup_join
from daymark.session import materialize

# Block length as a multiple of the trailing window span; large enough that few rows are replicated across blocks.
_SPANS_PER_BLOCK = 64

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def cumulative_window(
    keys: Sequence[ColumnOrName], *order_by: ColumnOrName
) -> WindowSpec:
    """Return a window from the group's first row through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_window(
    keys: Sequence[ColumnOrName], *order_by: ColumnOrName
) -> WindowSpec:
    """Return a window over the group's preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_counts(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order_by: Sequence[ColumnOrName],
    counters: Mapping[str, Column],
) -> DataFrame:
    """Add a running count per group for each named condition, including the current row.

    Rows are ordered by ``slice_by`` (for example, their minute), then by ``order_by`` within each slice.
    The slice and keys must be non-null. Each slice is sorted independently, and the counts from
    earlier slices come from one pre-aggregated row per slice.
    """
    sliced = df.withColumn("_slice", slice_by)
    slice_keys = [*keys, "_slice"]
    prior_counts = (
        sliced.groupBy(slice_keys)
        .agg(*(count_if(cond).alias(name) for name, cond in counters.items()))
        .select(
            *slice_keys,
            *(
                F.sum(name).over(preceding_window(keys, "_slice")).alias(f"_{name}")
                for name in counters
            ),
        )
    )
    slice_window = cumulative_window(slice_keys, *order_by)
    totals = {
        name: null_to_zero(f"_{name}") + count_if(cond).over(slice_window)
        for name, cond in counters.items()
    }
    return (
        sliced.join(prior_counts, slice_keys)
        .withColumns(totals)
        .select(*df.columns, *counters)
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows, sliced as in ``with_running_counts``."""
    sliced = df.withColumn("_slice", slice_by)
    slice_keys = [*keys, "_slice"]
    prior_maxima = (
        sliced.groupBy(slice_keys)
        .agg(F.max(value).alias("_peak"))
        .withColumn("_peak", F.max("_peak").over(preceding_window(keys, "_slice")))
    )
    preceding_max = greatest(
        "_peak", F.max(value).over(preceding_window(slice_keys, *order_by))
    )
    return sliced.join(prior_maxima, slice_keys).select(
        *df.columns, preceding_max.alias(output_col)
    )


def with_trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    span: int,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a rolling sum of ``value`` over the row's integer ``step_col`` and the ``span - 1`` preceding steps.

    Steps are split into blocks that are summed independently; rows near the end of a block are replicated to
    the next. The sum is a difference of running totals, so a long span costs no more than a short one.
    """
    block_length = span * _SPANS_PER_BLOCK
    source_block = floor(col(step_col) / block_length)
    last_block = floor((col(step_col) + span - 1) / block_length)
    block_window = Window.partitionBy(*keys, "_block").orderBy(step_col)

    def cumulative_sum(offset: int) -> Column:
        return null_to_zero(
            F.sum(value).over(
                block_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    return (
        df.withColumn("_block", explode(sequence(source_block, last_block)))
        .withColumn(output_col, cumulative_sum(0) - cumulative_sum(-span))
        .filter(col("_block") == source_block)
        .drop("_block")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based row number.

    For limits below ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit on the
    map side, so a skewed group shuffles at most ``limit`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def top(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, output_col: str
) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based rank as the first column. Only these rows move to one partition."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(output_col), "*")
    )


def _sort_with_partition_offsets(
    df: DataFrame, order_by: Sequence[ColumnOrName], weight: Column
) -> DataFrame:
    """Sort globally and add the partition ID (``_range``), row offset (``_place``) and partition offset (``_ahead``).

    The partition offset is the total weight of earlier partitions. One total per partition is collected to the driver.
    """
    # Materialize to pin the sampled range partition boundaries.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id()), "sorted"
    )
    partition_id = shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    totals = dict(sorted_df.groupBy(partition_id).agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )
    partition_offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    row_offset = col("_id").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return sorted_df.withColumns(
        {"_range": partition_id, "_place": row_offset, "_ahead": partition_offset}
    )


def _with_position(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a 0-based global ``_position`` using a distributed sort."""
    return _sort_with_partition_offsets(df, order_by, lit(1)).withColumn(
        "_position", col("_ahead") + col("_place")
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer column ``weight_col`` over all preceding rows."""
    local_sum = null_to_zero(
        F.sum(weight_col).over(preceding_window(["_range"], "_place"))
    )
    sorted_df = _sort_with_partition_offsets(df, order_by, col(weight_col))
    return sorted_df.select(*df.columns, (col("_ahead") + local_sum).alias(output_col))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based global row number."""
    return _with_position(df, order_by).select(
        *df.columns, (col("_position") + 1).cast("int").alias(output_col)
    )


def with_global_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 0-based global row index as a bigint."""
    return _with_position(df, order_by).select(
        *df.columns, col("_position").alias(output_col)
    )


def with_group_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    size: str,
) -> DataFrame:
    """Add a 0-based index within each group, and the group's row count in column ``size``. Keys must be non-null.

    Rows are sorted into range partitions of roughly equal size, so a skewed group can span several
    partitions. A row's index is its global position minus that of the first row in its group.
    """
    indexed = _with_position(df, [xxhash64(*keys), *keys, *order_by])
    groups = indexed.groupBy(*keys).agg(
        F.min("_position").alias("_first"), count("*").alias(size)
    )
    return lookup_join(indexed, groups, keys).select(
        *df.columns, (col("_position") - col("_first")).alias(output_col), size
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    size: str,
) -> DataFrame:
    """Like ``with_group_index``, but add a 1-based row number as an int."""
    return with_group_index(df, keys, order_by, output_col, size).withColumn(
        output_col, (col(output_col) + 1).cast("int")
    )
