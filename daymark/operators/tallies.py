"""Combine counts and sums from multiple DataFrames by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from daymark.functions.columns import null_to_zero


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_key(
    keys: Sequence[str], *sources: tuple[DataFrame, dict[str, Column | bool]]
) -> DataFrame:
    """Return one row per key in any source, summing each named measure and defaulting to zero.

    Each source pairs a DataFrame with its measure expressions; a boolean expression contributes 1 when true.
    A single shuffle with partial aggregation replaces a chain of outer joins.
    """
    combined = union_all(
        *(
            df.select(
                *keys,
                *(
                    lit(measure).cast("bigint").alias(name)
                    for name, measure in measures.items()
                )
            )
            for df, measures in sources
        )
    )
    measure_cols = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in measure_cols)
    )
