"""Compute exact percentiles of integer values from a histogram."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from daymark.functions.columns import null_to_zero, truncating_divide
from daymark.operators.ordering import cumulative_window


def compute_exact_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    counters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``samples``, ``min``, ``max``, ``avg`` and ``p<percent>`` over each group's non-null values.

    A percentile is the value at 0-based index ``floor(n * percent / 100)``, without interpolation.
    Rows are pre-aggregated by value, so each group sorts only one row per distinct value,
    regardless of its size. ``counters`` are conditions counted over all rows in the same pass.
    """
    counters = counters or {}
    running_window = cumulative_window(keys, value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(
            count(value_col).alias("_count"),
            *(count_if(cond).alias(name) for name, cond in counters.items()),
        )
        .withColumns(
            {
                "_through": F.sum("_count").over(running_window),
                "_samples": F.sum("_count").over(group_window),
            }
        )
    )

    def compute_percentile(percent: int) -> Column:
        reaches_rank = col("_through") > truncating_divide(
            col("_samples") * percent, 100
        )
        return F.min(when(reaches_rank, col(value_col))).alias(f"p{percent}")

    return histogram.groupBy(*keys).agg(
        null_to_zero(F.sum("_count")).alias("samples"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
        try_divide(
            F.sum(col(value_col).cast("double") * col("_count")), F.sum("_count")
        ).alias("avg"),
        *map(compute_percentile, percentiles),
        *(F.sum(name).alias(name) for name in counters),
    )
