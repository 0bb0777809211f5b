"""Aggregate metric samples by period. Periods are aligned to midnight UTC."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from daymark.functions.columns import is_finite, translate
from daymark.functions.instants import DAY, FIVE_MINUTES, HOUR, period_start

ROLLUP_PERIODS = (FIVE_MINUTES, HOUR, DAY)


def filter_finite_samples(points: DataFrame) -> DataFrame:
    """Keep samples with a finite value. Samples have no ID, so identical rows are not deduplicated."""
    return points.filter(is_finite("metric_value"))


def period_aggregates() -> list[Column]:
    """Return per-period aggregate expressions whose results can be merged into longer periods."""
    value = col("metric_value")
    return [
        count("*").alias("samples"),
        F.sum(value).alias("sum_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def with_mean(period_stats: DataFrame) -> DataFrame:
    """Add ``avg_value`` to a DataFrame that has the ``period_aggregates`` columns."""
    return period_stats.withColumn("avg_value", col("sum_value") / col("samples"))


def roll_up(points: DataFrame, periods: Sequence[int] = ROLLUP_PERIODS) -> DataFrame:
    """Aggregate each series at every period length. Samples are scanned once, for the shortest period."""
    base_period = min(periods)
    if any(period % base_period for period in periods):
        raise ValueError("Every period must be a multiple of the shortest.")
    series_keys = ["resource_id", "metric_name"]
    return with_mean(
        filter_finite_samples(points)
        .groupBy(*series_keys, period_start("ts", base_period).alias("ts"))
        .agg(*period_aggregates())
        .withColumn("period_seconds", explode(lit(list(periods))))
        .groupBy(
            *series_keys,
            "period_seconds",
            period_start("ts", col("period_seconds")).alias("period_start")
        )
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("sum_value").alias("sum_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def to_metric_points(
    report: DataFrame, metrics: Mapping[str, tuple[str, str]], timestamp: datetime
) -> DataFrame:
    """Unpivot a report with one row per calendar into ``metric_points`` rows, using the calendar as the resource.

    ``metrics`` maps each metric name to a ``(value column, unit)`` pair.
    """
    value_cols = [
        col(col_name).cast("double").alias(metric)
        for metric, (col_name, _) in metrics.items()
    ]
    return report.unpivot(
        "calendar_id", value_cols, "metric_name", "metric_value"
    ).select(
        col("calendar_id").alias("resource_id"),
        "metric_name",
        lit(timestamp).alias("ts"),
        "metric_value",
        translate(
            "metric_name", {metric: unit for metric, (_, unit) in metrics.items()}
        ).alias("unit"),
    )
