"""Latency percentiles over arbitrary date ranges, from one mergeable KLL sketch per endpoint and day.

Daily percentiles cannot be averaged into monthly ones, but sketches can be merged without losing accuracy.
Every estimate is an observed latency, and the error bound applies to its rank regardless of the distribution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    explode_outer,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    when,
    year,
)

from daymark.functions.columns import ColumnOrName, null_to_zero
from daymark.functions.instants import to_utc_date
from daymark.operators.joins import lookup_join

SKETCH_KEY = ["endpoint", "usage_day"]
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# Keeps each sketch at about 100 KB, with a rank error below 0.07% at 99% confidence.
SKETCH_SIZE = 4_096

_SPAN_KEY = ["endpoint", "first_day", "last_day"]


def merged(sketch: ColumnOrName) -> Column:
    """Return an aggregate expression that merges KLL sketches."""
    return kll_merge_agg_bigint(sketch, SKETCH_SIZE)


def build_daily_sketches(calls: DataFrame) -> DataFrame:
    """Build a latency ``sketch`` per endpoint and UTC day from deduplicated calls, ignoring null latencies.

    Sketches are built map-side, so a high-volume endpoint shuffles only one sketch per task and day.
    """
    grouped_calls = calls.filter(isnotnull("response_ms")).groupBy(
        "endpoint", to_utc_date("ts").alias("usage_day")
    )
    return grouped_calls.agg(
        kll_sketch_agg_bigint("response_ms", SKETCH_SIZE).alias("sketch")
    )


def build_trailing_spans(
    sketches: DataFrame, lookback_days: Sequence[int]
) -> DataFrame:
    """Build a trailing date range of each length in ``lookback_days`` for every endpoint and day with a sketch."""
    first_days = array(*(date_sub("usage_day", days - 1) for days in lookback_days))
    return sketches.select(
        "endpoint",
        explode(first_days).alias("first_day"),
        col("usage_day").alias("last_day"),
    )


def estimate_span_percentiles(spans: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the exact ``samples`` count and estimated percentiles per ``endpoint`` from ``first_day`` to ``last_day``.

    Both bounds are inclusive, and spans are deduplicated. A span that has no calls or ends before it starts gets zero
    samples and null percentiles. Month is part of the join key to avoid comparing each span with every day's sketch.
    """
    month = explode_outer(
        sequence(*(_month_number(bound) for bound in ("first_day", "last_day")))
    )
    spans_by_month = spans.select(_SPAN_KEY).distinct().withColumn("month", month)
    sketch_in_span = when(
        col("usage_day").between(col("first_day"), col("last_day")), col("sketch")
    )
    estimates = kll_sketch_get_quantile_bigint("sketch", lit(list(QUANTILES.values())))
    return (
        lookup_join(
            spans_by_month,
            sketches.withColumn("month", _month_number("usage_day")),
            ["endpoint", "month"],
        )
        .groupBy(_SPAN_KEY)
        .agg(merged(sketch_in_span).alias("sketch"))
        .withColumn("samples", null_to_zero(kll_sketch_get_n_bigint("sketch")))
        .withColumn("estimates", when(col("samples") > 0, estimates).cast("array<int>"))
        .select(
            *_SPAN_KEY,
            "samples",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + F.month(date_column)
