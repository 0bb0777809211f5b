"""Detect load runs that are anomalous relative to their job's baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    signum,
    struct,
    transform,
    when,
)

from daymark.functions.columns import null_to_false, alias_columns
from daymark.operators.joins import lookup_join
from daymark.operators.monitoring.run_log import JOB, duration_seconds, is_successful
from daymark.session import materialize

# A run is flagged when a measure is at least this many robust standard deviations from its baseline.
ANOMALY_THRESHOLD = 4.0

# Minimum number of completed runs for a job to have its own baseline.
MIN_BASELINE_RUNS = 3

# Lower bound on the log-scale spread, so a very stable job is not flagged for deviating by a few percent.
MIN_SPREAD = 0.15

_IQR_PER_STDDEV = 1.349
_SKETCH_ACCURACY = 1_000


def _measures() -> dict[str, Column]:
    counters = {
        name: col("counters")[name] for name in ("extracted", "transformed", "errors")
    }
    return {**counters, "duration_seconds": duration_seconds()}


def _log_scale(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value.cast("double")))


def _baseline_stats(value: Column, min_samples: int) -> Column:
    """Estimate the median and spread from quartile sketches, which are mergeable and robust to outliers."""
    quartiles = percentile_approx(value, [0.25, 0.5, 0.75], _SKETCH_ACCURACY)
    spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    return when(
        count(value) >= min_samples,
        struct(quartiles[1].alias("median"), spread.alias("spread")),
    )


def _observation_struct(measure: str, value: Column) -> Column:
    """Build a struct of a run's value for one measure and the baseline median and spread to score it against."""
    job_stats = col(f"_job_{measure}")
    type_stats = col(f"_type_{measure}")
    return struct(
        lit(measure).alias("measure"),
        value.cast("double").alias("observed"),
        coalesce(job_stats["median"], type_stats["median"]).alias("median"),
        greatest(
            f"_within_{measure}", when(job_stats.isNull(), type_stats["spread"])
        ).alias("spread"),
    )


def _score_observation(reading: Column) -> Column:
    """Score an observation as a struct that sorts by anomaly score; null if the value or baseline is missing."""
    observed = reading["observed"]
    median = reading["median"]
    # Allow for sampling noise in small counts, which scales with the inverse square root of the count.
    spread = greatest(reading["spread"], exp(-F.abs(median) / 2) / 2, lit(MIN_SPREAD))
    fields = {
        "anomaly_score": F.abs(_log_scale(observed) - median) / spread,
        "measure": reading["measure"],
        "observed": observed,
        "expected": signum(median) * expm1(F.abs(median)),
    }
    return when(
        observed.isNotNull() & median.isNotNull(), struct(*alias_columns(fields))
    )


def score_runs(runs: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score each run by its most anomalous measure, and report that measure with its expected value.

    Baselines are computed from completed runs on a log scale, so a tenfold drop scores like a tenfold
    increase. The median is per job. The spread is the median across jobs of the same run type, because a
    single job has too few runs to separate noise from outliers. A job with insufficient history falls back
    to the baseline of its run type.
    """
    measures = _measures()
    job_aggs = {
        f"_job_{name}": _baseline_stats(_log_scale(value), MIN_BASELINE_RUNS)
        for name, value in measures.items()
    }
    type_aggs = {
        f"_type_{name}": _baseline_stats(col(f"_job_{name}.median"), 1)
        for name in measures
    }
    type_aggs |= {
        f"_within_{name}": _baseline_stats(col(f"_job_{name}.spread"), 1)["median"]
        for name in measures
    }
    job_baselines = materialize(
        runs.filter(is_successful()).groupBy(JOB).agg(*alias_columns(job_aggs)),
        "job-norms",
    )
    type_baselines = job_baselines.groupBy("run_type").agg(*alias_columns(type_aggs))
    observations = array(
        *(_observation_struct(name, value) for name, value in measures.items())
    )
    return (
        lookup_join(lookup_join(runs, job_baselines, JOB), type_baselines, ["run_type"])
        .withColumn("_worst", array_max(transform(observations, _score_observation)))
        .select("run_id", *JOB, "start_time", "run_status", "_worst.*")
        .withColumn("is_anomaly", null_to_false(col("anomaly_score") >= threshold))
    )
