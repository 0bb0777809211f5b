"""Reports on the load run log. A *job* is one run type for one calendar."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from daymark.functions.columns import (
    floor_to_multiple,
    null_to_false,
    null_to_zero,
    translate,
)
from daymark.functions.instants import (
    HOUR,
    MICROS_PER_SECOND,
    to_micros,
    micros_between,
    period_number,
    period_start,
    shifted,
    start_of_period,
    to_utc_date,
)
from daymark.operators.joins import lookup_join
from daymark.operators.monitoring.alarms import ALARM_RULES, with_sustained_breach

JOB = ["calendar_id", "run_type"]
COMPLETED, FAILED = "completed", "failed"

# Every job is expected to succeed at least this often.
MAX_SUCCESS_GAP = timedelta(days=30)

# Errors-per-period thresholds for run types that alarm earlier than the default for loads.
ERROR_THRESHOLDS = {"government_fetch": 3}

JOB_TOTALS_SCHEMA = (
    "calendar_id bigint, run_type string, first_run timestamp, last_run timestamp, last_success timestamp, "
    "runs_since bigint"
)

_SUMMED_COUNTERS = (
    "extracted",
    "new_records",
    "updated_records",
    "duplicates_prevented",
    "errors",
)


def is_successful() -> Column:
    """Return whether the run completed."""
    return null_to_false(col("run_status") == COMPLETED)


def duration_seconds() -> Column:
    """Return the run duration in seconds, or null if the end time is missing or precedes the start time."""
    micros = micros_between("start_time", "end_time")
    return when(micros >= 0, micros / MICROS_PER_SECOND)


def filter_runs(
    runs: DataFrame,
    run_type: str | None = None,
    status: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Filter runs by type, status and earliest start time, skipping any filter that is ``None``."""
    if run_type is not None:
        runs = runs.filter(col("run_type") == run_type)
    if status is not None:
        runs = runs.filter(col("run_status") == status)
    return runs if since is None else runs.filter(col("start_time") >= lit(since))


def compute_daily_history(runs: DataFrame) -> DataFrame:
    """Aggregate run counts, counters and mean duration by run type, status and day across all calendars."""
    return runs.groupBy(
        "run_type", "run_status", to_utc_date("start_time").alias("run_day")
    ).agg(
        count("*").alias("runs"),
        count_distinct("calendar_id").alias("calendars"),
        *(
            null_to_zero(F.sum(f"counters.{name}")).alias(name)
            for name in _SUMMED_COUNTERS
        ),
        avg(duration_seconds()).alias("avg_seconds"),
        F.max(struct("start_time", "run_id"))["run_id"].alias("latest_run_id"),
    )


def compute_hourly_health(runs: DataFrame) -> DataFrame:
    """Compute hourly run counts, counters and alarms per job, bucketed by end time (or start time if missing)."""
    counters = [name for name in _SUMMED_COUNTERS if name != "updated_records"]
    rule = ALARM_RULES["ETLErrors"]
    period_stats = (
        runs.groupBy(
            *JOB,
            period_number(
                coalesce("end_time", "start_time"), rule.period_seconds
            ).alias("period"),
        )
        .agg(
            count("*").alias("runs"),
            *(null_to_zero(F.sum(f"counters.{name}")).alias(name) for name in counters),
        )
        .withColumn(
            "breaching",
            col("errors") >= translate("run_type", ERROR_THRESHOLDS, rule.threshold),
        )
    )
    hour = period_start(start_of_period(col("period"), rule.period_seconds), HOUR)
    return (
        with_sustained_breach(period_stats, JOB, rule.periods)
        .groupBy(*JOB, hour.alias("hour_start"))
        .agg(
            *(F.sum(name).alias(name) for name in ("runs", *counters)),
            (
                F.sum("duplicates_prevented")
                >= ALARM_RULES["DuplicatesPrevented"].threshold
            ).alias("surge_alarm"),
            bool_or("in_alarm").alias("error_alarm"),
        )
    )


def build_fetch_metrics(runs: DataFrame) -> DataFrame:
    """Convert government fetch runs into failure and duration metric samples for each calendar."""
    failed = (col("run_status") == FAILED).cast("double")
    value_cols = [
        failed.alias("FetchFailures"),
        duration_seconds().alias("FetchSeconds"),
    ]
    id_cols = [col("calendar_id").alias("resource_id"), col("start_time").alias("ts")]
    return filter_runs(runs, "government_fetch").unpivot(
        id_cols, value_cols, "metric_name", "metric_value"
    )


def find_success_gaps(
    runs: DataFrame, as_of: datetime, max_gap: timedelta = MAX_SUCCESS_GAP
) -> DataFrame:
    """Find intervals longer than ``max_gap`` with no successful run, from each job's first run until ``as_of``.

    Runs are grouped into time buckets of length ``max_gap``. No reportable gap fits inside a bucket, so each is
    reduced to its first and last success before adjacent buckets are compared, regardless of its run count.
    """
    start, cutoff = col("start_time"), lit(as_of)
    past_runs = runs.filter(start <= cutoff)
    success_time = when(is_successful(), start)
    is_first_bucket = row_number().over(Window.partitionBy(JOB).orderBy("span")) == 1

    def build_boundary(condition: Column, first: Column, last: Column) -> Column:
        return when(condition, struct(first.alias("first"), last.alias("last")))

    boundaries = array(
        build_boundary(col("opens_job"), col("first_run"), col("first_run")),
        build_boundary(col("opens_job"), cutoff, cutoff),
        build_boundary(lit(True), col("first_success"), col("last_success")),
    )
    gaps = (
        past_runs.groupBy(
            *JOB,
            floor_to_multiple(unix_micros(start), to_micros(max_gap)).alias("span"),
        )
        .agg(
            F.min(start).alias("first_run"),
            F.min(success_time).alias("first_success"),
            F.max(success_time).alias("last_success"),
        )
        .withColumn("opens_job", is_first_bucket)
        .select(*JOB, inline(boundaries))
        .filter(col("first").isNotNull())
        .select(
            *JOB,
            col("last").alias("gap_start"),
            lead("first")
            .over(Window.partitionBy(JOB).orderBy("first", "last"))
            .alias("gap_end"),
        )
        .filter(micros_between("gap_start", "gap_end") > to_micros(max_gap))
    )
    return (
        lookup_join(past_runs, gaps, JOB, "inner")
        .groupBy(gaps.columns)
        .agg(
            count_if((start > col("gap_start")) & (start < col("gap_end"))).alias(
                "attempts"
            )
        )
        .select(
            *gaps.columns,
            shifted("gap_start", max_gap).alias("overdue_at"),
            "attempts",
            (col("gap_end") == cutoff).alias("ongoing"),
        )
    )


def update_job_totals(new_runs: DataFrame, totals: DataFrame) -> DataFrame:
    """Return updated ``JOB_TOTALS_SCHEMA`` rows for jobs in ``new_runs``, without adding those runs to ``runs_since``.

    A newer success resets that count. ``needs_recount`` is set if previously processed runs started after that success.
    """
    start = col("start_time")
    existing = col("known")
    success_time = when(is_successful(), start)
    batch_totals = new_runs.groupBy(JOB).agg(
        F.min(start).alias("first"),
        F.max(start).alias("last"),
        F.max(success_time).alias("success"),
    )
    has_newer_success = isnotnull("success") & ~null_to_false(
        col("success") <= existing["last_success"]
    )
    return batch_totals.join(
        totals.select(*JOB, struct("*").alias("known")), JOB, "left"
    ).select(
        *JOB,
        least("first", existing["first_run"]).alias("first_run"),
        greatest("last", existing["last_run"]).alias("last_run"),
        greatest("success", existing["last_success"]).alias("last_success"),
        null_to_zero(when(~has_newer_success, existing["runs_since"])).alias(
            "runs_since"
        ),
        (
            has_newer_success & null_to_false(col("success") < existing["last_run"])
        ).alias("needs_recount"),
    )


def add_runs_since_success(totals: DataFrame, runs: DataFrame) -> DataFrame:
    """Increment each job's ``runs_since`` by the runs started after its last success, or by all runs if it has none."""
    joined = lookup_join(runs, totals.select(*JOB, "last_success"), JOB, "inner")
    counts = (
        joined.filter(~null_to_false(col("start_time") <= col("last_success")))
        .groupBy(JOB)
        .count()
    )
    runs_since = col("runs_since") + null_to_zero("count")
    return (
        totals.join(counts, JOB, "left")
        .withColumn("runs_since", runs_since)
        .drop("count")
    )


def job_status(totals: DataFrame, max_gap: timedelta = MAX_SUCCESS_GAP) -> DataFrame:
    """Compute due times from ``JOB_TOTALS_SCHEMA`` rows, flagging jobs overdue as of the latest run of any job."""
    due_at = shifted(coalesce("last_success", "first_run"), max_gap)
    is_overdue = totals.agg(F.max("last_run")).scalar() > due_at
    return totals.select(
        *JOB,
        "last_success",
        "runs_since",
        due_at.alias("due_at"),
        is_overdue.alias("overdue"),
    )
