"""Streaming jobs for service monitoring: dashboard statistics, error alarms and overdue jobs."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daymark.functions.columns import null_to_false, translate
from daymark.functions.instants import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    period_number,
    period_start,
    shifted,
    start_of_period,
)
from daymark.operators.monitoring import alarms, metrics, run_log
from daymark.operators.usage.calls import is_server_error
from daymark.session import run_in_parallel, materialize
from daymark.sources.outputs import OutputTable
from daymark.streaming.jobs import StreamingJob
from daymark.streaming.replay import DEFAULT_NUM_BATCHES, replay
from daymark.streaming.sinks import BatchLog, LiveTable, batch_label, computed_once
from daymark.streaming.usage import ALLOWED_DELAY, replay_calls

# Dashboard aggregation period per metric. Unlisted metrics default to five minutes.
DASHBOARD_PERIODS = {
    "completeness": DAY,
    "RecordsExtracted": HOUR,
    "DuplicatesPrevented": HOUR,
    "HolidayDataQualityScore": HOUR,
}

# An endpoint's alarm is raised after this many consecutive periods with a server error count at or above the threshold.
ERROR_ALARM_PERIODS = 2
ERROR_ALARM_THRESHOLD = 5


def dashboard_statistics(spark: SparkSession, output: str) -> LiveTable:
    """Return the table maintained by ``keep_dashboard_statistics``."""
    return LiveTable(
        spark,
        f"{output}/dashboard_statistics",
        ["metric_name", "period_start", "period_seconds"],
    )


def keep_dashboard_statistics(
    points: DataFrame, output: str, lateness: timedelta | None = None
) -> StreamingJob:
    """Build a job that aggregates each metric per period across all resources. Late samples update their period.

    The state holds one row per metric and period. If ``lateness`` is set, a watermark finalizes periods once
    they are at least that far behind the stream, and further samples for those periods are dropped.
    """
    table = dashboard_statistics(points.sparkSession, output)
    period_seconds = translate("metric_name", DASHBOARD_PERIODS, FIVE_MINUTES)
    period_columns = {
        "period_seconds": period_seconds,
        "period_start": period_start("ts", period_seconds),
    }
    samples = metrics.filter_finite_samples(points).withColumns(period_columns)
    if lateness is not None:
        watermark_delay = lateness + timedelta(seconds=max(DASHBOARD_PERIODS.values()))
        samples = samples.withWatermark(
            "period_start", f"{watermark_delay.total_seconds():.6f} seconds"
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as changes:
            table.update(changes, batch_id)

    statistics = metrics.with_mean(
        samples.groupBy(*table.keys).agg(*metrics.period_aggregates())
    )
    return StreamingJob("metric_rollup", statistics, upsert_batch, "update")


def stream_metric_rollup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay all metric samples and return the resulting dashboard statistics."""
    output = replay(
        spark,
        source,
        "metric_points",
        col("ts"),
        keep_dashboard_statistics,
        output,
        batches,
    )
    return dashboard_statistics(spark, output).read()


class ErrorAlarms:
    """Raises and clears per-endpoint server error alarms from calls ordered by ``received_at``.

    Calls that exceed the allowed delay are dropped, so once the stream is that far past a period, its count
    is final and any resulting alarm state change is appended to ``alarm_log``. State is retained only for
    errors in open periods and the few preceding ones. An event-time watermark would not work here: a single
    call with a future timestamp would close periods that are still receiving data.
    """

    COLUMNS = ("event_id", "endpoint", "ts", "received_at", "status_code")
    _ERRORS = "event_id bigint, endpoint string, period bigint"
    _PROGRESS = "first_open bigint"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.log = BatchLog(spark, f"{output}/alarm_log")
        self._errors = BatchLog(spark, f"{output}/recent_errors")
        self._progress = BatchLog(spark, f"{output}/progress")

    def watch(self, events: DataFrame) -> StreamingJob:
        """Build a job that logs each alarm state change as soon as it is final."""
        return StreamingJob("error_alarms", events.select(*self.COLUMNS), self._advance)

    def finish(self) -> DataFrame:
        """Evaluate the remaining open periods at the end of the stream and return the full alarm log."""
        changes = self._changes(
            self._errors.latest(self._ERRORS),
            self._progress.latest(self._PROGRESS),
            None,
        )
        OutputTable(self.log.spark, self.log.path).store(changes, "end")
        return self.log.log()

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        lateness_cutoff = shifted("received_at", -ALLOWED_DELAY)
        progress = batch.select(
            period_number(lateness_cutoff, FIVE_MINUTES).alias("first_open")
        )
        errors = batch.filter(
            is_server_error() & (col("ts") >= lateness_cutoff)
        ).select(
            "event_id", "endpoint", period_number("ts", FIVE_MINUTES).alias("period")
        )
        prev_progress = self._progress.latest(self._PROGRESS, before=label)
        if prev_progress is not None:
            is_stale = col("period") < prev_progress.scalar() - ERROR_ALARM_PERIODS
            errors = errors.union(
                self._errors.latest(self._ERRORS, before=label)
            ).filter(~null_to_false(is_stale))
            progress = progress.union(prev_progress)
        recent_errors, new_progress = run_in_parallel(
            lambda: self._errors.write(errors.distinct(), label),
            lambda: self._progress.write(
                progress.agg(F.max("first_open").alias("first_open")), label
            ),
        )
        self.log.store(self._changes(recent_errors, prev_progress, new_progress), label)

    def _changes(
        self,
        errors: DataFrame,
        prev_progress: DataFrame | None,
        new_progress: DataFrame | None,
    ) -> DataFrame:
        """Return the alarm state changes for periods that closed between ``prev_progress`` and ``new_progress``."""
        period = col("period")
        counts = errors.groupBy("endpoint", period).count()
        changes = alarms.find_state_changes(
            counts, ["endpoint"], ERROR_ALARM_THRESHOLD, ERROR_ALARM_PERIODS
        )
        if prev_progress is not None:
            changes = changes.filter(~null_to_false(period < prev_progress.scalar()))
        if new_progress is not None:
            changes = changes.filter(period < new_progress.scalar())
        changed_at = start_of_period(period + 1, FIVE_MINUTES).alias("changed_at")
        server_errors = col("count").alias("server_errors")
        return changes.select("endpoint", changed_at, "new_state", server_errors)


def stream_error_alarms(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay all calls and return every state change of each endpoint's server error alarm."""

    def build_job(events: DataFrame, output_dir: str) -> StreamingJob:
        return ErrorAlarms(spark, output_dir).watch(events)

    return ErrorAlarms(
        spark,
        replay_calls(spark, source, build_job, output, batches, ErrorAlarms.COLUMNS),
    ).finish()


def keep_job_status(runs: DataFrame, output: str) -> StreamingJob:
    """Maintain ``job_status`` as of the latest run across all jobs, so inactive jobs also become overdue.

    Each batch incrementally updates ``job_totals`` for the jobs it contains. A recount is needed only when a success
    arrives after later runs of the same job, and it reads only the ``seen_runs`` since that success.
    """
    spark = runs.sparkSession
    seen_runs, status_log = (
        BatchLog(spark, f"{output}/{name}") for name in ("seen_runs", "job_status")
    )
    totals = LiveTable(
        spark, f"{output}/job_totals", run_log.JOB, run_log.JOB_TOTALS_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        runs_to_count = seen_runs.append_arrivals(
            batch.withColumn("arrival", period_number("start_time", HOUR)), label
        )
        job_totals = materialize(
            run_log.update_job_totals(runs_to_count, totals.read_or_empty(batch_id)),
            "job-totals",
        )
        jobs_to_recount = job_totals.filter("needs_recount")
        start_hour = jobs_to_recount.agg(
            F.min(period_number("last_success", HOUR))
        ).first()[0]
        if start_hour is not None:
            prev_runs = seen_runs.read(
                seen_runs.arrived([start_hour, math.inf], before=label),
                runs_to_count.schema,
            )
            runs_to_count = runs_to_count.unionByName(
                prev_runs.join(jobs_to_recount, run_log.JOB, "left_semi")
            )
        totals.update(
            run_log.add_runs_since_success(
                job_totals.drop("needs_recount"), runs_to_count
            ),
            batch_id,
        )
        status_log.store(run_log.job_status(totals.read(batch_id + 1)), label)

    return StreamingJob(
        "overdue_jobs",
        runs.select(*run_log.JOB, "start_time", "run_status"),
        process_batch,
    )


def stream_overdue_jobs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay all run records and return each job's last success and overdue status."""
    output = replay(
        spark, source, "etl_runs", col("start_time"), keep_job_status, output, batches
    )
    return OutputTable(spark, f"{output}/job_status").latest()
