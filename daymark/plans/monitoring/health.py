"""Metric statistics, alarms, and the health of the load jobs.

Each report combines the input table with the logs written by this library's load jobs, in either the source folder
or the ``output`` folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daymark.operators.monitoring import alarms, anomalies, metrics, run_log
from daymark.plans.runs import REPORTING_TIME
from daymark.sources.tables import read_history
from daymark.streaming.progress import read_stream_progress


def metric_rollup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate each metric series into five-minute, hourly and daily statistics."""
    return metrics.roll_up(read_history(spark, source, "metric_points", output))


def cache_hit_rate(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each cache's hit rate per five-minute window, flagging an alarm when it stays below 80 percent."""
    return alarms.compute_hit_rates(
        read_history(spark, source, "metric_points", output)
    )


def metric_alarm_episodes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the episodes during which a metric series breached its alarm rule."""
    return alarms.find_alarm_episodes(
        read_history(spark, source, "metric_points", output)
    )


def etl_run_history(
    spark: SparkSession,
    source: str,
    run_type: str | None = None,
    status: str | None = None,
    since: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Aggregate run counters and durations by job type, status and day, with optional filters.

    Streaming micro-batches logged in ``output`` are included as runs without a calendar.
    """
    runs = read_history(spark, source, "etl_runs", output)
    if output:
        runs = runs.unionByName(
            read_stream_progress(spark, output).select(runs.columns)
        )
    return run_log.compute_daily_history(
        run_log.filter_runs(runs, run_type, status, since)
    )


def missed_runs(
    spark: SparkSession,
    source: str,
    as_of: datetime = REPORTING_TIME,
    output: str | None = None,
) -> DataFrame:
    """Find gaps of more than 30 days in which a job had no successful run."""
    return run_log.find_success_gaps(
        read_history(spark, source, "etl_runs", output), as_of
    )


def etl_run_alarms(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the episodes during which a calendar's government fetches failed or came close to timing out."""
    runs = read_history(spark, source, "etl_runs", output)
    return alarms.find_alarm_episodes(
        run_log.build_fetch_metrics(runs), alarms.FETCH_ALARM_RULES
    )


def etl_run_anomaly_detection(
    spark: SparkSession,
    source: str,
    threshold: float = anomalies.ANOMALY_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Score each load run against its job's baseline and flag anomalies for review."""
    return anomalies.score_runs(
        read_history(spark, source, "etl_runs", output), threshold
    )
