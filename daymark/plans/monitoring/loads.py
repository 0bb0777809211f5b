"""A monitored load whose runs and metrics are evaluated together with the run history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from daymark.functions.columns import null_to_zero
from daymark.functions.instants import HOUR, period_start
from daymark.operators.holidays import quality
from daymark.operators.holidays.items import STORE
from daymark.operators.monitoring import run_log
from daymark.plans.feeds import unified
from daymark.plans.runs import REPORTING_TIME, Run
from daymark.plans.store import checks
from daymark.sources.tables import OUTPUT_LOG_TABLES, read_history, get_schema_ddl

ALARMS = ["surge_alarm", "error_alarm", "quality_alarm", "issue_alarm"]

_JOB_HOUR_KEY = [*run_log.JOB, "hour_start"]


def _compute_hourly_quality(run: Run, refresh_report: DataFrame) -> DataFrame:
    """Return this run's published quality score and issue count per calendar and hour, with their alarm flags."""
    metric_log = run.table(OUTPUT_LOG_TABLES["metric_points"])
    run_writes = [
        write for write in metric_log.writes() if write.label.startswith(run.id)
    ]
    quality_alarms = refresh_report.select(
        "calendar_id", (col("recommendation") == quality.REVIEW).alias("quality_alarm")
    )
    score, issue_count = (
        null_to_zero(F.max(when(col("metric_name") == name, col("metric_value"))))
        for name in (unified.SCORE_METRIC, checks.ISSUES_METRIC)
    )
    return (
        metric_log.read(run_writes, get_schema_ddl("metric_points"))
        .groupBy(
            col("resource_id").alias("calendar_id"),
            period_start("ts", HOUR).alias("hour_start"),
        )
        .agg(
            lit(unified.RUN_TYPE).alias("run_type"),
            score.alias("quality_score"),
            issue_count.alias("issues_found"),
        )
        .join(quality_alarms, "calendar_id")
        .withColumns(
            {
                "issues_found": col("issues_found").cast("bigint"),
                "issue_alarm": col("issues_found") > 0,
            }
        )
    )


def monitored_load_workflow(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    threshold: int = quality.MONTHLY_THRESHOLD,
) -> DataFrame:
    """Run the unified refresh and the daily validation, then report each job's runs and alarms by hour.

    New runs are logged to ``run_log`` with the run time as their end time, and their metrics to ``metrics``. The
    report is built from these logs and the run history, and written to ``load_health``. Triggered alarms are
    appended to ``alerts``, excluding any that an earlier report already raised.
    """
    input_tables = ["source_files", "etl_runs", STORE]
    run = Run.start(
        spark, "monitored_load", source, output, run_time, threshold, reads=input_tables
    )
    refresh_report, store = unified.refresh(run, threshold, timed=False)
    checks.validate_and_publish(run.step("validation"), store)

    hourly_health = run_log.compute_hourly_health(
        read_history(spark, source, "etl_runs", run.output)
    )
    report = run.write(
        "load_health",
        hourly_health.join(
            _compute_hourly_quality(run, refresh_report), _JOB_HOUR_KEY, "left"
        ),
    )
    alerts = (
        report.unpivot(_JOB_HOUR_KEY, ALARMS, "alarm", "is_raised")
        .filter("is_raised")
        .drop("is_raised")
    )
    existing_alerts = run.table("alerts").log(alerts.schema)
    run.record(
        "alerts",
        (
            alerts
            if existing_alerts is None
            else alerts.join(existing_alerts, alerts.columns, "left_anti")
        ),
    )
    return report
