"""Physical deletion of expired usage data, and read-only queries on the usage table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, regexp_extract, trunc

from daymark.functions.instants import to_utc_date
from daymark.operators.tallies import sum_by_key
from daymark.operators.usage import history, metering
from daymark.plans.runs import Run
from daymark.plans.usage.items import (
    MAINTENANCE_TIMES,
    USAGE_ITEMS,
    run_maintenance_at,
    get_usage_table,
    get_usage_table_for_run,
)
from daymark.session import materialize, scratch_scope
from daymark.sources.periods import collect_distinct_periods
from daymark.sources.versions import VersionedTable


def _read_requested_items(
    spark: SparkSession, output: str, queries: DataFrame
) -> DataFrame:
    """Read the items for the queried days and months. Files in other partitions are not listed or opened."""
    table = get_usage_table(spark, output)
    requested_periods = set(
        map(tuple, queries.select("period_kind", "period_start").distinct().collect())
    )
    return table.read(
        [
            day
            for day in table.folders()
            if requested_periods & {("day", day), ("month", day.replace(day=1))}
        ]
    )


def look_up_usage(spark: SparkSession, output: str, queries: DataFrame) -> DataFrame:
    """List the stored items for each ``user_id``, ``period_kind`` (day or month) and ``period_start``."""
    return history.find_usage(queries, _read_requested_items(spark, output, queries))


def report_held_usage(
    spark: SparkSession, output: str, queries: DataFrame
) -> DataFrame:
    """Summarise the data still in ``usage_items`` for each ``user_id`` and month beginning on ``month_start``."""
    months = queries.select(
        lit("month").alias("period_kind"), col("month_start").alias("period_start")
    )
    return history.summarise_stored_usage(
        queries, _read_requested_items(spark, output, months)
    )


def _count_items_by_folder(
    storage: VersionedTable, folders: list[str], as_of: datetime
) -> DataFrame:
    """Count the total and expired items in each ``folder``."""
    folders_df = storage.spark.range(1).select(
        explode(lit(folders).cast("array<string>")).alias("folder")
    )
    items = storage.read_folders(folders).withColumn(
        "file", col("_metadata.file_path") if folders else lit("")
    )
    metrics = {"items": True, "expired_items": metering.has_expired(as_of)}
    folder = regexp_extract("file", "([^/]+/[^/]+/[^/]+)/[^/]+$", 1)
    counts_by_file = sum_by_key(["file"], (items, metrics)).withColumn("folder", folder)
    return sum_by_key(
        ["folder"],
        (folders_df, {}),
        (counts_by_file, {name: col(name) for name in metrics}),
    )


def _erase_expired_items(run: Run) -> DataFrame:
    table = get_usage_table_for_run(run)
    is_expired = metering.has_expired(run.time)
    storage = table.storage
    if not storage.labelled(run.id):
        days = collect_distinct_periods(table.read().filter(is_expired), "usage_day")
        table.replace(table.read(days).filter(~is_expired), days, run.id)
    storage.give_up(storage.versions()[:-1])
    unreferenced_folders = storage.unneeded(abandoned=True)
    erasure_plan = run.record(
        "erasure_plans", _count_items_by_folder(storage, unreferenced_folders, run.time)
    )
    storage.delete(unreferenced_folders)
    report_columns = {
        "is_deleted": ~col("folder").isin(storage.unneeded(abandoned=True)),
        "folder": concat(lit(f"{storage.path}/"), "folder"),
    }
    return run.record("erasure_reports", erasure_plan.withColumns(report_columns))


def erase_expired_usage(
    spark: SparkSession, output: str, run_time: datetime = MAINTENANCE_TIMES[-1]
) -> DataFrame:
    """Delete expired items from ``usage_items``, expire all older versions, and list the unreferenced folders.

    The new version is committed first, so live items stay readable if the run is interrupted. Only unreferenced
    folders written by the current process are deleted. The rest are reported with ``is_deleted`` false, and their
    items remain until the storage owner deletes them. The report is also appended to ``erasure_reports``.
    """
    return _erase_expired_items(
        Run.start(spark, "usage_erasure", output, output, run_time, reads=[USAGE_ITEMS])
    )


def usage_erasure_workflow(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    retention_days: int = metering.RETENTION_DAYS,
) -> DataFrame:
    """Run ``usage_items`` maintenance, erase expired items, and report what remains per user and month with calls."""
    tables = ["usage_events", USAGE_ITEMS]
    run = Run.start(
        spark,
        "usage_erasure_workflow",
        source,
        output,
        MAINTENANCE_TIMES[-1],
        retention_days,
        reads=tables,
    )
    # Clean up the loads' scratch tables, which also contain expired items.
    with scratch_scope(spark):
        run_maintenance_at(run, MAINTENANCE_TIMES, retention_days)
    _erase_expired_items(run.step("usage_erasure"))
    user_months = run.read("usage_events").select(
        "user_id", trunc(to_utc_date("ts"), "month").alias("month_start")
    )
    return report_held_usage(
        spark, run.output, materialize(user_months.distinct(), "asked-months")
    )
