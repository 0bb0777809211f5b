"""Read, restore and expire versions of the holiday table, and bucket it for large merges."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.operators.holidays.items import STORE
from daymark.operators.tallies import sum_by_key
from daymark.plans.feeds import weekly
from daymark.plans.runs import REPORTING_TIME, Run, YearRange
from daymark.plans.store import maintenance
from daymark.sources.holiday_table import country_year_partition, get_holiday_table
from daymark.sources.versions import BucketSpec

# How long a version is retained after it has been superseded.
VERSION_RETENTION_DAYS = 90

# The columns tracked for changes in an item's history.
IMAGE_COLUMNS = ("holiday_date", "holiday_name", "holiday_type", "country", "is_fixed")

# Each bucket is sorted by a single task, which needs about 200 MB at this size.
ITEMS_PER_BUCKET = 400_000
_MIN_BUCKETS = 4


def read_store_version(
    spark: SparkSession, output: str, version: int | None = None
) -> DataFrame:
    """Read a version of ``holiday_store``, defaulting to the latest."""
    table = get_holiday_table(spark, output)
    return table.latest() if version is None else table.read(table.numbered(version))


def list_store_versions(spark: SparkSession, output: str) -> DataFrame:
    """List each version of ``holiday_store`` with its job, timestamp and counts of written and deleted items."""
    return get_holiday_table(spark, output).log()


def read_item_history(spark: SparkSession, output: str) -> DataFrame:
    """Return the ranges of consecutive retained versions over which each item was unchanged."""
    return get_holiday_table(spark, output).history(IMAGE_COLUMNS)


def restore_store_version(
    spark: SparkSession, output: str, version: int, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Roll back to ``version`` by committing a new version with the same contents. Returns the version log."""
    run = Run.start(
        spark, "store_restore", output, output, run_time, version, reads=[STORE]
    )
    run.store().restore(version, run.author)
    return run.store().log()


def remove_store_versions(
    spark: SparkSession,
    output: str,
    run_time: datetime = REPORTING_TIME,
    keep_days: int = VERSION_RETENTION_DAYS,
) -> DataFrame:
    """Expire versions superseded at least ``keep_days`` ago, and list the folders left unreferenced.

    Only unreferenced folders written by the current process are deleted. The rest are listed with ``is_deleted``
    false on this and every later call, until the storage owner deletes them.
    """
    table = get_holiday_table(spark, output)
    table.give_up(table.superseded_by(run_time - timedelta(days=keep_days)))
    unreferenced_folders = table.unneeded()
    table.delete(unreferenced_folders)
    remaining_folders = set(table.unneeded())
    report_rows = [
        (f"{table.path}/{folder}", folder not in remaining_folders)
        for folder in unreferenced_folders
    ]
    return spark.createDataFrame(report_rows, "folder string, is_deleted boolean")


def _roll_back_last_job(run: Run) -> None:
    run.store().restore(run.store().last().number - 1, run.author)


def store_history_workflow(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run six months of scheduled jobs on ``holiday_store``, and return item history across the retained versions.

    The table is deduplicated in March, migrated in April and loaded in May. A purge on 1 June is rolled back the next
    day, and old versions are expired on 1 July. ``output`` must not contain another job's ``holiday_store``.
    """
    schedule = {
        (1, 1, "store_import"): lambda run: run.store().lay_out(
            run.current(STORE), run.author
        ),
        (3, 1, "store_deduplication"): lambda run: maintenance.deduplicate(
            run, run.current(STORE)
        ),
        (4, 1, "legacy_key_migration"): maintenance.migrate_keys,
        (5, 1, "holiday_store_upsert"): weekly.upsert_feed,
        (6, 1, "country_purge"): maintenance.purge,
        (6, 2, "store_restore"): _roll_back_last_job,
    }
    workflow_run = Run.start(
        spark,
        "store_history",
        source,
        output,
        REPORTING_TIME,
        reads=["holiday_feed", STORE],
    )
    if not all(
        version.label.startswith(workflow_run.id)
        for version in workflow_run.store().versions()
    ):
        raise FileExistsError(
            f"{workflow_run.store().path} has a history of its own already. Use a new folder."
        )
    for (month, day, job_name), job_fn in schedule.items():
        run = replace(
            workflow_run.step(job_name),
            time=datetime(workflow_run.time.year, month, day, tzinfo=UTC),
        )
        if not run.store().labelled(run.id):
            job_fn(run)
    remove_store_versions(spark, workflow_run.output, workflow_run.time)
    return read_item_history(spark, workflow_run.output)


def _compute_bucket_count(item_count: int, layout: BucketSpec | None) -> int:
    """Double the current bucket count until the items fit, so that a growing table is rarely rebucketed."""
    bucket_count = layout.count if layout else _MIN_BUCKETS
    while bucket_count * ITEMS_PER_BUCKET < item_count:
        bucket_count *= 2
    return bucket_count


def bucketed_store_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    years: YearRange | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket ``holiday_store`` by its key if needed, then upsert the feed records into it.

    Later merges join without shuffling the stored items, regardless of load size. Each bucket is processed by one
    task, so the default bucket count scales with the number of stored items and feed records. Returns one row per
    country and year with its item count, the number of items written by the merge, and a ``kept_files`` flag.
    """
    tables = ["holiday_feed", STORE]
    run = Run.start(
        spark,
        "bucketed_store_merge",
        source,
        output,
        run_time,
        years,
        buckets,
        reads=tables,
    )
    table = run.store()
    merge_run = run.step("holiday_store_upsert")
    base_version = table.last(before=merge_run.id)
    if buckets is None:
        buckets = _compute_bucket_count(
            merge_run.current(STORE).count() + run.read("holiday_feed").count(),
            base_version and base_version.buckets,
        )
    if not (
        base_version and base_version.buckets and base_version.buckets.count == buckets
    ):
        base_version = table.lay_out(
            run.current(STORE), run.step("store_bucketing").author, buckets
        )
    _, store = weekly.upsert_feed(merge_run, years)
    merged_version = table.labelled(merge_run.id)
    unchanged_partitions = [
        name
        for name, _folder in base_version.partitions.items()
        & merged_version.partitions.items()
    ]
    items, changes = (
        df.withColumn("country_year", country_year_partition())
        for df in (store, table.changes(merged_version))
    )
    counts = sum_by_key(
        ["country_year"], (items, {"items": True}), (changes, {"items_written": True})
    )
    return counts.withColumn(
        "kept_files", col("country_year").isin(unchanged_partitions)
    )
