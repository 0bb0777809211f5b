"""Incrementally maintain per-calendar counts from the holiday table's change feed."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnotnull,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from daymark.functions.columns import null_to_false, literal_struct_array
from daymark.operators.holidays import summary
from daymark.operators.holidays.deduplication import DEDUP_KEY
from daymark.operators.holidays.items import ITEM_KEY, PARTITION_KEY, STORE
from daymark.operators.keyed import (
    BROADCAST_KEYS,
    Edits,
    get_latest_per_key,
    build_key_filter,
)
from daymark.operators.tallies import union_all
from daymark.plans.runs import REPORTING_TIME, Run
from daymark.plans.store import cleanup, maintenance
from daymark.session import run_in_parallel, materialize
from daymark.sources import filesystem
from daymark.sources.holiday_table import get_holiday_table
from daymark.sources.keyed_table import KeyedTable
from daymark.streaming.jobs import StreamingJob
from daymark.streaming.replay import DEFAULT_NUM_BATCHES, ReplaySource
from daymark.streaming.sinks import BatchLog, LiveTable, LiveTotals, batch_label

_IMAGE_TYPE = "struct<holiday_date: date, holiday_name: string, regions: array<string>, data_source: string>"
_CHANGES_SCHEMA = f"version int, calendar_id bigint, pk string, sk string, old {_IMAGE_TYPE}, new {_IMAGE_TYPE}"
_SUMMARY_SCHEMA = f"calendar_id bigint, pk string, version int, {', '.join(f'{name} bigint' for name in summary.COUNT_COLUMNS)}"
_DUPLICATE_COUNTS_SCHEMA = "calendar_id bigint, pk string, holiday_date date, holiday_name string, copies bigint"


def _prune_change_images(changes: DataFrame) -> DataFrame:
    """Prune the ``old`` and ``new`` row images to the fields needed for the counts."""

    def prune_image(image_col: str) -> Column:
        image = struct(
            *(col(image_col)[name].alias(name) for name in summary.IMAGE_COLUMNS)
        )
        return when(isnotnull(image_col), image).alias(image_col)

    return changes.select("version", *ITEM_KEY, prune_image("old"), prune_image("new"))


class StoreSummary:
    """Maintains ``store_summary`` from a change stream whose batches arrive in version order.

    A batch may contain a partial version or several versions. Each batch reads and writes only the affected
    partitions, and logs their counts after each version to ``summary_history``.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output
        self.current = LiveTable(
            spark,
            f"{output}/store_summary",
            PARTITION_KEY,
            _SUMMARY_SCHEMA,
            is_live="items > 0",
        )
        self.history = BatchLog(spark, f"{output}/summary_history")
        self._copies = LiveTotals(
            spark,
            f"{output}/holiday_copies",
            DEDUP_KEY,
            _DUPLICATE_COUNTS_SCHEMA,
            is_live="copies > 0",
            aggregates={"copies": F.sum},
        )

    def keep(self, changes: DataFrame) -> StreamingJob:
        """Build a job that applies change records, each with a ``version``, keys, and ``old`` and ``new`` images."""
        return StreamingJob("store_summary", changes, self._apply)

    def as_of(self, versions: Mapping[str, int]) -> DataFrame:
        """Return the summary as of each given version, with the version's name in the ``stage`` column."""
        stage_records = (
            {"stage": stage, "number": version} for stage, version in versions.items()
        )
        stages = literal_struct_array(stage_records, "stage string, number int")
        superseded_by = lead("version").over(
            Window.partitionBy(PARTITION_KEY).orderBy("version", "batch_id")
        )
        return (
            self.history.log()
            .withColumn("superseded_by", superseded_by)
            .select("*", inline(stages))
            .filter(
                (col("version") <= col("number"))
                & ~null_to_false(col("superseded_by") <= col("number"))
            )
            .filter(self.current.is_live)
            .select("stage", *PARTITION_KEY, *summary.COUNT_COLUMNS)
        )

    def catch_up(self, table: KeyedTable) -> None:
        """Process the versions published since the last call, one batch per version.

        The first call bootstraps from the latest snapshot. Later calls fail if a required version has been removed.
        """
        input_dir = f"{self._output}/summary_inbox"
        job = self.keep(
            self._spark.readStream.schema(_CHANGES_SCHEMA).parquet(
                f"{input_dir}/[0-9]*"
            )
        )

        def process_available() -> None:
            job.start(
                f"{self._output}/summary_checkpoint", availableNow=True
            ).awaitTermination()

        if version_dirs := filesystem.find(self._spark, f"{input_dir}/[0-9]*"):
            process_available()
        for version in table.versions()[
            int(version_dirs[-1].rpartition("/")[2]) + 1 if version_dirs else -1 :
        ]:
            changes = (
                table.changes(table.numbered(version.number))
                if version_dirs
                else table.snapshot(version)
            )
            staging_dir = filesystem.new_owned_folder(self._spark, f"{input_dir}/draft")
            _prune_change_images(changes).write.parquet(staging_dir)
            filesystem.move(
                self._spark, staging_dir, f"{input_dir}/{version.number:09d}"
            )
            process_available()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        net_changes = materialize(summary.net_effects(batch), "net-effects")
        key_filter = build_key_filter(net_changes, PARTITION_KEY, BROADCAST_KEYS)
        duplicate_counts, prev_summary = (
            table.read_or_empty(batch_id, key_filter)
            for table in (self._copies, self.current)
        )

        def update_counts() -> None:
            counts = summary.compute_counts_by_version(
                net_changes, duplicate_counts, prev_summary
            ).withColumn("batch_id", lit(batch_id))
            logged_counts = self.history.write(counts, batch_label(batch_id)).drop(
                "batch_id"
            )
            self.current.update(
                get_latest_per_key(logged_counts, PARTITION_KEY, ["version"]), batch_id
            )

        run_in_parallel(
            update_counts,
            lambda: self._copies.update(
                summary.compute_copy_deltas(net_changes), batch_id
            ),
        )


def refresh_store_summary(spark: SparkSession, output: str) -> DataFrame:
    """Incrementally update ``store_summary`` to the latest ``holiday_store`` version and return it."""
    store_summary = StoreSummary(spark, output)
    store_summary.catch_up(get_holiday_table(spark, output))
    return store_summary.current.read_or_empty().drop("version")


def stream_store_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Load, clean and purge a new holiday table, replay its change feed, and return the summary after each stage.

    The table is created separately under ``summarised``, so any ``holiday_store`` in ``output`` is not modified.
    """
    run = Run.start(
        spark,
        "stream_store_summary",
        source,
        output and f"{output}/summarised",
        run_time,
        reads=[STORE],
    )
    stages = {stage: run.step(stage) for stage in ("loaded", "cleaned", "purged")}
    table = run.store()
    empty_store = table.read(
        table.lay_out(table.read(None), run.step("created").author)
    )
    stages["loaded"].edit_store(empty_store, Edits(run.read(STORE)))
    cleanup.clean_store(stages["cleaned"], stages["cleaned"].current(STORE))
    maintenance.purge(stages["purged"])

    changes = union_all(
        *(_prune_change_images(table.changes(version)) for version in table.versions())
    )
    # Changes within a version are unordered, and a batch boundary may fall anywhere among them.
    arrival = col("version") + pmod(xxhash64(*ITEM_KEY), lit(1_024)) / 1_024
    replay_source = ReplaySource(STORE, changes, arrival, lambda: run.id)
    output_dir = replay_source.replay(
        lambda feed, path: StoreSummary(spark, path).keep(feed), output, batches
    )
    return StoreSummary(spark, output_dir).as_of(
        {stage: table.labelled(step.id).number for stage, step in stages.items()}
    )
