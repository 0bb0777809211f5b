"""Replay a stored table through a streaming job in arrival order."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lpad

from daymark.operators.tallies import union_all
from daymark.session import default_settings, new_scratch_folder
from daymark.sources import filesystem
from daymark.sources.outputs import OutputTable
from daymark.sources.tables import input_path, read_table, list_revisions
from daymark.streaming.jobs import StreamingJob
from daymark.streaming.progress import ProgressLog

DEFAULT_NUM_BATCHES = 3

_QUANTILE_ERROR = 0.01

_DELIVERY_OPTIONS = {
    # A staged batch may consist of a few large files, which can be split across tasks only by row group.
    "parquet.block.size": str(4 * 2**20),
    # The staged data is short-lived, and dictionary encoding would take a third of the write time.
    "parquet.enable.dictionary": "false",
}
_DELIVERY_SETTINGS = {
    # With one open writer per output partition, a task does not have to sort its input before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

JobFactory = Callable[[DataFrame, str], StreamingJob]


def fingerprint_tables(spark: SparkSession, source: str, *tables: str) -> str:
    """Return a fingerprint that identifies the contents of the given input tables."""
    revision_counts = [len(list_revisions(spark, source, table)) for table in tables]
    return f"{filesystem.fingerprint(spark, [input_path(source, table) for table in tables])}-{sum(revision_counts)}"


@dataclass(frozen=True)
class ReplaySource:
    """Stored ``rows`` to replay in ``arrival`` order. ``state`` returns a fingerprint used to detect changes to them.

    Any ``closing`` rows are sent last, in a separate batch.
    """

    name: str
    rows: DataFrame
    arrival: Column
    state: Callable[[], str]
    closing: DataFrame | None = None

    def replay(
        self,
        job_factory: JobFactory,
        output: str | None = None,
        batches: int = DEFAULT_NUM_BATCHES,
    ) -> str:
        """Stream the rows through a job in roughly equal batches and return the job's output directory.

        The rows are partitioned by arrival into staged batches, each of which may span several files. These are
        moved into the stream's input directory one at a time, at the end of a micro-batch, when the stream is not
        listing files and so cannot read a partial batch. Staging uses the shared directory, and an uninterrupted
        replay deletes its staged data.

        If ``output`` is set, progress is logged there and calling again resumes the replay. Resuming raises
        ``RuntimeError`` if the rows have changed since the replay started.
        """
        if batches < 1:
            raise ValueError("A stream needs at least one batch.")
        spark = self.rows.sparkSession
        staging_dir = new_staging_dir = new_scratch_folder(spark, "replay")
        progress = OutputTable(spark, f"{output}/replay") if output else None
        if progress:
            fingerprint = self.state()
            marker = spark.range(1, numPartitions=1).select(
                lit(fingerprint).alias("state"), lit(staging_dir).alias("staging")
            )
            initial_fingerprint, staging_dir = progress.write(marker, "begun").first()
            if initial_fingerprint != fingerprint:
                raise RuntimeError(
                    f"{self.name} has changed since its replay into {output} began. Use a new folder."
                )
            if progress.writes()[-1].label == "ended":
                return output

        output = output or new_scratch_folder(spark, "stream")
        pending_dirs = self._waiting_deliveries(batches, f"{staging_dir}/cut")
        self._stream(
            pending_dirs,
            f"{staging_dir}/inbox",
            job_factory,
            output,
            is_logged=bool(progress),
        )
        if progress:
            progress.store(marker, "ended")
        if staging_dir == new_staging_dir:
            filesystem.remove(spark, new_staging_dir)
        return output

    def _waiting_deliveries(self, batches: int, path: str) -> list[str]:
        """Partition the rows by arrival range, unless already staged, and return the pending batch directories."""
        staging_table = OutputTable(
            self.rows.sparkSession, path, options=_DELIVERY_OPTIONS
        )
        if not staging_table.writes():
            sort_key = self.arrival.cast("double")
            probabilities = [i / batches for i in range(1, batches)]
            arrivals = self.rows.select(sort_key.alias("arrival"))
            bounds = (
                arrivals.approxQuantile("arrival", probabilities, _QUANTILE_ERROR)
                if probabilities
                else []
            )
            batch_index = sum(
                ((sort_key > bound).cast("int") for bound in bounds), lit(0)
            )
            batched_rows = self.rows.withColumn("delivery", batch_index)
            if self.closing is not None:
                batched_rows = union_all(
                    batched_rows, self.closing.withColumn("delivery", lit(batches))
                )
            padded_index = lpad(col("delivery").cast("string"), len(str(batches)), "0")
            with default_settings(self.rows.sparkSession, _DELIVERY_SETTINGS):
                staging_table.store(
                    batched_rows.withColumn("delivery", padded_index),
                    "all",
                    partition_by=["delivery"],
                )
        return filesystem.find(
            self.rows.sparkSession, f"{staging_table.writes()[-1].folder}/delivery=*"
        )

    def _stream(
        self,
        pending_dirs: list[str],
        input_dir: str,
        job_factory: JobFactory,
        output: str,
        is_logged: bool,
    ) -> None:
        """Run the job until it has processed the batches in ``pending_dirs`` and those already in ``input_dir``."""
        spark = self.rows.sparkSession
        if not pending_dirs and not filesystem.find(spark, f"{input_dir}/*"):
            # Run one batch even for an empty table, so the job's output tables are created.
            self.rows.limit(0).write.parquet(f"{input_dir}/empty")

        def enqueue_next_batch() -> None:
            if pending_dirs:
                batch_dir = pending_dirs.pop(0)
                filesystem.move(
                    spark, batch_dir, f"{input_dir}/{batch_dir.rpartition('=')[2]}"
                )

        enqueue_next_batch()
        job = job_factory(
            spark.readStream.schema(self.rows.schema).parquet(f"{input_dir}/*"), output
        )

        def process_and_enqueue_next(batch: DataFrame, batch_id: int) -> None:
            job.handle(batch, batch_id)
            enqueue_next_batch()

        with (
            ProgressLog(spark, output, job.name) if is_logged else nullcontext()
        ) as log:
            query = job._replace(handle=process_and_enqueue_next).start(
                f"{output}/checkpoint", log and log.query_name
            )
            try:
                query.processAllAvailable()
            finally:
                query.stop()


def replay(
    spark: SparkSession,
    source: str,
    table: str,
    arrival: Column,
    job_factory: JobFactory,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    columns: Sequence[Column | str] = ("*",),
) -> str:
    """Read the selected ``columns`` of an input table with their declared types and replay them via ``ReplaySource``."""
    df = read_table(spark, source, table).select(*columns)
    return ReplaySource(
        table, df, arrival, lambda: fingerprint_tables(spark, source, table)
    ).replay(job_factory, output, batches)
