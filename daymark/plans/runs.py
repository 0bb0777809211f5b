"""The run context of a job: its input location, output location and logical run time."""

import hashlib
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json

from daymark.operators.holidays.items import STORE
from daymark.operators.keyed import Edits
from daymark.operators.monitoring.metrics import to_metric_points
from daymark.session import new_scratch_folder
from daymark.sources import filesystem
from daymark.sources.holiday_table import get_holiday_table
from daymark.sources.keyed_table import Author, KeyedTable
from daymark.sources.outputs import OutputTable, Write
from daymark.sources.tables import (
    OUTPUT_LOG_TABLES,
    SCHEMAS,
    input_path,
    read_table,
    list_revisions,
    get_schema_ddl,
)
from daymark.sources.versions import StaleWrite, Version

# The default run time, fixed at the end of the first half of 2025 so that results never depend on the wall clock.
REPORTING_TIME = datetime(2025, 7, 1, tzinfo=UTC)

YearRange = tuple[int, int]

_RUN_METADATA_COLUMNS = ("run_id", "run_time", "job_name")

_log = logging.getLogger(__name__)


def get_served_years(as_of: datetime) -> YearRange:
    """Return the inclusive year range that calendars must cover: the previous year to two years ahead."""
    return as_of.year - 1, as_of.year + 2


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:12]


def _get_revision_labels(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> dict[str, list[str]]:
    return {
        table: [revision.label for revision in list_revisions(spark, folder, table)]
        for table in tables
    }


def _record_count_metric() -> dict[str, Column]:
    return {"record_count": F.count("*")}


@dataclass(frozen=True)
class Run:
    """A single idempotent run of a job.

    The ``id`` is derived from the job, run time, source, options and the state of the tables in ``reads``, and
    labels everything the run writes. Restarting the same run skips completed writes, so an interrupted run
    resumes and a completed one is a no-op. If an input file changes or another job writes one of the tables,
    the run gets a new id, so no change is missed and no stale plan is applied. Input files are never modified.

    If another job writes one of those tables concurrently, this run's write to that table fails.
    """

    spark: SparkSession
    job: str
    source: str
    output: str
    time: datetime
    reads: Sequence[str]
    id: str
    # The prefix shared by all of this run's labels, and each declared table's revision labels at the start of the run.
    stem: str
    found: Mapping[str, Sequence[str]]

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        job: str,
        source: str,
        output: str | None,
        time: datetime,
        *options,
        reads: list[str],
    ) -> Self:
        """Start or resume a run. Without an ``output``, it writes to a new scratch folder in the shared folder."""
        if time.tzinfo is None:
            raise ValueError("The run time must say which time zone it is in.")
        time = time.astimezone(UTC)
        request_id = f"{job}-{time:%Y%m%dT%H%M%SZ}-{_digest((time.isoformat(), str(source), options))}"
        if not output:
            return cls(
                spark,
                job,
                source,
                new_scratch_folder(spark, job),
                time,
                reads,
                request_id,
                request_id,
                {},
            )
        source_labels, output_labels = (
            _get_revision_labels(spark, folder, reads) for folder in (source, output)
        )
        # Table state is determined by the input files and the latest versions written by other requests.
        state = [
            filesystem.fingerprint(
                spark, [input_path(source, table) for table in reads]
            )
        ]
        for labels in (*source_labels.values(), *output_labels.values()):
            state += [
                (index, label)
                for index, label in enumerate(labels)
                if not label.startswith(request_id)
            ][-1:]
        run_id = f"{request_id}-{_digest(state)}"
        return cls(
            spark, job, source, output, time, reads, run_id, run_id, output_labels
        )

    @property
    def author(self) -> Author:
        """The commit metadata for table versions created by this run."""
        return Author(self.id, self.job, self.time)

    def knows(self, table: str) -> Callable[[Version | Write], bool]:
        """Return a predicate matching table revisions that existed when this run started or were written by it."""
        self._check_declared(table)
        return lambda revision: revision.label in self.found.get(
            table, ()
        ) or revision.label.startswith(self.stem)

    def step(self, name: str) -> Self:
        """Return the context for a named step, with its own id to distinguish its writes from other steps'."""
        return replace(self, job=name, id=f"{self.id}-{name}")

    def _check_declared(self, table: str) -> None:
        if table not in self.reads:
            raise LookupError(
                f"{self.job} must declare that it reads {table}, or it would miss changes to it."
            )

    def read(self, table: str) -> DataFrame:
        """Read a declared input table."""
        self._check_declared(table)
        return read_table(self.spark, self.source, table, before=self.id)

    def table(self, name: str, format: str = "parquet") -> OutputTable:
        """Return a handle to an output table."""
        return OutputTable(self.spark, f"{self.output}/{name}", format)

    def store(self) -> KeyedTable:
        """Return the holiday table in the output folder, limited to the versions visible to this run."""
        return replace(
            get_holiday_table(self.spark, self.output), is_visible=self.knows(STORE)
        )

    def edit_store(self, snapshot: DataFrame, edits: Edits) -> DataFrame:
        """Apply ``edits`` to ``snapshot``, commit the result as the holiday table's next version, and read it back."""
        store = self.store()
        return store.read(store.edit(edits, snapshot, self.author))

    def current(self, table: str) -> DataFrame | None:
        """Return a table's snapshot from before this run, even if the run has since written its own version.

        Uses the latest version in the output folder, so jobs that share the folder build on each other's
        results. Falls back to the input table of the same name, or None if there is neither.
        """
        self._check_declared(table)
        if table == STORE and (version := self.store().last(before=self.id)):
            return self.store().read(version)
        is_input = table in SCHEMAS
        latest_df = self.table(table).latest(
            get_schema_ddl(table) if is_input else None, before=self.id
        )
        return self.read(table) if latest_df is None and is_input else latest_df

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
        counted: bool = False,
    ) -> DataFrame:
        """Write a table's next version or a log's next entry, and return the persisted rows.

        Partitioned writes are rebalanced to avoid small files while still splitting large partitions across tasks.
        If ``counted`` is True, rows are counted during the write, so the success marker needs no extra scan.
        """
        target = self.table(table, format)
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        written_df = target.write(
            output_df,
            self.id,
            partition_by,
            _record_count_metric() if counted else None,
        )
        if table in self.found and not all(map(self.knows(table), target.writes())):
            filesystem.remove_if_owned(self.spark, target.locate(self.id)[0].folder)
            raise StaleWrite(
                f"Another job wrote {target.path} while {self.id} was running."
            )
        return written_df

    def record(self, log_table: str, df: DataFrame) -> DataFrame:
        """Append rows to a log table with this run's metadata, and return the persisted rows without it."""
        metadata_columns = dict(
            zip(_RUN_METADATA_COLUMNS, map(lit, (self.id, self.time, self.job)))
        )
        return self.write(log_table, df.withColumns(metadata_columns)).drop(
            *_RUN_METADATA_COLUMNS
        )

    def recorded(self, log_table: str) -> DataFrame | None:
        """Return the rows this run already appended to a log table, or None if that write has not completed."""
        run_write, is_finished = self.table(log_table).locate(self.id)
        return (
            self.table(log_table).read([run_write]).drop(*_RUN_METADATA_COLUMNS)
            if is_finished
            else None
        )

    def publish_metrics(
        self, report: DataFrame, metrics: Mapping[str, tuple[str, str]]
    ) -> None:
        """Append per-calendar metrics to the metric log; ``metrics`` maps each name to a column and unit."""
        self.write(
            OUTPUT_LOG_TABLES["metric_points"],
            to_metric_points(report, metrics, self.time),
        )

    def notify(self, report: DataFrame, notice: Column | str) -> None:
        """Log a notification for each calendar in the report, with the remaining columns as JSON details."""
        details = to_json(struct(*report.drop("calendar_id").columns))
        self.record(
            "notices",
            report.select(
                "calendar_id", lit(notice).alias("notice"), details.alias("details")
            ),
        )

    def mark_success(self, table: str) -> None:
        """Write a marker telling consumers that all writes are complete, with a ``counted`` table's row count."""
        run_write, _ = self.table(table).locate(self.id)
        (count,) = (
            self.table(table)
            .counted(run_write, _record_count_metric(), "record_id bigint")
            .values()
        )
        marker = {"status": lit("SUCCESS"), "record_count": lit(count).cast("bigint")}
        self.record(
            "success_markers",
            self.spark.range(1, numPartitions=1).withColumns(marker).drop("id"),
        )

    @contextmanager
    def reporting_failure(self, calendars: DataFrame) -> Iterator[None]:
        """Log a failure notification for each calendar if the block raises, then re-raise the exception."""
        try:
            yield
        except Exception as error:
            error_message = lit(f"{type(error).__name__}: {error}".splitlines()[0])
            failure_report = (
                calendars.select("calendar_id")
                .distinct()
                .withColumn("error", error_message)
            )
            try:
                self.step("failure").notify(failure_report, "failure")
            except Exception:
                _log.exception(
                    "Run %s failed, and so did leaving its failure notices.", self.id
                )
            raise
