"""Progress logging for streaming queries, so micro-batches appear in the run history alongside batch loads."""

import threading
import uuid
from datetime import UTC, datetime, timedelta
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from daymark.operators.monitoring.run_log import COMPLETED, FAILED
from daymark.sources import filesystem
from daymark.sources.tables import RUN_COUNTERS, get_schema_ddl

_PROGRESS_TABLE = "stream_progress"
_DETAILS_SCHEMA = (
    "batch_id bigint, watermark timestamp, state_rows_written bigint, state_rows_evicted bigint, "
    "rows_behind_watermark bigint, error string"
)

# How long to wait for Spark to deliver the final listener events after a query stops.
_TIMEOUT_SECONDS = 60


class ProgressLog(StreamingQueryListener):
    """A listener and context manager that logs the progress of the query started with its ``query_name``.

    Each micro-batch or failure is written as one record in ``stream_progress``. Counters come from the job's
    ``observe`` metrics, so they need no extra scan. Spark notifies listeners after a batch commits, so logging is
    at-most-once: a batch is never logged twice, but a crash may lose the last record.
    """

    def __init__(self, spark: SparkSession, output: str, run_type: str) -> None:
        self.query_name = f"{run_type}-{uuid.uuid4().hex}"
        self._session = spark
        self._folder = f"{output}/{_PROGRESS_TABLE}"
        self._run_type = run_type
        self._run_id: uuid.UUID | None = None
        self._has_ended = threading.Event()

    def __enter__(self) -> Self:
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if self._run_id is not None:
            self._has_ended.wait(_TIMEOUT_SECONDS)
        self._session.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Capture the run ID of the query that matches ``query_name``."""
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Log a committed batch."""
        progress = event.progress
        if progress.runId != self._run_id or "addBatch" not in progress.durationMs:
            return
        start_time = datetime.fromisoformat(progress.timestamp)
        state_operators = progress.stateOperators
        observed = {
            name: value
            for row in progress.observedMetrics.values()
            for name, value in row.asDict().items()
        }
        details = {
            "end_time": (
                start_time + timedelta(milliseconds=progress.batchDuration)
            ).isoformat(),
            "counters": {
                name: observed[name] for name in RUN_COUNTERS if name in observed
            },
            "batch_id": progress.batchId,
            "watermark": progress.eventTime.get("watermark"),
            "state_rows_written": sum(
                operator.numRowsUpdated for operator in state_operators
            ),
            "state_rows_evicted": sum(
                operator.numRowsRemoved for operator in state_operators
            ),
            "rows_behind_watermark": sum(
                operator.numRowsDroppedByWatermark for operator in state_operators
            ),
        }
        self._write(str(progress.batchId), start_time, COMPLETED, details)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Log a failure if the query terminated with an exception."""
        if event.runId == self._run_id:
            try:
                if event.exception:
                    self._write(
                        "end",
                        datetime.now(UTC),
                        FAILED,
                        {"error": event.exception.splitlines()[0]},
                    )
            finally:
                self._has_ended.set()

    def _write(
        self, suffix: str, start_time: datetime, status: str, details: dict[str, Any]
    ) -> None:
        run_id = f"{self._run_id}-{suffix}"
        record = {
            "run_id": run_id,
            "run_type": self._run_type,
            "start_time": start_time.isoformat(),
            "run_status": status,
        }
        filesystem.write_json(
            self._session,
            f"{self._folder}/{start_time:%Y-%m-%d}/{run_id}.json",
            record | details,
        )


def read_stream_progress(spark: SparkSession, output: str) -> DataFrame:
    """Read the logged micro-batches as run records with no calendar, including watermark and state metrics."""
    daily_dirs = filesystem.find(spark, f"{output}/{_PROGRESS_TABLE}/*")
    return spark.read.schema(f"{get_schema_ddl('etl_runs')}, {_DETAILS_SCHEMA}").json(
        daily_dirs
    )
