"""Streaming job definition, state store settings and watermark helper."""

import threading
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit
from pyspark.sql.streaming import StreamingQuery

from daymark.functions.instants import EPOCH
from daymark.session import default_settings, scratch_scope

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# State grows with the data, so keep it on executor disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on startup. The lock prevents another thread from resetting it at that point.
_start_lock = threading.Lock()


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, with one shuffle partition per core in local mode.

    State partitions are never coalesced, and each has its own store.
    """
    sc = spark.sparkContext
    local_settings = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    return (
        STATE_SETTINGS | local_settings
        if sc.master.partition("[")[0] == "local"
        else STATE_SETTINGS
    )


def with_watermark(
    df: DataFrame, event_time_column: str, delay: timedelta, watermark_column: str
) -> DataFrame:
    """Derive ``watermark_column`` from ``event_time_column`` and define the watermark on it.

    Spark's watermark starts at the Unix epoch and would drop older rows, so their times are clamped to just after it.
    """
    clamped_time = greatest(event_time_column, lit(EPOCH + timedelta(seconds=1)))
    return df.withColumn(watermark_column, clamped_time).withWatermark(
        watermark_column, f"{delay.total_seconds():.6f} seconds"
    )


class StreamingJob(NamedTuple):
    """A streaming DataFrame and its micro-batch handler."""

    name: str
    rows: DataFrame
    handle: Callable[[DataFrame, int], object]
    output_mode: str = "append"

    def start(
        self, checkpoint: str, query_name: str | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""

        def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                self.handle(batch, batch_id)

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch_with_cleanup
        )
        with _start_lock, default_settings(
            self.rows.sparkSession, _get_state_settings(self.rows.sparkSession)
        ):
            configured_writer = writer.trigger(**trigger) if trigger else writer
            return configured_writer.start(
                queryName=query_name, checkpointLocation=checkpoint
            )
