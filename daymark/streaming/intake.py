"""Ingest API calls with watermark-bounded deduplication.

A redelivered call keeps its original ``received_at`` timestamp. An id therefore only needs to stay in state until the
watermark passes that timestamp, so state covers a fixed window of traffic however long the stream runs.

A row behind the watermark may be a duplicate or a delayed call, but its state has expired. Spark would drop it
silently. Here it is written to the ``stragglers`` side output, to be reconciled with the usage table.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegralType

from daymark.functions.columns import alias_columns
from daymark.functions.instants import to_micros, micros_between, to_utc_date
from daymark.operators.ordering import cumulative_window
from daymark.operators.tallies import sum_by_key
from daymark.session import run_in_parallel, new_scratch_folder
from daymark.streaming.jobs import StreamingJob, with_watermark
from daymark.streaming.progress import read_stream_progress
from daymark.streaming.replay import DEFAULT_NUM_BATCHES
from daymark.streaming.sinks import BatchLog, LiveTotals, batch_label, computed_once
from daymark.streaming.usage import ALLOWED_DELAY, replay_calls

# Collectors deliver a call, and any duplicates, within this interval of first receiving it.
REDELIVERY_HORIZON = timedelta(days=1)

_COUNTER_NAMES = ("rows_delivered", "on_time_calls", "late_calls", "stragglers")

# Arguments: new rows, rows behind the watermark, the event times of all delivered rows, and the batch id.
BatchHandler = Callable[[DataFrame, DataFrame, DataFrame, int], object]


def _encode_state_key(events: DataFrame, key: str) -> Column:
    """Encode the key so byte order follows value order, since the state store is fastest with sequential access.

    Spark stores integers little-endian, which scatters consecutive ids across the store.
    """
    return (
        col(key).cast("string")
        if isinstance(events.schema[key].dataType, IntegralType)
        else col(key)
    )


def deduplicate_stream(
    name: str,
    events: DataFrame,
    key: str,
    instant: str,
    output: str,
    horizon: timedelta,
    handler: BatchHandler,
) -> StreamingJob:
    """Build a job that passes one row per ``key`` to ``handler``. Rows older than ``horizon`` go to ``stragglers``.

    Rows with the same key must share ``instant``, the event time that drives the watermark. Neither may be null.
    """
    late_log, event_time_log = (
        BatchLog(events.sparkSession, f"{output}/{table}")
        for table in ("stragglers", "intake_clock")
    )
    deduplicated = (
        with_watermark(events, instant, horizon, "_clock")
        .withColumn("_key", _encode_state_key(events, key))
        .dropDuplicatesWithinWatermark(["_key"])
        .select(*events.columns, lit(True).alias("_is_new"))
        .observe("passed", count("*").alias("new_records"))
    )
    # A second branch bypasses deduplication, since there is no other way to see which rows were dropped.
    raw_events = events.withColumn("_is_new", lit(False)).observe(
        "delivered", count("*").alias("extracted")
    )
    event_micros = unix_micros(instant)
    max_time_agg = {"received": F.max("received")}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        previous_times = [
            event_time_log.counted(write, max_time_agg, None)["received"]
            for write in event_time_log.writes(before=label)[-1:]
        ]
        previous_max_micros = lit(previous_times[0] if previous_times else None).cast(
            "bigint"
        )
        is_late = event_micros <= previous_max_micros - to_micros(horizon)
        # Raw rows ahead of the watermark are only counted, so null out everything but their event time.
        payload_columns = {
            column: when(col("_is_new") | is_late, col(column))
            for column in events.columns
            if column != instant
        }
        with computed_once(batch.withColumns(payload_columns)) as df:
            new_records, delivered = (
                df.filter(col("_is_new") == is_new).drop("_is_new")
                for is_new in (True, False)
            )
            late_records = delivered.filter(is_late).join(new_records, key, "left_anti")
            max_event_time = new_records.agg(
                greatest(F.max(event_micros), previous_max_micros).alias("received")
            )
            run_in_parallel(
                lambda: handler(
                    new_records,
                    late_log.write(late_records.distinct(), label),
                    delivered.select(instant),
                    batch_id,
                ),
                lambda: event_time_log.store(
                    max_event_time, label, counters=max_time_agg
                ),
            )

    return StreamingJob(name, deduplicated.union(raw_events), process_batch)


def deduplicate_call_stream(
    name: str, events: DataFrame, output: str, horizon: timedelta, handler: BatchHandler
) -> StreamingJob:
    """Apply ``deduplicate_stream`` to calls, whose duplicates share ``event_id`` and ``received_at``."""
    return deduplicate_stream(
        name, events, "event_id", "received_at", output, horizon, handler
    )


def intake_counts(spark: SparkSession, output: str) -> LiveTotals:
    """Return the table of daily counts maintained by ``take_in_calls``."""
    return LiveTotals(
        spark,
        f"{output}/intake_counts",
        ["received_day"],
        aggregates=dict.fromkeys(_COUNTER_NAMES, F.sum),
    )


def take_in_calls(
    events: DataFrame, output: str, horizon: timedelta = REDELIVERY_HORIZON
) -> StreamingJob:
    """Append each call once to ``accepted_calls``, or to ``late_calls`` if received over an hour after it ended.

    ``intake_counts`` accounts for every delivered row by the day it was received.
    """
    accepted_log, late_calls_log = (
        BatchLog(events.sparkSession, f"{output}/{name}")
        for name in ("accepted_calls", "late_calls")
    )
    counts = intake_counts(events.sparkSession, output)
    is_on_time = micros_between("ts", "received_at") <= to_micros(ALLOWED_DELAY)

    def process_batch(
        calls: DataFrame, stragglers: DataFrame, delivered: DataFrame, batch_id: int
    ) -> None:
        counter_inputs = (
            (delivered, {"rows_delivered": True}),
            (calls, {"on_time_calls": is_on_time, "late_calls": ~is_on_time}),
            (stragglers, {"stragglers": True}),
        )
        daily_inputs = (
            (df.withColumn("received_day", to_utc_date("received_at")), counters)
            for df, counters in counter_inputs
        )
        run_in_parallel(
            lambda: accepted_log.store(calls.filter(is_on_time), batch_label(batch_id)),
            lambda: late_calls_log.store(
                calls.filter(~is_on_time), batch_label(batch_id)
            ),
            lambda: counts.update(sum_by_key(counts.keys, *daily_inputs), batch_id),
        )

    return deduplicate_call_stream(
        "call_intake", events, output, horizon, process_batch
    )


def stream_call_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay all calls as a stream and return counts of accepted, late and duplicate rows per ``received_day``."""
    counts = intake_counts(
        spark, replay_calls(spark, source, take_in_calls, output, batches, ["*"])
    ).read()
    delivered_count, *retained_counts = map(col, _COUNTER_NAMES)
    return counts.withColumn("copies_dropped", delivered_count - sum(retained_counts))


def monitored_stream_workflow(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay all calls through the ingestion job and return per-batch metrics from its progress log.

    Each row has the batch's counters, its watermark and the number of ids left in state (``remembered``). The same
    records appear in ``etl_run_history`` for the same ``output``.
    """
    output = output or new_scratch_folder(spark, "monitored-stream")
    stream_call_intake(spark, source, output, batches)
    metrics = {
        "rows_delivered": col("counters.extracted"),
        "new_calls": col("counters.new_records"),
        "remembered": F.sum(col("state_rows_written") - col("state_rows_evicted")).over(
            cumulative_window(["run_type"], "batch_id")
        ),
    }
    progress = read_stream_progress(spark, output).filter(isnotnull("batch_id"))
    return progress.select(
        "run_type",
        "batch_id",
        *alias_columns(metrics),
        "rows_behind_watermark",
        "watermark",
    )
