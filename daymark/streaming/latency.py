"""Aggregate the call stream into a persisted history of daily latency sketches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from daymark.functions.columns import alias_columns
from daymark.operators.usage import latency_sketches
from daymark.session import materialize
from daymark.streaming.intake import REDELIVERY_HORIZON, deduplicate_call_stream
from daymark.streaming.jobs import StreamingJob
from daymark.streaming.replay import DEFAULT_NUM_BATCHES
from daymark.streaming.sinks import LiveTotals
from daymark.streaming.usage import replay_calls

SPAN_DAYS = (7, 30, 90)

_COLUMNS = ["event_id", "endpoint", "ts", "received_at", "response_ms"]


def get_sketch_table(spark: SparkSession, output: str) -> LiveTotals:
    """Return the sketch table maintained by ``keep_latency_sketches``."""
    schema = "endpoint string, usage_day date, sketch binary"
    aggregates = {"sketch": latency_sketches.merged}
    return LiveTotals(
        spark,
        f"{output}/latency_sketches",
        latency_sketches.SKETCH_KEY,
        schema,
        aggregates=aggregates,
    )


def keep_latency_sketches(
    events: DataFrame, output: str, horizon: timedelta = REDELIVERY_HORIZON
) -> StreamingJob:
    """Add each deduplicated call to the sketch for its endpoint and day, however old that day is.

    Sketches are stored in a table, so no day is ever finalized. Streaming state holds only the ids within ``horizon``.
    """
    table = get_sketch_table(events.sparkSession, output)

    def process_batch(
        calls: DataFrame, _late_records: DataFrame, _delivered: DataFrame, batch_id: int
    ) -> None:
        table.update(latency_sketches.build_daily_sketches(calls), batch_id)

    calls_with_latency = events.select(_COLUMNS).filter("response_ms is not null")
    return deduplicate_call_stream(
        "latency_history", calls_with_latency, output, horizon, process_batch
    )


def look_up_latency(spark: SparkSession, output: str, spans: DataFrame) -> DataFrame:
    """Estimate latency percentiles per ``endpoint`` from ``first_day`` through ``last_day``, using only sketches."""
    return latency_sketches.estimate_span_percentiles(
        spans, get_sketch_table(spark, output).read_or_empty()
    )


def stream_latency_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    span_days: Sequence[int] = SPAN_DAYS,
) -> DataFrame:
    """Replay all calls and return latency percentiles per endpoint and day over trailing windows of ``span_days``."""
    output = replay_calls(
        spark, source, keep_latency_sketches, output, batches, _COLUMNS
    )
    sketches = materialize(get_sketch_table(spark, output).read(), "latency-sketches")
    percentiles = latency_sketches.estimate_span_percentiles(
        latency_sketches.build_trailing_spans(sketches, span_days), sketches
    )
    span_columns = {
        "end_day": percentiles.last_day,
        "span_days": (percentiles.last_day - percentiles.first_day).cast("int") + 1,
    }
    return percentiles.select(
        "endpoint", *alias_columns(span_columns), "samples", *latency_sketches.QUANTILES
    )
