"""Heartbeat timeout alarms, raised by event-time timers even if no further record arrives.

A *monitor* tracks one signal, either for one source or across all sources. Its state is the last seen timestamp,
and its timer fires when the timeout after that timestamp expires. Timers are driven by the watermark, which is
advanced by records or, when there are none, by clock *ticks*.

Records are pre-aggregated to the first and last timestamp per monitor and minute. Timeouts are at least a minute,
so no alarm is lost. This also orders the records and reduces the input volume of the all-sources monitor.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from daymark.functions.instants import EPOCH, MINUTE, to_micros, period_number, shifted
from daymark.operators.tallies import union_all
from daymark.sources.tables import SCHEMAS, read_table
from daymark.streaming.jobs import StreamingJob, with_watermark
from daymark.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    ReplaySource,
    fingerprint_tables,
)
from daymark.streaming.sinks import BatchLog, batch_label, computed_once
from daymark.streaming.watches import (
    CLEARED,
    LOG_ENTRY_SCHEMA,
    RAISED,
    HeartbeatMonitor,
)

ALL_SOURCES = "ALL"

# The replay clock runs until one day after the end of the half-year.
CLOCK_END = datetime(2025, 7, 2, tzinfo=UTC)

_MONITOR_KEY = ["signal", "source"]
_SLICE_DURATION = timedelta(seconds=MINUTE)


@dataclass(frozen=True)
class SilenceRules:
    """Heartbeat timeouts per run type and metric. Unlisted signals are not monitored."""

    runs: Mapping[str, timedelta] = field(
        default_factory=lambda: {"government_fetch": timedelta(days=30)}
    )
    metrics: Mapping[str, timedelta] = field(
        default_factory=lambda: {
            "SuccessPercent": timedelta(minutes=10),
            "HolidayDataQualityScore": timedelta(hours=1),
            "completeness": timedelta(days=1),
        }
    )
    # Allowed lateness. Alarms are delayed by this much, and records that arrive later are dropped.
    lateness: timedelta = timedelta(minutes=5)
    # Optional end time. Later records are ignored, and no alarm fires at or after it.
    until: datetime | None = None

    def __post_init__(self) -> None:
        if min(self.allowed.values(), default=_SLICE_DURATION) < _SLICE_DURATION or len(
            self.allowed
        ) < len([*self.runs, *self.metrics]):
            raise ValueError(
                "Each signal needs a name of its own, and an allowed silence of at least a minute."
            )

    @property
    def allowed(self) -> dict[str, timedelta]:
        """The heartbeat timeout for each signal."""
        return {**self.runs, **self.metrics}


def _build_heartbeat_monitor(rules: SilenceRules) -> HeartbeatMonitor:
    timeouts = {signal: to_micros(timeout) for signal, timeout in rules.allowed.items()}
    return HeartbeatMonitor(
        timeouts,
        to_micros(_SLICE_DURATION),
        math.inf if rules.until is None else to_micros(rules.until - EPOCH),
    )


def _extract_heartbeats(
    df: DataFrame, signal_col: str, source_col: str, time_col: str, timeouts: Mapping
) -> DataFrame:
    """Emit two heartbeats per monitored record: one for its own source and one for ``ALL_SOURCES``."""
    sources = explode(array(col(source_col).cast("string"), lit(ALL_SOURCES)))
    return df.where(col(signal_col).isin(list(timeouts))).select(
        col(signal_col).alias("signal"),
        sources.alias("source"),
        col(time_col).alias("instant"),
    )


def silence_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the alarm log written by ``watch_for_silence``."""
    return BatchLog(spark, f"{output}/silence_log")


def wall_clock_ticks(spark: SparkSession) -> DataFrame:
    """Return a stream that emits the current time as ``instant`` every second, to drive a live job's timers."""
    return (
        spark.readStream.format("rate").load().select(col("timestamp").alias("instant"))
    )


def watch_for_silence(
    runs: DataFrame,
    points: DataFrame,
    ticks: DataFrame,
    output: str,
    rules: SilenceRules = SilenceRules(),
) -> StreamingJob:
    """Build a job that appends each raised or cleared alarm to ``silence_log`` exactly once.

    All three inputs are streams; ``ticks`` has an ``instant`` column. The state holds one row and one timer per
    monitor, plus the one-minute windows the watermark has not passed, so per-batch cost does not grow over time.
    """
    log = silence_log(runs.sparkSession, output)
    heartbeats = _extract_heartbeats(
        runs, "run_type", "calendar_id", "start_time", rules.runs
    ).union(
        _extract_heartbeats(points, "metric_name", "resource_id", "ts", rules.metrics)
    )
    # Drop future-dated records, since a single one would advance the watermark and fire every timer.
    max_event_time = (
        shifted(current_timestamp(), rules.lateness)
        if rules.until is None
        else lit(rules.until)
    )
    heartbeats = heartbeats.where(col("instant") <= max_event_time)
    # Ticks have no source, so their heartbeat time is null. Filtering on that after the aggregation prevents the
    # predicate from being pushed below the watermark.
    heartbeat_micros = when(isnotnull("source"), unix_micros("instant"))
    log_entries = (
        with_watermark(
            union_all(heartbeats, ticks.select("instant")),
            "instant",
            rules.lateness,
            "clock",
        )
        .groupBy(
            window("clock", f"{MINUTE} seconds"),
            period_number("instant", MINUTE),
            *_MONITOR_KEY,
        )
        .agg(
            F.min(heartbeat_micros).alias("first"),
            F.max(heartbeat_micros).alias("last"),
        )
        .where(isnotnull("first"))
        .select(*_MONITOR_KEY, "first", "last")
        .groupBy(*_MONITOR_KEY)
        .transformWithStateInPandas(
            _build_heartbeat_monitor(rules),
            ", ".join(map(" ".join, LOG_ENTRY_SCHEMA.items())),
            "append",
            "EventTime",
        )
        .withColumns(
            {name: timestamp_micros(name) for name in ("last_seen", "changed_at")}
        )
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as changes:
            log.store(changes, batch_label(batch_id))

    return StreamingJob("silence_alarms", log_entries, append_batch)


def read_silence_alarms(spark: SparkSession, output: str) -> DataFrame:
    """Return each logged alarm with the times it was raised and cleared. ``cleared_at`` is null while it is active."""

    def get_change_time(change_type: str) -> Column:
        return F.max(when(col("change") == change_type, col("changed_at")))

    entries_by_alarm = (
        silence_log(spark, output).log().groupBy(*_MONITOR_KEY, "last_seen")
    )
    return entries_by_alarm.agg(
        get_change_time(RAISED).alias("alarm_at"),
        get_change_time(CLEARED).alias("cleared_at"),
    )


def stream_silence_alarms(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    until: datetime = CLOCK_END,
) -> DataFrame:
    """Replay scheduled fetches and health metrics, advance the clock to ``until``, and return all timeout alarms."""
    rules = SilenceRules(until=until)
    runs, points = (
        read_table(spark, source, table) for table in ("etl_runs", "metric_points")
    )
    last_tick = spark.range(1, numPartitions=1).select(
        lit(until + rules.lateness + 2 * _SLICE_DURATION).alias("instant")
    )

    def build_job(events: DataFrame, output_dir: str) -> StreamingJob:
        schemas = {
            "start_time": SCHEMAS["etl_runs"],
            "ts": SCHEMAS["metric_points"],
            "instant": ["instant"],
        }
        streams = (
            events.where(isnotnull(time_col)).select(*columns)
            for time_col, columns in schemas.items()
        )
        return watch_for_silence(*streams, output_dir, rules)

    # Each batch uses the watermark from previous batches, so the last tick is sent again in a separate batch.
    replay_source = ReplaySource(
        "etl_runs or metric_points",
        union_all(runs, points, last_tick),
        coalesce("start_time", "ts", "instant"),
        lambda: f"{fingerprint_tables(spark, source, 'etl_runs', 'metric_points')}-{until.isoformat()}",
        closing=last_tick,
    )
    return read_silence_alarms(spark, replay_source.replay(build_job, output, batches))
