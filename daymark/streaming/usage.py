"""Streaming jobs over API calls: counters, late arrivals and throttling."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from daymark.functions.columns import floor_divide, null_to_zero
from daymark.functions.instants import (
    HOUR,
    to_micros,
    micros_between,
    period_start,
    to_utc_date,
)
from daymark.operators.keyed import get_latest_per_key, build_key_filter
from daymark.operators.tallies import union_all
from daymark.operators.usage.calls import arrival_minute
from daymark.operators.usage.history import explode_day_and_month
from daymark.operators.usage.metering import RETENTION_DAYS
from daymark.operators.usage.token_bucket import (
    ARRIVAL_ORDER,
    throttle_arrivals,
    whole_tokens,
)
from daymark.operators.usage.usage_plan import STANDARD_PLAN, UsagePlan
from daymark.session import run_in_parallel
from daymark.sources.tables import SCHEMAS, get_schema_ddl
from daymark.streaming.jobs import StreamingJob
from daymark.streaming.replay import DEFAULT_NUM_BATCHES, JobFactory, replay
from daymark.streaming.sinks import BatchLog, LiveTable, LiveTotals, batch_label

# A call is on time if it is received within this delay after it ends.
ALLOWED_DELAY = timedelta(hours=1)

_ALL_COLUMNS = list(SCHEMAS["usage_events"])
_TIME_COLUMNS = [*ARRIVAL_ORDER, "ts"]
_COUNTED_COLUMNS = [*_TIME_COLUMNS, "user_id", "bytes_sent"]
_THROTTLED_COLUMNS = [*_TIME_COLUMNS, "api_key"]

_CALL_TABLES = ("on_time_calls", "late_calls")


def replay_calls(
    spark: SparkSession,
    source: str,
    job_factory: JobFactory,
    output: str | None,
    batches: int,
    columns: Sequence[Column | str],
) -> str:
    """Replay the recorded calls as a stream, ordered by ``received_at``."""
    return replay(
        spark,
        source,
        "usage_events",
        col("received_at"),
        job_factory,
        output,
        batches,
        columns,
    )


def _append_new_calls(log: BatchLog, batch_df: DataFrame, batch_id: int) -> DataFrame:
    return log.append_unseen(
        batch_df, batch_label(batch_id), "event_id", arrival_minute()
    )


def usage_counters(spark: SparkSession, output: str) -> LiveTotals:
    """Return the counters table maintained by ``keep_usage_counters``."""
    aggregates = {"calls": F.sum, "total_bytes": F.sum, "last_call_at": F.max}
    keys = ["user_id", "period_kind", "period_start"]
    return LiveTotals(spark, f"{output}/usage_counters", keys, aggregates=aggregates)


def keep_usage_counters(events: DataFrame, output: str) -> StreamingJob:
    """Deduplicate calls and maintain each user's call count, bytes and last call time per UTC day and month."""
    counted_calls_log = BatchLog(events.sparkSession, f"{output}/counted_calls")
    counters = usage_counters(events.sparkSession, output)

    def update_counters(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            _append_new_calls(counted_calls_log, batch_df, batch_id)
            .select("*", explode_day_and_month(to_utc_date("ts")))
            .groupBy(*counters.keys)
            .agg(
                count("*").alias("calls"),
                null_to_zero(F.sum("bytes_sent")).alias("total_bytes"),
                F.max("ts").alias("last_call_at"),
            )
        )
        counters.update(increments_df, batch_id)

    return StreamingJob(
        "usage_counters", events.select(_COUNTED_COLUMNS), update_counters
    )


def stream_usage_counters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay all calls and return each user's daily and monthly counters."""
    output = replay_calls(
        spark, source, keep_usage_counters, output, batches, _COUNTED_COLUMNS
    )
    return usage_counters(spark, output).read()


def _arrival_delay_micros() -> Column:
    return micros_between("ts", "received_at")


def _is_expired() -> Column:
    return _arrival_delay_micros() >= to_micros(timedelta(days=RETENTION_DAYS))


def _aggregate_hourly(calls_df: DataFrame, count_column: str) -> DataFrame:
    by_hour = calls_df.groupBy(period_start("ts", HOUR).alias("hour_start"))
    return by_hour.agg(
        count("*").alias(count_column),
        F.max(floor_divide(_arrival_delay_micros(), 1_000)).alias("max_delay_ms"),
    )


def route_by_delay(events: DataFrame, output: str) -> StreamingJob:
    """Deduplicate calls and append them to ``on_time_calls`` or ``late_calls``, unless they arrive past retention.

    For expired calls, only hourly totals (``expired_counts``) and deduplication keys (``expired_ids``) are
    stored.
    """
    on_time_log, late_log, expired_ids_log, expired_counts_log = (
        BatchLog(events.sparkSession, f"{output}/{table}")
        for table in (*_CALL_TABLES, "expired_ids", "expired_counts")
    )
    is_on_time = _arrival_delay_micros() <= to_micros(ALLOWED_DELAY)

    def count_expired(calls_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        ids_df = calls_df.select("event_id", arrival_minute().alias("arrival"))
        new_ids_df = expired_ids_log.append_unseen(
            ids_df, label, "event_id", col("arrival")
        )
        new_calls_df = (
            calls_df.select(_TIME_COLUMNS)
            .distinct()
            .join(new_ids_df, "event_id", "left_semi")
        )
        expired_counts_log.write(
            _aggregate_hourly(new_calls_df, "expired_calls"), label
        )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            lambda: _append_new_calls(
                on_time_log, batch_df.filter(is_on_time), batch_id
            ),
            lambda: _append_new_calls(
                late_log, batch_df.filter(~is_on_time & ~_is_expired()), batch_id
            ),
            lambda: count_expired(batch_df.filter(_is_expired()), batch_id),
        )

    return StreamingJob("late_usage", events, route_batch)


def stream_late_usage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay all calls and return hourly counts of on-time, late and expired calls."""
    # Redact expired calls up front so that even the replay's staged copy does not identify the caller.
    columns = [
        name if name in _TIME_COLUMNS else when(~_is_expired(), col(name)).alias(name)
        for name in _ALL_COLUMNS
    ]
    output = replay_calls(spark, source, route_by_delay, output, batches, columns)
    schema = get_schema_ddl("usage_events")
    hourly_dfs = (
        _aggregate_hourly(BatchLog(spark, f"{output}/{table}").log(schema), table)
        for table in _CALL_TABLES
    )
    count_exprs = (
        null_to_zero(F.sum(name)).alias(name)
        for name in (*_CALL_TABLES, "expired_calls")
    )
    by_hour = union_all(
        *hourly_dfs, BatchLog(spark, f"{output}/expired_counts").log()
    ).groupBy("hour_start")
    return by_hour.agg(*count_exprs, F.max("max_delay_ms").alias("max_delay_ms"))


def throttle_on_arrival(
    events: DataFrame, output: str, plan: UsagePlan = STANDARD_PLAN
) -> StreamingJob:
    """Rate-limit calls that have an API key with a per-key token bucket and append the results to ``decisions``.

    Bucket state is persisted between batches in a table rather than in Spark's keyed state, which would send
    all calls for a hot key to a single task.
    """
    spark = events.sparkSession
    keyed_calls_log, decisions_log = (
        BatchLog(spark, f"{output}/{table}") for table in ("keyed_calls", "decisions")
    )
    buckets = LiveTable(
        spark,
        f"{output}/buckets",
        ["api_key"],
        "api_key string, held bigint, held_at bigint",
    )

    def throttle_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_calls_df = _append_new_calls(keyed_calls_log, batch_df, batch_id)
        bucket_state_df = buckets.read(
            batch_id, build_key_filter(new_calls_df, buckets.keys)
        )
        decisions_df = decisions_log.write(
            throttle_arrivals(new_calls_df, bucket_state_df, plan),
            batch_label(batch_id),
        )
        latest_df = get_latest_per_key(
            decisions_df.drop("allowed"), ["api_key"], ARRIVAL_ORDER
        )
        buckets.update(
            latest_df.select(
                "api_key", col("level").alias("held"), col("clock").alias("held_at")
            ),
            batch_id,
        )

    return StreamingJob(
        "token_bucket",
        events.filter(col("api_key").isNotNull()).select(_THROTTLED_COLUMNS),
        throttle_batch,
    )


def stream_token_bucket(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay all calls and return each API key's allowed and throttled call counts and final bucket level."""
    output = replay_calls(
        spark, source, throttle_on_arrival, output, batches, _THROTTLED_COLUMNS
    )
    decisions_df = BatchLog(spark, f"{output}/decisions").log()
    arrival_order = struct(*ARRIVAL_ORDER)
    is_throttled = ~col("allowed")
    return decisions_df.groupBy("api_key").agg(
        count_if("allowed").alias("allowed_calls"),
        count_if(is_throttled).alias("throttled_calls"),
        F.min(when(is_throttled, arrival_order))["event_id"].alias("first_throttled"),
        whole_tokens(max_by("level", arrival_order)).alias("tokens_left"),
    )
