"""Check that large micro-batches are split across tasks, cached without duplicates and stored in state in key order."""

from collections import defaultdict

from pyspark.sql.functions import col, sha2, spark_partition_id

from daymark.streaming import intake
from daymark.streaming.jobs import StreamingJob
from daymark.streaming.replay import ReplaySource
from daymark.streaming.sinks import BatchLog, computed_once
from tests.support import assert_rows, at, collect_tuples


def _make_call(event_id, day):
    return {
        "event_id": event_id,
        "endpoint": "/holidays",
        "ts": at(f"2025-{day}"),
        "received_at": at(f"2025-{day}"),
    }


def test_consecutive_ids_are_sorted_within_state_store_partitions(
    spark, output, feed, make_table
):
    calls = [_make_call(event_id, "03-01") for event_id in range(1200)]
    feed("usage_events", intake.take_in_calls, make_table("usage_events", calls))
    ids_by_partition = defaultdict(list)
    for entry in spark.read.format("statestore").load(f"{output}/checkpoint").collect():
        ids_by_partition[entry.partition_id].append(int(entry.key[0]))
    assert sum(map(len, ids_by_partition.values())) == len(calls)
    assert all(ids == sorted(ids) for ids in ids_by_partition.values())


def test_deduplicates_by_event_id_across_full_bigint_range(
    spark, output, feed, make_table
):
    ids = [-(2**63), -1, 0, 1, 2**63 - 2, 2**63 - 1]
    for day in ("03-01", "03-01 12:00"):
        feed(
            "usage_events",
            intake.take_in_calls,
            make_table("usage_events", [_make_call(i, day) for i in ids] * 2),
        )
    assert_rows(
        BatchLog(spark, f"{output}/accepted_calls").log().select("event_id"), zip(ids)
    )


def test_batch_caches_full_rows_only_for_new_and_late_calls(
    spark, output, feed, make_table, monkeypatch
):
    full_row_ids = []

    def spy_computed_once(batch_df):
        full_row_ids.extend(
            row.event_id for row in batch_df.persist().collect() if row.endpoint
        )
        return computed_once(batch_df)

    monkeypatch.setattr(intake, "computed_once", spy_computed_once)
    for calls in (
        [_make_call(1, "03-09")] * 3,
        [_make_call(1, "03-09"), _make_call(2, "03-01")],
    ):
        feed("usage_events", intake.take_in_calls, make_table("usage_events", calls))
    assert full_row_ids == [1, 2]
    assert collect_tuples(
        BatchLog(spark, f"{output}/stragglers").log(), "event_id", "endpoint"
    ) == [(2, "/holidays")]
    counts_df = intake.intake_counts(spark, output).read()
    assert collect_tuples(
        counts_df, "rows_delivered", "on_time_calls", "stragglers"
    ) == [(1, 0, 1), (4, 1, 0)]


def test_batch_written_by_one_task_is_read_by_multiple_tasks(spark, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    df = spark.range(300_000, numPartitions=1).withColumn(
        "text", sha2(col("id").cast("string"), 256)
    )
    partition_sizes = []

    def record_sizes(batch_df, _batch_id):
        partition_sizes.extend(
            size
            for _partition, size in batch_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )

    replay_source = ReplaySource("texts", df, col("id"), lambda: "unchanged")
    replay_source.replay(
        lambda stream_df, _output: StreamingJob("shares", stream_df, record_sizes),
        batches=1,
    )
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 150_000
