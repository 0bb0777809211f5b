"""Tests for streaming timers, state expiry and incrementally maintained tables."""

import math
import subprocess
import sys
import time
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from daymark.operators.holidays.items import STORE
from daymark.operators.usage import latency_sketches
from daymark.plans.feeds.weekly import holiday_store_upsert
from daymark.plans.monitoring.health import etl_run_history
from daymark.plans.statements import load_statement
from daymark.plans.store.history import restore_store_version
from daymark.plans.store.maintenance import country_purge, store_deduplication
from daymark.sources import filesystem
from daymark.sources.arrivals import ArrivalIndex, bounding_span
from daymark.sources.tables import get_schema_ddl
from daymark.streaming import intake, latency, silence, summary
from daymark.streaming.progress import read_stream_progress
from daymark.streaming.sinks import BatchLog, LiveTotals, batch_label
from daymark.streaming.watches import HeartbeatMonitor
from tests.support import (
    assert_rows,
    assert_table,
    at,
    collect_dicts,
    run_sql,
    stopping_at,
    read_input_rows,
    collect_tuples,
)


def _read_parquet_stream(spark, schema, directory):
    return spark.readStream.schema(schema).parquet(f"{directory}/*.parquet")


def test_timer_raises_alarm_once_without_new_records_across_restarts(
    spark, output, make_table
):
    def run_stream(tick=None, sample=None):
        if tick:
            spark.range(1).select(lit(at(tick)).alias("instant")).write.mode(
                "append"
            ).parquet(f"{output}/ticks")
        if sample:
            points_df = make_table(
                "metric_points",
                [{"resource_id": 7, "metric_name": "SuccessPercent", "ts": at(sample)}],
            )
            points_df.write.mode("append").parquet(f"{output}/metric_points")
        streams = [
            _read_parquet_stream(spark, get_schema_ddl(table), f"{output}/{table}")
            for table in ("etl_runs", "metric_points")
        ]
        job = silence.watch_for_silence(
            *streams,
            _read_parquet_stream(spark, "instant timestamp", f"{output}/ticks"),
            output,
        )
        job.start(f"{output}/checkpoint", availableNow=True).awaitTermination()
        return collect_tuples(
            silence.silence_log(spark, output).log(), "changed_at", "change", "source"
        )

    raised = [(at("2025-03-01 10:10:30"), "raised", source) for source in ("7", "ALL")]
    cleared = [(at("2025-03-01 12:00"), "cleared", source) for source in ("7", "ALL")]
    assert run_stream(tick="2025-03-01 10:15:59", sample="2025-03-01 10:00:30") == []
    assert run_stream(tick="2025-03-01 10:17") == raised
    assert run_stream(tick="2025-03-01 11:00") == raised
    assert (
        run_stream(tick="2025-03-01 12:07", sample="2025-03-01 12:00")
        == raised + cleared
    )


def test_wall_clock_triggers_alarm_and_future_record_does_not_clear_it(
    spark, output, make_table
):
    last_run = datetime.now(UTC) - timedelta(days=31)
    start_times = [last_run, last_run + timedelta(days=999)]
    runs_df = make_table(
        "etl_runs",
        [
            {"calendar_id": 1, "run_type": "government_fetch", "start_time": t}
            for t in start_times
        ],
    )
    runs_df.write.parquet(f"{output}/etl_runs")
    streams = [
        _read_parquet_stream(spark, get_schema_ddl(table), f"{output}/{table}")
        for table in ("etl_runs", "metric_points")
    ]
    query = silence.watch_for_silence(
        *streams, silence.wall_clock_ticks(spark), output
    ).start(f"{output}/checkpoint")
    log = silence.silence_log(spark, output)
    deadline = time.monotonic() + 180
    while (
        query.isActive
        and time.monotonic() < deadline
        and (not log.writes() or log.log().isEmpty())
    ):
        time.sleep(1)
    query.stop()
    expected = [
        (source, last_run, last_run + timedelta(days=30), None)
        for source in ("1", "ALL")
    ]
    assert_rows(silence.read_silence_alarms(spark, output).drop("signal"), expected)


def test_heartbeat_monitor_unpickles_without_importing_daymark():
    script = "import pickle, sys; sys.modules['daymark'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(HeartbeatMonitor({}, 1, 0)),
        check=True,
    )


def test_silence_alarms_have_microsecond_precision_through_final_tick(
    spark, make_source
):
    timestamps_by_resource = {
        1: ["07-01 23:30", "07-01 23:40", "07-01 23:40", "07-01 23:50"],
        2: ["07-01 23:40", "07-01 23:50:00.000001"],
        3: ["07-01 23:49:59.999999", "07-02 00:00:00.000001"],
        4: ["07-01 23:49:59.999999", "07-02"],
    }
    points = [
        {
            "resource_id": resource_id,
            "metric_name": "SuccessPercent",
            "ts": at(f"2025-{ts}"),
        }
        for resource_id, timestamps in timestamps_by_resource.items()
        for ts in timestamps
    ]
    last_microsecond = at("2025-07-01 23:59:59.999999")
    expected = [
        ("2", at("2025-07-01 23:50"), at("2025-07-01 23:50:00.000001")),
        ("3", last_microsecond, None),
        ("4", last_microsecond, at("2025-07-02")),
    ]
    alarms_df = silence.stream_silence_alarms(
        spark, make_source(metric_points=points), batches=2
    )
    assert collect_tuples(alarms_df, "source", "alarm_at", "cleared_at") == expected


def test_store_summary_refreshes_incrementally_from_changes(spark, make_source, output):
    holiday = {
        "calendar_id": 1,
        "holiday_date": date(2025, 4, 25),
        "holiday_name": "Anzac Day",
    }
    items = [
        {**holiday, "pk": "COUNTRY#AU#2025", "sk": region, "regions": [region]}
        for region in ("ALL", "NSW", "VIC")
    ]
    source = make_source(
        holiday_store=[
            *items,
            {"calendar_id": 1, "pk": "CLEANUP_REPORT", "sk": "1", "data_source": "s"},
        ]
    )
    audit_row, merged_row = (1, "CLEANUP_REPORT", 1, 0, 0, 0, 0), (
        1,
        "COUNTRY#AU#2025",
        1,
        1,
        1,
        1,
        0,
    )
    holiday_store_upsert(spark, source, output)
    assert_rows(
        summary.refresh_store_summary(spark, output),
        [audit_row, (1, "COUNTRY#AU#2025", 3, 1, 3, 1, 1)],
    )
    store_deduplication(spark, source, output)
    country_purge(spark, source, output)
    assert_rows(summary.refresh_store_summary(spark, output), [audit_row])
    assert_rows(
        summary.StoreSummary(spark, output).as_of({"merged": 1}).drop("stage"),
        [audit_row, merged_row],
    )
    restore_store_version(spark, output, 1)
    assert_rows(summary.refresh_store_summary(spark, output), [audit_row, merged_row])
    assert not any(
        f"/{STORE}/" in path
        for path in summary.refresh_store_summary(spark, output).inputFiles()
    )


def _make_call(event_id, received, ts=None, **overrides):
    return {
        "event_id": event_id,
        "endpoint": "/holidays",
        "received_at": received,
        "ts": ts or received,
        **overrides,
    }


def test_dedup_state_stays_bounded_and_progress_is_logged(spark, make_source, output):
    start = at("2025-03-01")
    calls = [_make_call(i, start + timedelta(hours=i)) for i in range(480)]
    source = make_source(usage_events=calls + calls[::4])
    batches = sorted(
        collect_dicts(intake.monitored_stream_workflow(spark, source, output, 8)),
        key=lambda row: row["batch_id"],
    )
    assert [
        sum(batch[name] for batch in batches)
        for name in ("rows_delivered", "new_calls")
    ] == [600, 480]
    # State holds two days of event IDs plus those in the current batch.
    assert (
        all(48 <= batch["remembered"] <= 48 + 70 for batch in batches)
        and batches[-1]["remembered"] == 48
    )
    grouped_history = etl_run_history(spark, source, output=output).groupBy(
        "run_type", "run_status"
    )
    assert_rows(
        grouped_history.agg(F.sum("runs"), F.sum("new_records")),
        [("call_intake", "completed", len(batches), 480)],
    )


def test_failure_and_replayed_batch_are_each_logged_once(spark, awkward, output):
    with stopping_at("accepted_calls", label="batch-1"), pytest.raises(
        StreamingQueryException
    ):
        intake.stream_call_intake(spark, awkward, output, batches=2)
    assert_table(
        intake.stream_call_intake(spark, awkward, output, 2),
        run_sql(awkward, load_statement("stream_call_intake")),
    )
    progress_df = read_stream_progress(spark, output)
    assert collect_tuples(progress_df, "batch_id", "run_status") == [
        (None, "failed"),
        *((n, "completed") for n in range(3)),
    ]
    assert progress_df.agg(F.sum("counters.extracted")).first()[0] == len(
        read_input_rows(awkward, "usage_events")
    )


def test_rows_behind_watermark_are_quarantined_without_data_loss(
    spark, output, feed, make_table
):
    first = _make_call(1, at("2025-03-01"))
    recent = _make_call(2, at("2025-03-09"))
    behind_watermark = _make_call(3, at("2025-03-02"))
    late = _make_call(4, at("2025-03-09 01:00"), ts=at("2025-01-01"))
    for rows in ([first, first, recent], [first, recent, behind_watermark, late]):
        feed("usage_events", intake.take_in_calls, make_table("usage_events", rows))
    for log_name, ids in {
        "accepted_calls": [1, 2],
        "late_calls": [4],
        "stragglers": [1, 3],
    }.items():
        assert_rows(
            BatchLog(spark, f"{output}/{log_name}").log().select("event_id"), zip(ids)
        )
    expected_counts = [
        (date(2025, 3, 1), 3, 1, 0, 1),
        (date(2025, 3, 2), 1, 0, 0, 1),
        (date(2025, 3, 9), 3, 1, 1, 0),
    ]
    assert_rows(intake.intake_counts(spark, output).read(), expected_counts)


def test_percentiles_stay_within_rank_error_after_restart(spark, source, output):
    with stopping_at(
        "latency_sketches", label="batch-1", after_writing=True
    ), pytest.raises(StreamingQueryException):
        latency.stream_latency_history(spark, source, output)
    daily_latencies = defaultdict(list)
    for call in {
        call["event_id"]: call for call in read_input_rows(source, "usage_events")
    }.values():
        if call["response_ms"] is not None:
            daily_latencies[call["endpoint"], call["ts"].date()].append(
                call["response_ms"]
            )
    rows = collect_tuples(latency.stream_latency_history(spark, source, output))
    assert [row[:3] for row in rows] == sorted(
        (*key, window_days) for key in daily_latencies for window_days in (7, 30, 90)
    )
    for endpoint, end_day, window_days, sample_count, *estimates in rows:
        values = sorted(
            value
            for offset in range(window_days)
            for value in daily_latencies.get(
                (endpoint, end_day - timedelta(offset)), ()
            )
        )
        rank_tolerance = math.floor(0.002 * len(values) + 1)
        assert sample_count == len(values) and estimates == sorted(estimates)
        for estimate, rank in zip(
            estimates,
            (math.floor(quantile * sample_count) for quantile in (0.5, 0.9, 0.99)),
        ):
            assert (
                estimate
                in values[max(rank - rank_tolerance, 0) : rank + rank_tolerance + 1]
            )


def test_latency_lookup_over_millions_of_calls_reads_only_small_sketches(spark, output):
    # Each latency occurs once, so its value equals its rank, and the daily ranges are disjoint.
    n_calls = 3_000_000
    table = latency.get_sketch_table(spark, output)
    response_ms = (col("id") * 7_919 % n_calls).cast("int")
    day = timestamp_seconds(floor(response_ms / 100_000) * 86_400)
    calls_df = spark.range(n_calls).withColumns(
        {"endpoint": lit("/e"), "ts": day, "response_ms": response_ms}
    )
    for batch_id in range(3):
        table.update(
            latency_sketches.build_daily_sketches(
                calls_df.filter(col("id") % 3 == batch_id)
            ),
            batch_id,
        )
    assert table.read().agg(F.max(F.length("sketch"))).first()[0] < 110_000
    full_range = (date(1969, 12, 25), date(1970, 1, 30))
    reversed_range = (date(1970, 1, 9), date(1970, 1, 1))
    requests = [
        ("/e", *full_range),
        ("/e", *full_range),
        ("/e", *reversed_range),
        ("/other", *full_range),
    ]
    result_df = latency.look_up_latency(
        spark,
        output,
        spark.createDataFrame(requests, ["endpoint", "first_day", "last_day"]),
    )
    full_stats, *empty_stats = (row[3:] for row in collect_tuples(result_df))
    assert full_stats == pytest.approx(
        [fraction * n_calls for fraction in (1, 0.5, 0.9, 0.99)], abs=0.002 * n_calls
    )
    assert full_stats[0] == n_calls and empty_stats == [(0, None, None, None)] * 2
    assert all("/latency_sketches/" in path for path in result_df.inputFiles())


def test_batch_writes_do_not_list_directories(spark, output):
    log = BatchLog(spark, f"{output}/ids")
    totals = LiveTotals(
        spark, f"{output}/totals", ["key"], rewrite_every=4, aggregates={"id": F.sum}
    )
    with patch.object(
        filesystem, "find", side_effect=AssertionError("A folder was listed.")
    ):
        for batch_id in range(10):
            batch_df = spark.range(0, batch_id + 1, max(batch_id, 1), numPartitions=1)
            new_df = log.append_unseen(batch_df, batch_label(batch_id), "id", col("id"))
            totals.update(new_df.withColumn("key", lit("sum")), batch_id)
        assert_rows(totals.read(before_batch=10), [("sum", 45)])
    assert_rows(log.log().select("id"), zip(range(10)))


@pytest.mark.parametrize("length", [20, 200, 1_000_000])
def test_overlap_lookup_reads_few_index_entries(length):
    positions_read = set()

    def read_spans(position):
        positions_read.add(position)
        return [10 * position, 10 * position + 9], bounding_span(
            [[10 * ((position & position - 1) + 1)], [10 * position + 9]]
        )

    assert ArrivalIndex(length, read_spans).overlapping(
        [[35, 40], [10 * length, math.inf]]
    ) == [3, 4, length]
    assert len(positions_read) <= 4 * math.log2(length) + math.log2(length) ** 2 / 2
