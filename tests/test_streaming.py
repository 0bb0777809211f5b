"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import re
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daymark.catalog import discover_jobs
from daymark.plans.statements import load_statement
from daymark.sources.outputs import OutputTable
from daymark.sources.tables import read_table
from daymark.streaming import holidays, monitoring, usage
from daymark.streaming.sinks import LiveTable
from tests.support import (
    assert_rows,
    assert_table,
    at,
    run_sql,
    stopping_at,
    read_input_rows,
    collect_tuples,
    write_tables,
)

JOBS = discover_jobs()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("stream_usage_counters", "usage_counters"),
        ("stream_late_usage", "late_calls"),
        ("stream_late_usage", "expired_ids"),
        ("stream_metric_rollup", "dashboard_statistics"),
        ("stream_error_alarms", "alarm_log"),
        ("stream_overdue_jobs", "job_totals"),
        ("stream_silence_alarms", "silence_log"),
        ("stream_store_summary", "summary_history"),
        ("stream_holiday_merge", "live_holiday_store"),
    ],
)
def test_batch_replay_after_failure_is_idempotent(spark, awkward, output, job, table):
    with stopping_at(table, label="batch-1", after_writing=True), pytest.raises(
        StreamingQueryException
    ):
        JOBS[job](spark, awkward, output, batches=4)
    assert_table(
        JOBS[job](spark, awkward, output, batches=4),
        run_sql(awkward, load_statement(job)),
    )
    assert len(list(Path(output, "checkpoint", "commits").glob("[0-9]*"))) >= 3


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("stream_token_bucket", "decisions"),
        ("stream_holiday_dedup", "distinct_holidays"),
    ],
)
def test_resumed_stream_matches_uninterrupted_run(spark, awkward, output, job, table):
    with stopping_at(table, label="batch-1", after_writing=True), pytest.raises(
        StreamingQueryException
    ):
        JOBS[job](spark, awkward, output)
    resumed_df = JOBS[job](spark, awkward, output)
    uninterrupted_df = JOBS[job](spark, awkward, batches=1)
    assert_rows(
        resumed_df.drop("record_id"), collect_tuples(uninterrupted_df.drop("record_id"))
    )


def _make_call(event_id, ts, **overrides):
    return {
        "event_id": event_id,
        "user_id": 1,
        "ts": at(ts),
        "received_at": at("2025-06-01"),
        **overrides,
    }


def test_replay_is_idempotent_but_rejects_changed_source(spark, tmp_path, output):
    source = write_tables(tmp_path / "in", usage_events=[_make_call(1, "2025-06-01")])
    for _ in range(2):
        assert collect_tuples(
            usage.stream_usage_counters(spark, source, output), "calls"
        ) == [(1,), (1,)]
    write_tables(
        tmp_path / "in",
        usage_events=[_make_call(1, "2025-06-01"), _make_call(2, "2025-06-01")],
    )
    with pytest.raises(RuntimeError, match="usage_events has changed"):
        usage.stream_usage_counters(spark, source, output)


def test_output_contains_no_pii_from_expired_calls(spark, make_source, output):
    # The user ID, API key and IP address are synthetic.
    caller = {
        "user_id": 987_654_321,
        "api_key": "made-up-expired",
        "source_ip": "192.0.2.77",
    }
    expired = _make_call(1, "2025-01-01 10:17:23", **caller)
    source = make_source(
        usage_events=[
            expired,
            expired,
            _make_call(2, "2025-06-01", api_key="made-up-current"),
        ]
    )
    expected_counts = [(at("2025-01-01 10:00"), 0, 0, 1), (at("2025-06-01"), 1, 0, 0)]
    assert_rows(
        usage.stream_late_usage(spark, source, output).drop("max_delay_ms"),
        expected_counts,
    )
    output_text = "".join(
        str(pq.read_table(path).to_pylist()) for path in Path(output).rglob("*.parquet")
    )
    assert "made-up-current" in output_text
    assert not any(
        str(pii_value) in output_text for pii_value in (*caller.values(), "10, 17, 23")
    )


def test_counters_handle_duplicate_and_late_calls_across_batches(
    spark, awkward, output, feed
):
    events_df = read_table(spark, awkward, "usage_events")
    feed(
        "usage_events",
        usage.keep_usage_counters,
        events_df.filter(col("ts") > at("2025-05-01")),
    )
    feed("usage_events", usage.keep_usage_counters, events_df)
    assert_table(
        usage.usage_counters(spark, output).read(),
        run_sql(awkward, load_statement("stream_usage_counters")),
    )


@pytest.mark.parametrize(("lateness", "counted"), [(None, 2), (timedelta(hours=1), 1)])
def test_late_sample_updates_window_unless_closed(
    spark, output, feed, make_table, lateness, counted
):
    job = partial(monitoring.keep_dashboard_statistics, lateness=lateness)
    for days in (["2025-03-01", "2025-03-09"], ["2025-03-01"]):
        points = [
            {
                "resource_id": 1,
                "metric_name": "Errors",
                "ts": at(day),
                "metric_value": 1.0,
            }
            for day in days
        ]
        feed("metric_points", job, make_table("metric_points", points))
    periods = collect_tuples(
        monitoring.dashboard_statistics(spark, output).read(), "period_start", "samples"
    )
    assert periods == [(at("2025-03-01"), counted), (at("2025-03-09"), 1)]


def test_job_status_handles_late_arriving_runs(spark, awkward, output, feed):
    runs_df = read_table(spark, awkward, "etl_runs")
    is_recent = col("start_time") > at("2025-05-01")
    for predicate in (
        is_recent & ~col("run_id").startswith("a"),
        ~is_recent,
        is_recent & col("run_id").startswith("a"),
    ):
        feed("etl_runs", monitoring.keep_job_status, runs_df.filter(predicate))
    status_df = OutputTable(spark, f"{output}/job_status").latest()
    assert_table(status_df, run_sql(awkward, load_statement("stream_overdue_jobs")))


def test_alarm_is_logged_only_after_window_closes(spark, output, feed, make_table):
    def make_calls(first_id, count, ts, status):
        call = {
            "endpoint": "/holidays",
            "ts": at(ts),
            "received_at": at(ts),
            "status_code": status,
        }
        return [{**call, "event_id": first_id + i} for i in range(count)]

    alarms = monitoring.ErrorAlarms(spark, output)
    batches = [
        (
            make_calls(0, 5, "2025-03-01 10:00", 500)
            + make_calls(10, 6, "2025-03-01 10:05", 503),
            [],
        ),
        (make_calls(20, 1, "2025-03-01 11:09:59", 200), []),
        (
            make_calls(30, 1, "2025-03-01 11:10", 200),
            [("/holidays", at("2025-03-01 10:10"), "ALARM", 6)],
        ),
    ]
    for rows, expected_log in batches:
        feed(
            "usage_events",
            lambda events_df, _: alarms.watch(events_df),
            make_table("usage_events", rows),
        )
        assert_rows(alarms.log.log(), expected_log)
    assert_rows(
        alarms.finish(), [*expected_log, ("/holidays", at("2025-03-01 10:15"), "OK", 0)]
    )


def test_on_time_and_late_calls_are_stored_without_duplicates(spark, awkward, output):
    counts_df = usage.stream_late_usage(spark, awkward, output)
    for table in ("on_time_calls", "late_calls"):
        stored_df = OutputTable(spark, f"{output}/{table}").log()
        assert (
            stored_df.count()
            == stored_df.select("event_id").distinct().count()
            == counts_df.agg(F.sum(table)).first()[0]
        )


def _try_parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def test_dedup_emits_each_distinct_holiday_once(spark, source, output):
    holiday_by_record_id, invalid_ids = {}, set()
    for record in read_input_rows(source, "holiday_feed"):
        regions = sorted(set(record["regions"] or []) - {None}) or ["ALL"]
        holiday = (
            record["calendar_id"],
            record["country"],
            _try_parse_date(record["date_text"]),
            record["holiday_name"],
        )
        if None in holiday:
            invalid_ids.add(record["record_id"])
        else:
            holiday_by_record_id[record["record_id"]] = (*holiday, ",".join(regions))
    emitted_rows = collect_tuples(holidays.stream_holiday_dedup(spark, source, output))
    assert [row[:-1] for row in emitted_rows] == sorted(
        set(holiday_by_record_id.values())
    )
    assert all(holiday_by_record_id[row[-1]] == row[:-1] for row in emitted_rows)
    assert_rows(
        OutputTable(spark, f"{output}/invalid_records").log().select("record_id"),
        zip(invalid_ids),
    )


def test_live_table_returns_full_snapshot_after_each_upsert(spark, output):
    table = LiveTable(spark, output, ["key"], rewrite_every=3)
    expected = {0: -1, 9: -1}
    initial_df = spark.createDataFrame(list(expected.items()), "key int, value int")
    for batch_id, key in enumerate([1, 0, 0, 2, 1]):
        table.update(
            spark.createDataFrame([(key, batch_id)], initial_df.schema),
            batch_id,
            initial_df,
        )
        expected[key] = batch_id
        assert_rows(table.read(), expected.items())
    assert_rows(table.read(before_batch=2), [(0, 1), (1, 0), (9, -1)])
