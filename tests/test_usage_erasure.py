"""Tests that expired usage is deleted from disk and reads never modify the usage table. All calls are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daymark.plans.statements import load_statement
from daymark.plans.usage import erasure
from daymark.plans.usage.items import (
    USAGE_ITEMS,
    usage_history_lookup,
    get_usage_table,
    usage_table_run,
)
from daymark.sources import filesystem
from tests.support import (
    Stopped,
    assert_rows,
    assert_table,
    at,
    get_file_mtimes,
    run_sql,
    stopping_at,
    collect_tuples,
)

ERASED_AT = at("2025-07-01 06:00")


@pytest.fixture
def calls(make_source):
    """Create a source of five calls: the first two expire before ERASED_AT, and the fifth replaces the fourth."""
    timestamps = [
        ("03-20",) * 2,
        ("04-02 05:00",) * 2,
        ("04-02 07:00",) * 2,
        ("05-05",) * 2,
        ("05-05", "06-02"),
    ]
    call = {"user_id": 1, "bytes_sent": 10}
    rows = (
        {
            **call,
            "event_id": event_id,
            "ts": at(f"2025-{ts}"),
            "received_at": at(f"2025-{received}"),
        }
        for event_id, (ts, received) in enumerate(timestamps, 1)
    )
    return make_source(
        usage_events=rows,
        api_requests=[{"request_id": 1, "user_id": 1, "ts": at("2025-03-20")}],
    )


@pytest.fixture
def loaded(spark, calls, output):
    for run_time in ("2025-06-01", "2025-06-03"):
        usage_table_run(spark, calls, output, at(run_time))
    return get_usage_table(spark, output)


def _read_ids_on_disk(output):
    files = Path(output, USAGE_ITEMS).rglob("*.parquet")
    return sorted(
        event_id
        for path in files
        for event_id in pq.ParquetFile(path).read()["event_id"].to_pylist()
    )


def test_erasure_purges_expired_and_replaced_items_without_data_loss_on_failure(
    spark, calls, output, loaded
):
    with stopping_at(USAGE_ITEMS), pytest.raises(Stopped):
        erasure.erase_expired_usage(spark, output, ERASED_AT)
    assert collect_tuples(loaded.read(), "event_id") == [(1,), (2,), (3,), (5,)]
    with stopping_at("erasure_reports"), pytest.raises(Stopped):
        erasure.erase_expired_usage(spark, output, ERASED_AT)
    report_df = erasure.erase_expired_usage(spark, output, ERASED_AT)
    # One of the directories was left by the failed attempt.
    assert_rows(
        report_df.drop("folder"),
        [(1, 1, True), (2, 1, True), (1, 0, True), (1, 0, True)],
    )
    assert _read_ids_on_disk(output) == [3, 5]

    usage_history_lookup(spark, calls, output)
    assert collect_tuples(loaded.read(), "event_id") == [
        (3,),
        (5,),
    ] and _read_ids_on_disk(output) == [3, 5]


def test_directories_from_previous_process_are_reported_as_not_deleted(
    spark, output, loaded, monkeypatch
):
    monkeypatch.setattr(filesystem, "_own_folders", set())
    report = collect_tuples(
        erasure.erase_expired_usage(spark, output, ERASED_AT), "folder", "is_deleted"
    )
    assert len(report) == 3 and all(
        Path(folder).is_dir() and not is_deleted for folder, is_deleted in report
    )
    assert collect_tuples(loaded.read(), "event_id") == [(3,), (5,)]


def test_reads_prune_partitions_and_write_nothing(spark, output, loaded):
    mtimes_before = get_file_mtimes(output)
    april = date(2025, 4, 1)
    months_df = spark.createDataFrame(
        [(1, april), (1, april), (2, april)], "user_id bigint, month_start date"
    )
    retained_df = erasure.report_held_usage(spark, output, months_df)
    keys = [f"USAGE#2025-04-02T0{hour}:00:00.000Z" for hour in (5, 7)]
    assert_rows(
        retained_df,
        [
            (1, april, 2, 1, 20, *keys, int(at("2025-07-01 05:00").timestamp())),
            (2, april, 0, 0, 0, *[None] * 3),
        ],
    )
    days_df = spark.createDataFrame(
        [(1, "day", date(2025, 5, 5))],
        "user_id bigint, period_kind string, period_start date",
    )
    usage_df = erasure.look_up_usage(spark, output, days_df)
    assert collect_tuples(usage_df, "event_id") == [(5,)]
    for result_df, day in ((retained_df, "2025-04-02"), (usage_df, "2025-05-05")):
        assert {Path(path).parent.name for path in result_df.inputFiles()} == {
            f"part={day}"
        }
    assert get_file_mtimes(output) == mtimes_before


def test_workflow_is_idempotent_after_old_versions_are_deleted(spark, awkward, output):
    expected = run_sql(awkward, load_statement("usage_erasure_workflow"))
    for _ in range(2):
        assert_table(erasure.usage_erasure_workflow(spark, awkward, output), expected)
        assert len(_read_ids_on_disk(output)) == sum(expected["items_held"].to_pylist())
