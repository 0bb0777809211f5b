"""Tests for holiday table versioning: partition rewrites, concurrent write conflicts and version retention."""

import re
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from daymark import cli
from daymark.operators.holidays.items import STORE
from daymark.operators.keyed import Edits
from daymark.plans.feeds.weekly import holiday_etl, holiday_store_upsert
from daymark.plans.runs import REPORTING_TIME, Run
from daymark.plans.statements import load_statement
from daymark.plans.store import cleanup, history, maintenance
from daymark.plans.usage.accounts import key_revocation
from daymark.session import run_in_parallel
from daymark.sources import filesystem
from daymark.sources.holiday_table import get_holiday_table
from daymark.sources.keyed_table import Author
from daymark.sources.outputs import OutputTable
from daymark.sources.tables import read_table
from daymark.sources.versions import StaleWrite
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

AU_2025, AU_LEGACY, DE_2025, UK_LEGACY = (
    "COUNTRY#AU#2025",
    "COUNTRY#AU",
    "COUNTRY#DE#2025",
    "COUNTRY#UK",
)


def _make_item(pk, name):
    holiday = {
        "holiday_date": date(2025, 1, 1),
        "holiday_name": name,
        "country": pk[8:10],
    }
    return {"calendar_id": 1, "pk": pk, "sk": name, **holiday}


def _make_commit_info(label):
    return Author(label, label, at("2025-01-01"))


@pytest.fixture
def small(make_source):
    items = [
        _make_item(AU_2025, "A"),
        _make_item(AU_LEGACY, "B"),
        _make_item(DE_2025, "C"),
        _make_item(UK_LEGACY, "D"),
    ]
    record = {
        "record_id": 1,
        "calendar_id": 1,
        "date_text": "2025-05-01",
        "holiday_name": "E",
        "country": "DE",
    }
    return make_source(holiday_store=items, holiday_feed=[record])


@pytest.fixture
def table(spark, small, output):
    """Create version 0 of the holiday table in the output folder from the `small` dataset."""
    table = get_holiday_table(spark, output)
    table.lay_out(read_table(spark, small, STORE), _make_commit_info("import"))
    return table


def test_upsert_rewrites_only_affected_partition_and_rerun_rewrites_none(
    spark, small, output, table
):
    mtimes_before = get_file_mtimes(output, "*.parquet")
    holiday_store_upsert(spark, small, output)
    holiday_store_upsert(spark, small, output, REPORTING_TIME + timedelta(1))
    first, second, third = (version.partitions for version in table.versions())
    assert {name for name in second if second[name] != first[name]} == {
        "DE-2025"
    } and third == second
    assert mtimes_before.items() < get_file_mtimes(output, "*.parquet").items()
    log = collect_tuples(
        table.log(),
        "version",
        "job_name",
        "items_written",
        "items_deleted",
        "partitions_written",
    )
    assert log == [
        (0, "import", 4, 0, 4),
        (1, "holiday_store_upsert", 1, 0, 1),
        (2, "holiday_store_upsert", 0, 0, 0),
    ]


def test_changes_have_before_and_after_images_and_put_overrides_delete(table):
    store_df = table.latest()
    renamed_df = store_df.filter("sk in ('A', 'B')").withColumn(
        "holiday_name", lit("B")
    )
    puts_df = renamed_df.union(store_df.filter("sk = 'D'").withColumn("sk", lit("E")))
    changes_df = table.changes(
        table.edit(
            Edits(puts_df, store_df.filter("sk in ('A', 'C')")),
            store_df,
            _make_commit_info("edit"),
        )
    )
    expected = [
        ("A", "update", "A", "B"),
        ("C", "delete", "C", None),
        ("E", "insert", None, "D"),
    ]
    assert_rows(
        changes_df.select(
            "sk",
            "change_type",
            col("old.holiday_name").alias("was"),
            "new.holiday_name",
        ),
        expected,
    )
    assert set(table.last().partitions) == {"AU-2025", "AU", "UK"}


def test_conflicting_write_fails_and_retry_preserves_both_changes(
    spark, small, output, table
):
    migration = Run.start(
        spark, "legacy_key_migration", small, output, REPORTING_TIME, reads=[STORE]
    )
    maintenance.country_purge(spark, small, output)
    with pytest.raises(StaleWrite):
        maintenance.migrate_keys(migration)
    assert collect_tuples(table.latest(), "pk") == [(DE_2025,), (UK_LEGACY,)]
    maintenance.legacy_key_migration(spark, small, output)
    assert collect_tuples(table.latest(), "pk") == [
        (DE_2025,),
        (UK_LEGACY,),
        ("COUNTRY#UK#2025",),
    ]


def test_stale_full_table_overwrite_fails(spark, make_source, output):
    source = make_source(api_keys=[{"key_id": 1, "user_id": 1, "is_active": True}])
    stale_run = Run.start(
        spark, "other", source, output, REPORTING_TIME, reads=["api_keys"]
    )
    key_revocation(spark, source, output)
    with pytest.raises(StaleWrite):
        stale_run.write("api_keys", stale_run.read("api_keys").limit(0))
    assert stale_run.table("api_keys").latest().count() == 1


def test_exactly_one_concurrent_folder_claim_succeeds(spark, output):
    for trial in range(10):
        tasks = [
            lambda i=i: filesystem.try_claim_folder(
                spark, f"{output}/{trial}", f"{i}.json", i
            )
            for i in range(6)
        ]
        assert sum(run_in_parallel(*tasks)) == 1


def _purge_and_restore(spark, small, output):
    holiday_store_upsert(spark, small, output, at("2025-02-01"))
    maintenance.country_purge(spark, small, output, at("2025-04-02"))
    return history.restore_store_version(spark, output, 1, at("2025-04-03"))


def test_version_removal_deletes_only_unreferenced_files(spark, small, output, table):
    log_df = _purge_and_restore(spark, small, output)
    assert collect_tuples(
        log_df, "version", "items_written", "items_deleted", "partitions_written"
    )[2:] == [(2, 0, 2, 0), (3, 2, 0, 0)]
    files_before, (first, second, *_) = (
        set(get_file_mtimes(output, "*.parquet")),
        table.versions(),
    )
    unreferenced = [
        f"{table.path}/{folder}"
        for folder in (second.entry["changes"], first.partitions["DE-2025"])
    ]
    assert collect_tuples(history.remove_store_versions(spark, output)) == [
        (folder, True) for folder in unreferenced
    ]
    assert {
        str(path.parent)
        for path in files_before - set(get_file_mtimes(output, "*.parquet"))
    } == set(unreferenced)
    assert [
        history.read_store_version(spark, output, version).count()
        for version in (2, 3, None)
    ] == [3, 5, 5]
    for command in (history.read_store_version, history.restore_store_version):
        with pytest.raises(LookupError):
            command(spark, output, 1)


def test_files_from_earlier_process_are_listed_but_not_deleted(
    spark, small, output, table, monkeypatch, tmp_path
):
    _purge_and_restore(spark, small, output)
    mtimes_before = get_file_mtimes(output, "*.parquet")
    monkeypatch.setattr(filesystem, "_own_folders", set())
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "remove_store_versions",
            output,
            "--run-time",
            "2025-07-01",
            "--save",
            str(tmp_path / "listed"),
        ]
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "listed")), "is_deleted"
    ) == [(False,), (False,)]
    assert get_file_mtimes(output, "*.parquet") == mtimes_before


def test_history_workflow_resumes_after_interruption_and_is_idempotent(
    spark, awkward, output
):
    with stopping_at("upserted_items", after_writing=True), pytest.raises(Stopped):
        history.store_history_workflow(spark, awkward, output)
    expected = run_sql(awkward, load_statement("store_history_workflow"))
    assert_table(history.store_history_workflow(spark, awkward, output), expected)
    mtimes_before_rerun = get_file_mtimes(output)
    assert_table(history.store_history_workflow(spark, awkward, output), expected)
    assert get_file_mtimes(output) == mtimes_before_rerun
    assert collect_tuples(
        history.list_store_versions(spark, output).filter("is_removed"), "version"
    ) == [(0,), (1,)]


@pytest.mark.parametrize(
    "job",
    [
        cleanup.store_cleanup,
        cleanup.quick_store_repair,
        maintenance.purge_and_reload_workflow,
    ],
)
def test_incremental_edit_of_bucketed_table_matches_full_rewrite(
    spark, awkward, output, job
):
    table = get_holiday_table(spark, output)
    table.lay_out(
        read_table(spark, awkward, STORE), _make_commit_info("import"), buckets=2
    )
    assert_table(
        job(spark, awkward, output), run_sql(awkward, load_statement(job.__name__))
    )
    assert (table.last().number, table.last().buckets.count) == (1, 2)


def _find_shuffled_scans(df):
    """Return the physical plan's FileScan lines that have any Exchange ancestor, joined by newlines."""
    scans, exchange_depths = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        exchange_depths = [level for level in exchange_depths if level < depth] + [
            depth
        ] * ("Exchange" in line)
        scans += [line] * ("FileScan" in line and bool(exchange_depths))
    return "\n".join(scans)


@pytest.mark.parametrize("buckets", [None, 3])
def test_merge_does_not_shuffle_bucketed_table(
    spark, small, output, table, settings, buckets
):
    version = table.lay_out(table.latest(), _make_commit_info("layout"), buckets)
    holiday_store_upsert(spark, small, output)
    changes_df = table.changes(table.last())
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    for df in (
        table.plan_changes(changes_df.select(*table.keys, "new"), version),
        table.plan_merge(changes_df, version),
    ):
        assert "/changes/" in _find_shuffled_scans(df)
        assert (f"{STORE}/data/" in _find_shuffled_scans(df)) == (buckets is None)
    assert not spark.catalog.listTables(pattern="daymark_*")


def test_success_marker_rereads_rows_only_when_counters_are_missing(
    spark, small, output
):
    with stopping_at("success_markers"), pytest.raises(Stopped):
        holiday_etl(spark, small, output)
    staged_table = OutputTable(spark, f"{output}/staged_holidays")
    (write,), counters = staged_table.writes(), {"record_count": count("*")}
    with patch.object(
        OutputTable, "read", side_effect=AssertionError("The rows were read again.")
    ):
        assert staged_table.counted(write, counters, None) == {"record_count": 1}
    Path(write.folder.removeprefix("file:"), "_COUNTERS").unlink()
    assert staged_table.counted(write, counters, None) == {"record_count": 1}


def test_bucket_count_doubles_as_table_grows_unless_set_explicitly(
    spark, small, output, monkeypatch
):
    for day, (items_per_bucket, kwargs, expected) in enumerate(
        [(0.75, {}, 8), (100, {}, 8), (1, {"buckets": 2}, 2)]
    ):
        monkeypatch.setattr(
            history, "ITEMS_PER_BUCKET", items_per_bucket, raising=False
        )
        counts_df = history.bucketed_store_merge(
            spark, small, output, REPORTING_TIME + timedelta(day), **kwargs
        )
        assert get_holiday_table(spark, output).last().buckets.count == expected
        assert counts_df.agg(F.sum("items")).first()[0] == 5
