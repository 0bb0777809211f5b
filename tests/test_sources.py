"""Tests for output tables, file-based documents, the shared scratch folder and the CLI."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from daymark import cli, session
from daymark.sources import csv_feeds, documents
from daymark.sources.outputs import OutputTable
from tests.support import assert_rows, collect_tuples


def test_partial_write_is_not_visible_to_readers(spark, output):
    table = OutputTable(spark, output)
    table.write(spark.range(1), "first")
    failing_df = spark.range(8, numPartitions=8).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, "second")
    assert_rows(table.latest(), [(0,)])
    table.write(spark.range(5, 6), "second")
    assert_rows(table.latest(), [(5,)])
    assert_rows(table.latest(before="second"), [(0,)])


def test_write_is_idempotent_per_label(spark, output):
    table = OutputTable(spark, output)
    table.write(spark.range(1), "run.1")
    assert_rows(table.write(spark.range(7), "run.1"), [(0,)])
    assert_rows(table.log(), [(0,)])


def test_append_unseen_deduplicates_and_reads_only_overlapping_writes(spark, output):
    log = OutputTable(spark, output)
    batches = [
        ([-3, -3], [-3], []),
        ([-2, -1], [-2, -1], []),
        ([], [], []),
        ([-1, 5], [5], [2]),
        ([-3, -2, 5, 6], [6], [1, 2, 4]),
        ([-3, 7], [7], [1]),
    ]
    for number, (incoming_ids, new_ids, scanned_writes) in enumerate(batches, 1):
        df = spark.createDataFrame(list(zip(incoming_ids)), "id bigint")
        with patch.object(
            OutputTable, "read", autospec=True, side_effect=OutputTable.read
        ) as read_spy:
            assert_rows(
                log.append_unseen(df, f"batch-{number}", "id", col("id")), zip(new_ids)
            )
        assert [
            write.number for call in read_spy.call_args_list for write in call.args[1]
        ] == [*scanned_writes, number]


def test_configured_sources_are_read_from_saved_files(spark, tmp_path):
    (tmp_path / "vic 2025.csv").write_text(
        "Day,Holiday\r\n4/11/2025,Melbourne Cup Day\r\n", encoding="utf-8-sig"
    )
    config_df = spark.createDataFrame(
        [
            (1, 7, "state_csv", "vic", "vic 2025.csv"),
            (2, 7, "state_csv", "wa", "wa.csv"),
        ],
        "file_id bigint, calendar_id bigint, file_kind string, source_label string, file_name string",
    )
    files_df = documents.read_documents(config_df, str(tmp_path))
    assert_rows(
        files_df.select("file_id", documents.fetch_failure_reason()),
        [(1, None), (2, "http_error")],
    )
    holidays_df = csv_feeds.filter_valid_holidays(
        csv_feeds.read_state_records(files_df)
    )
    actual = collect_tuples(holidays_df, "holiday_date", "holiday_name", "region_code")
    assert actual == [(date(2025, 11, 4), "Melbourne Cup Day", "VIC")]


def _make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={session.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_scratch_folder_uses_configured_checkpoint_dir():
    assert session.new_scratch_folder(
        _make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/daymark/x-")


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(_make_stub_session("yarn", None))


def test_cli_passes_typed_options_to_job(
    spark, monkeypatch, make_source, output, tmp_path
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    source = make_source(holiday_store=[{"calendar_id": 1, "pk": "p", "sk": "s"}])
    save_path = str(tmp_path / "result")
    options = [
        "--output",
        output,
        "--run-time",
        "2030-01-01",
        "--years",
        "2030",
        "2031",
        "--country",
        "DE",
    ]
    cli.main(["statutory_calendar_load", source, "--save", save_path, *options])
    assert_rows(
        spark.read.parquet(save_path).groupBy("pk").count(),
        [("COUNTRY#DE#2030", 9), ("COUNTRY#DE#2031", 9)],
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(session.materialize(spark.range(1), "outside"))
    with session.scratch_scope(spark):
        (inner_dir,) = session.run_in_parallel(
            lambda: get_table_dir(session.materialize(spark.range(1), "inside"))
        )
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()
