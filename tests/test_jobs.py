"""Tests for batch job outputs, recovery after interruption, and idempotency."""

import json
from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daymark.catalog import discover_jobs
from daymark.operators.holidays.items import STORE
from daymark.plans.monitoring.loads import ALARMS
from daymark.plans.runs import REPORTING_TIME
from daymark.plans.statements import load_statement
from daymark.plans.store.export import read_export
from daymark.plans.usage.items import USAGE_ITEMS, get_usage_table
from daymark.sources.holiday_table import get_holiday_table
from daymark.sources.outputs import OutputTable
from daymark.sources.tables import read_table
from daymark.vocabulary import STATES
from tests.support import (
    Stopped,
    assert_table,
    collect_dicts,
    run_sql,
    stopping_at,
    read_input_rows,
    collect_tuples,
    write_tables,
)

JOBS = discover_jobs()
NEXT_DAY = REPORTING_TIME + timedelta(1)


@pytest.fixture
def run(spark, awkward, output):
    return lambda job, **options: JOBS[job](spark, awkward, output=output, **options)


@pytest.fixture
def table(spark, output):
    return lambda name, format="parquet": OutputTable(spark, f"{output}/{name}", format)


@pytest.fixture
def store(spark, output):
    return get_holiday_table(spark, output)


@pytest.fixture
def versions_of(spark, output, table, store):
    def read_versions(name):
        if versioned_table := {
            STORE: store,
            USAGE_ITEMS: get_usage_table(spark, output).storage,
        }.get(name):
            return map(versioned_table.read, versioned_table.versions())
        return (table(name).read([write]) for write in table(name).writes())

    return lambda name: [
        sorted(map(repr, collect_dicts(df))) for df in read_versions(name)
    ]


def _sum_column(df, column):
    return df.agg(F.sum(column)).first()[0]


@pytest.mark.parametrize(
    ("job", "stop_before"),
    [
        ("holiday_etl", "success_markers"),
        ("weekly_refresh_workflow", "zone_store"),
        ("government_refresh_workflow", "government_reports"),
        ("unified_refresh_workflow", "unified_scores"),
        ("store_cleanup", "cleanup_audit"),
        ("purge_and_reload_workflow", STORE),
        ("key_revocation", "stray_commands"),
        ("usage_table_upkeep", "upkeep_reports"),
        ("monthly_billing", "invoices"),
        ("monitored_load_workflow", "alerts"),
        ("holiday_change_impact", "answer_notices"),
    ],
)
def test_interrupted_run_resumes_with_same_result(
    run, awkward, output, job, stop_before
):
    with stopping_at(stop_before), pytest.raises(Stopped):
        run(job)
    expected = run_sql(awkward, load_statement(job))
    assert_table(run(job), expected)
    paths_after_resume = sorted(Path(output).rglob("*"))
    assert_table(run(job), expected)
    assert sorted(Path(output).rglob("*")) == paths_after_resume


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("holiday_store_upsert", STORE),
        ("unified_holiday_etl", STORE),
        ("statutory_calendar_load", STORE),
        ("starter_calendar_seed", STORE),
        ("legacy_key_migration", STORE),
        ("quick_store_repair", STORE),
        ("country_purge", STORE),
        ("zone_seed_load", "zone_store"),
        ("usage_metering_load", USAGE_ITEMS),
    ],
)
def test_job_is_idempotent(run, versions_of, job, name):
    run(job)
    run(job, run_time=NEXT_DAY)
    first_version, second_version = versions_of(name)
    assert first_version == second_version != []


def test_holiday_etl_writes_all_outputs_before_success_marker(run, table):
    with stopping_at("published_holidays"), pytest.raises(Stopped):
        run("holiday_etl")
    assert table("success_markers").log() is None
    staged_count = run("holiday_etl").count()
    staging_dir = Path(
        table("staged_holidays").writes()[-1].folder.removeprefix("file:")
    )
    assert (staging_dir / "country_code=AU" / "holiday_year=2025").is_dir()
    assert table("holiday_extract", "json").latest().count() == staged_count
    assert 0 < table("published_holidays").latest().count() < staged_count
    markers = collect_tuples(
        table("success_markers").log(), "status", "record_count", "run_time", "job_name"
    )
    assert markers == [("SUCCESS", staged_count, REPORTING_TIME, "holiday_etl")]


def test_timezone_etl_stages_or_rejects_each_record_and_upserts_seeded_items(
    run, table, awkward
):
    seeded_count = run("zone_seed_load").count()
    staged_df = run("timezone_etl")
    assert staged_df.count() + table("rejected_zones").log().count() == len(
        read_input_rows(awkward, "zone_feed")
    )
    zones_df = table("zone_store").latest()
    assert (
        zones_df.count()
        == zones_df.select("calendar_id", "pk", "sk").distinct().count()
        >= seeded_count
    )
    assert (
        zones_df.filter("is_dst_active is not null").count()
        == staged_df.filter("is_stored").count()
    )


def test_weekly_refresh_requests_approval_for_calendars_needing_review(run, table):
    report_df = run("weekly_refresh_workflow", threshold=75)
    assert {
        decision for (decision,) in collect_tuples(report_df, "recommendation")
    } == {"APPROVE", "REVIEW"}
    review_df = report_df.filter("recommendation = 'REVIEW'").withColumn(
        "notice", lit("approval_request")
    )
    assert collect_tuples(
        table("notices").log(), "calendar_id", "notice"
    ) == collect_tuples(review_df, "calendar_id", "notice")
    assert collect_tuples(table("success_markers").log(), "job_name") == [
        ("holiday_etl",),
        ("timezone_etl",),
    ]
    assert (
        table("metrics").log().count()
        == 6 * report_df.filter("store_items > 0").count()
    )


def test_failed_load_is_reported_and_skips_downstream_stages(run, table, store):
    with stopping_at(STORE), pytest.raises(Stopped):
        run("unified_refresh_workflow")
    notices = collect_dicts(table("notices").log())
    reported_errors = {
        (row["notice"], json.loads(row["details"])["error"]) for row in notices
    }
    assert reported_errors == {("failure", f"Stopped: {STORE}")}
    assert not store.versions() and not table("deduplication_plans").writes()


def test_unified_load_tags_items_with_run_id_and_logs_counters(run, table, store):
    outcome_counts = dict(
        run("unified_holiday_etl").groupBy("outcome").count().collect()
    )
    (version,) = store.versions()
    tagged_df = store.latest().filter(col("etl_run_id") == version.label)
    assert tagged_df.count() == outcome_counts["new"] + outcome_counts["updated"]
    run_log_df = table("run_log").log()
    assert _sum_column(run_log_df, "counters.transformed") == sum(
        outcome_counts.values()
    )
    assert _sum_column(run_log_df, "counters.errors") > 0
    assert (
        run_log_df.filter("run_status = 'completed' and end_time > start_time").count()
        == run_log_df.count()
    )
    assert (
        _sum_column(
            table("metrics").log().filter("metric_name = 'NewRecords'"), "metric_value"
        )
        == outcome_counts["new"]
    )


def test_government_load_reports_every_source_and_rerun_adds_no_duplicates(
    run, table, store, awkward
):
    loaded_count = run("government_feed_load").count()
    csv_files = [
        file
        for file in read_input_rows(awkward, "source_files")
        if file["file_kind"].endswith("_csv")
    ]
    report_df = table("source_reports").log()
    assert report_df.count() == len(csv_files)
    assert {failure for (failure,) in collect_tuples(report_df, "failure")} == {
        None,
        "no_answer",
        "http_error",
        "no_body",
    }
    skip_reasons = {
        reason
        for (reason,) in collect_tuples(table("skipped_records").log(), "problem")
    }
    assert skip_reasons >= {
        "bad_label",
        "no_date_column",
        "no_name_column",
        "short_record",
        "bad_date",
        "too_old",
    }
    rerun_df = run("government_feed_load", run_time=NEXT_DAY)
    assert collect_tuples(rerun_df.groupBy("outcome").count()) == [
        ("replaced", loaded_count)
    ]
    assert (
        store.latest().filter(col("last_updated") == NEXT_DAY).count() == loaded_count
    )


def test_landing_stores_raw_documents_and_stages_only_valid_batches(
    run, table, spark, awkward
):
    records_df = run("holiday_json_landing")
    json_files_df = read_table(spark, awkward, "source_files").filter(
        "file_kind = 'holiday_json'"
    )
    assert collect_tuples(table("raw_documents").latest()) == collect_tuples(
        json_files_df
    )
    assert "20250701T000000Z" in table("raw_documents").writes()[0].folder
    assert (
        table("staged_records").latest().count()
        == records_df.filter("staged").count()
        > 0
    )
    rejected_calendars = set(
        collect_tuples(records_df.filter("not staged"), "calendar_id")
    )
    assert (
        set(collect_tuples(table("invalid_dates").log(), "calendar_id"))
        == rejected_calendars
    )
    assert table("unreadable_files").log().count() > 0


def test_schema_catalog_retains_fields_missing_from_current_documents(
    run, table, versions_of, spark, make_source, output
):
    drift_df = run("raw_schema_drift")
    assert (
        table("missing_fields").log().count()
        == drift_df.filter("drift = 'missing'").count()
        > 0
    )
    JOBS["raw_schema_drift"](spark, make_source(), output)
    first_version, second_version = versions_of("schema_catalog")
    assert first_version == second_version and len(first_version) == drift_df.count()


def test_cleanup_dry_run_logs_issues_without_modifying_store(
    run, table, store, awkward
):
    assert run("store_cleanup", dry_run=True).count() == len(
        read_input_rows(awkward, STORE)
    )
    assert table("cleanup_issues").log().count() > 0
    assert not store.versions()


def test_cleanup_sets_audit_columns_and_is_audited_once(run, table, store):
    run("store_cleanup")
    updated_df = store.latest().filter("updated_by = 'store_cleanup'")
    assert collect_tuples(updated_df.select("last_updated").distinct()) == [
        (REPORTING_TIME,)
    ]
    assert run("cleanup_audit_report").count() == table("cleanup_audit").log().count()


def test_quick_repair_resolves_all_fixable_issues(run, table):
    run("quick_store_repair")
    counts_df = table("repair_counts").log()
    before_df, after_df = (
        counts_df.filter(col("job_name") == step)
        for step in ("before_repair", "after_repair")
    )
    for issue in ("miscased_items", "sourceless_items"):
        assert _sum_column(before_df, issue) > _sum_column(after_df, issue) == 0
    assert (
        _sum_column(before_df, "duplicated_national_holidays")
        == _sum_column(after_df, "duplicated_national_holidays")
        > 0
    )


def test_deduplication_reports_removed_duplicates_and_preserves_all_holidays(
    run, table, spark, awkward
):
    before_df = read_table(spark, awkward, STORE)
    after_df = run("store_deduplication")
    report_df = table("deduplication_reports").log()
    assert (
        _sum_column(report_df, "duplicates_found")
        > _sum_column(report_df, "duplicates_removed")
        == before_df.count() - after_df.count()
    )
    assert _sum_column(report_df, "groups_untouched") > 0
    holiday_key = ("calendar_id", "pk", "holiday_date", "holiday_name")
    assert set(collect_tuples(after_df, *holiday_key)) == set(
        collect_tuples(before_df, *holiday_key)
    )


def test_jobs_sharing_output_directory_see_earlier_writes(run, table):
    run("country_purge")
    assert collect_tuples(
        run("statutory_calendar_load").select("outcome").distinct()
    ) == [("inserted",)]
    holiday_counts = collect_tuples(
        table("load_verifications")
        .log()
        .select("national_holidays", "state_holidays")
        .distinct()
    )
    assert holiday_counts == [(4 * 8, 4 * 11)]


def test_daily_validation_alerts_on_failing_calendars(run, table):
    report_df = run("daily_store_validation")
    assert collect_tuples(table("notices").log(), "calendar_id") == collect_tuples(
        report_df.filter("not passed"), "calendar_id"
    )
    assert _sum_column(table("metrics").log(), "metric_value") == _sum_column(
        report_df, "issues_found"
    )


def test_key_usage_update_counts_each_call_exactly_once_across_runs(run, awkward):
    with stopping_at("api_keys"), pytest.raises(Stopped):
        run("key_usage_update")
    recovered_df = run("key_usage_update", run_time=NEXT_DAY)
    assert_table(recovered_df, run_sql(awkward, load_statement("key_usage_update")))
    rerun_df = run("key_usage_update", run_time=NEXT_DAY + timedelta(1))
    assert collect_tuples(rerun_df) == collect_tuples(
        recovered_df.withColumn("new_calls", lit(0))
    )


def test_reports_read_job_output_written_to_source_directory(spark, make_source):
    items = [
        {"calendar_id": 1, "pk": pk, "sk": "DATE#2025-01-01"}
        for pk in ("COUNTRY#AU", "COUNTRY#UK")
    ]
    source_dir = make_source(holiday_store=items)
    with stopping_at("purge_reports"), pytest.raises(Stopped):
        JOBS["country_purge"](spark, source_dir, output=source_dir)
    JOBS["country_purge"](spark, source_dir, output=source_dir)
    assert collect_tuples(
        OutputTable(spark, f"{source_dir}/purge_reports").log(), "deleted_items"
    ) == [(1,)]
    assert collect_tuples(JOBS["store_spot_sample"](spark, source_dir), "pk") == [
        ("COUNTRY#UK",)
    ]
    assert len(read_input_rows(source_dir, STORE)) == len(items)


def test_retention_writes_each_retained_call_once(run, table):
    report_df = run("usage_retention")
    retained_df = table("retained_calls").latest()
    assert (
        retained_df.count()
        == retained_df.select("event_id").distinct().count()
        == _sum_column(report_df, "kept_calls")
    )


def test_holiday_lookup_answers_or_rejects_every_request(run, table, awkward):
    answered_df = run("holiday_lookup").select("request_id").distinct()
    requests = read_input_rows(awkward, "api_requests")
    expected_ids = sorted(
        (row["request_id"],) for row in requests if row["request_kind"] == "holidays"
    )
    assert (
        collect_tuples(
            answered_df.union(table("rejected_requests").log().select("request_id"))
        )
        == expected_ids
    )


def _record(record_id, name):
    holiday = {
        "date_text": "2025-01-01",
        "holiday_name": name,
        "country": "AU",
        "published_at": REPORTING_TIME,
    }
    return {"record_id": record_id, "calendar_id": 1, **holiday}


def test_rerun_with_same_arguments_loads_new_input(spark, tmp_path, output):
    for records in ([_record(1, "First")], [_record(2, "Second")]):
        loaded_df = JOBS["holiday_store_upsert"](
            spark, write_tables(tmp_path / "in", holiday_feed=records), output
        )
    assert collect_tuples(loaded_df, "holiday_name", "outcome") == [
        ("First", "kept"),
        ("Second", "inserted"),
    ]


def test_unrelated_table_change_does_not_trigger_new_run(
    spark, make_source, output, store
):
    source_dir = make_source(holiday_feed=[_record(1, "First")])
    for _ in range(2):
        JOBS["holiday_store_upsert"](spark, source_dir, output)
        Path(source_dir, "usage_events.parquet").touch()
    assert len(store.versions()) == 1


@pytest.mark.parametrize(
    ("planner", "job"),
    [
        ("cleanup_audit_report", "store_cleanup"),
        ("store_deduplication", "store_deduplication"),
    ],
)
def test_stale_plan_does_not_restore_purged_items(
    spark, make_source, output, table, planner, job
):
    base_item = {
        "calendar_id": 1,
        "pk": "COUNTRY#AU#2025",
        "holiday_date": date(2025, 12, 25),
        "holiday_year": 2025,
    }
    christmas = {**base_item, "holiday_name": "Christmas Day", "country": "AU"}
    source_dir = make_source(
        holiday_store=[
            {**christmas, "sk": state, "regions": [state]} for state in STATES
        ]
    )
    with stopping_at(STORE), suppress(Stopped):
        JOBS[planner](spark, source_dir, output)
    assert (
        table("cleanup_folds" if job == "store_cleanup" else "deduplication_plans")
        .log()
        .count()
        == 1
    )
    assert JOBS["country_purge"](spark, source_dir, output).isEmpty()
    assert JOBS[job](spark, source_dir, output).isEmpty()


def test_calendar_with_only_requests_is_seeded_and_serves_lookups(spark, make_source):
    request = {
        "request_kind": "holidays",
        "calendar_id": 14,
        "country": "AU",
        "year_text": "2025",
    }
    source_dir = make_source(
        api_requests=[
            {**request, "request_id": 1},
            {**request, "request_id": 2, "month_text": "12"},
        ]
    )
    seeded_df = JOBS["starter_calendar_seed"](
        spark, source_dir, output=source_dir, years=(2025, 2025)
    )
    expected_counts = [
        ("COUNTRY#AU#2025", 19),
        ("COUNTRY#DE#2025", 9),
        ("COUNTRY#UK#2025", 8),
    ]
    assert collect_tuples(seeded_df.groupBy("pk").count()) == expected_counts
    assert collect_tuples(
        JOBS["holiday_lookup"](spark, source_dir).groupBy("request_id").count()
    ) == [(1, 19), (2, 2)]


def test_monitored_load_appears_in_run_history_and_alerts_once_per_alarm(
    run, table, awkward
):
    report_df = run("monitored_load_workflow")
    new_runs_df = report_df.filter("quality_score is not null")
    assert (
        _sum_column(run("etl_run_history"), "runs")
        == len(read_input_rows(awkward, "etl_runs")) + new_runs_df.count()
    )
    issues_df = run("metric_rollup").filter(
        "metric_name = 'DataQualityIssues' and period_seconds = 3600"
    )
    assert (
        _sum_column(issues_df, "sum_value")
        == _sum_column(new_runs_df, "issues_found")
        > 0
    )
    assert (
        table("alerts").log().count()
        == sum(report_df.filter(alarm).count() for alarm in ALARMS)
        > 0
    )
    run("monitored_load_workflow", run_time=NEXT_DAY)
    alerts = collect_tuples(
        table("alerts").log(), "calendar_id", "run_type", "hour_start", "alarm"
    )
    assert len(alerts) == len(set(alerts))


def test_export_round_trips_losslessly_and_filters_by_country_and_year(
    spark, make_source, output
):
    names = [
        None,
        "",
        " ",
        '"',
        '""',
        " a,b ",
        "a\rb",
        "a\r\nb\n",
        "\r",
        "\\",
        '\\"',
        "#",
        "null",
        "\ufeffÉ\u00a0🙂",
    ]
    items = [
        {"calendar_id": 1, "pk": "COUNTRY#AU#0025", "sk": str(i), "holiday_name": name}
        for i, name in enumerate(names)
    ]
    items = [
        {
            **item,
            "regions": None if item["holiday_name"] is None else [item["holiday_name"]],
        }
        for item in items
    ]
    other_items = [
        {"calendar_id": 1, "pk": pk, "sk": "s"}
        for pk in ("COUNTRY#DE#2025", "COUNTRY#AU", "COUNTRY#au#2025")
    ]
    exported_df = JOBS["holiday_bulk_export"](
        spark, make_source(holiday_store=items + other_items), output
    )
    assert exported_df.count() == len(items) + 1
    year_df = read_export(spark, output).filter(
        "key_country = 'AU' and key_year = '0025'"
    )
    assert collect_tuples(year_df, "sk", "holiday_name", "regions") == sorted(
        (str(i), name, name) for i, name in enumerate(names)
    )
