"""Check that physical plans read only the required data and avoid unnecessary shuffles."""

import re
from datetime import date

import pytest

from daymark.catalog import discover_jobs
from daymark.operators.holidays.items import with_outcome
from daymark.operators.holidays.unified import plan_versioned_merge
from daymark.plans.feeds.weekly import filter_by_country
from daymark.plans.usage.items import get_usage_table
from daymark.sources.outputs import OutputTable
from daymark.sources.tables import read_table

JOBS = discover_jobs()


def _get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan_of(spark, awkward, settings):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return lambda job: _get_physical_plan(JOBS[job](spark, awkward))


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        ("business_days_add", "EqualTo(request_kind,add_days)", "holiday_name"),
        ("holiday_file_validation", "EqualTo(file_kind,holiday_json)", "source_label"),
        ("cleanup_dry_run", "EqualNullSafe(country,AU)", "holiday_date"),
        ("latest_fetch_errors", "StringContains(message,ERROR)", "duration_ms"),
        ("cache_hit_rate", "In(metric_name", "unit"),
        ("latency_stats", "IsNotNull(response_ms)", "api_key"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(plan_of, job, pushed, unread):
    plan = plan_of(job)
    assert pushed in plan
    assert unread not in "".join(re.findall(r"ReadSchema: .*", plan))


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("store_spot_sample"))


@pytest.mark.parametrize(
    "job",
    ["timezone_lookup", "local_time_at_point", "order_due_dates", "zone_offset_audit"],
)
def test_lookup_tables_are_broadcast_without_shuffling_input(plan_of, job):
    plan_above_scan = plan_of(job).split("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan
    assert "Exchange" not in plan_above_scan


@pytest.mark.parametrize(
    "job",
    [
        "latency_p99_alarm",
        "holidays_by_year",
        "token_bucket_throttle",
        "observed_holidays",
        "timezone_search",
    ],
)
def test_plan_avoids_single_partitions_cross_joins_and_row_wise_udfs(plan_of, job):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|BatchEvalPython", plan_of(job)
    )


def test_throttling_scans_calls_once_and_reuses_exchange(spark, awkward):
    decisions_df = JOBS["token_bucket_throttle"](spark, awkward)
    decisions_df.collect()
    final_plan = _get_physical_plan(decisions_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == final_plan.count("ReusedExchange") == 1


def test_holiday_lookup_reads_no_scratch_tables(spark, awkward, output):
    paths = {
        path.removeprefix("file://")
        for path in JOBS["holiday_lookup"](spark, awkward, output).inputFiles()
    }
    assert all(
        path.startswith((f"{awkward}/holiday_store", f"{output}/holiday_requests"))
        for path in paths
    )


@pytest.mark.parametrize(
    ("job", "kind"),
    [("business_days_add", "add_days"), ("business_days_between", "days_between")],
)
def test_business_day_jobs_read_only_requested_calendars(
    spark, make_source, settings, job, kind
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    requests = [
        {"request_id": 1, "request_kind": kind, "calendar_id": 7},
        {"request_id": 2, "calendar_id": 8},
    ]
    scans = re.findall(
        r".*holiday_store.parquet.*",
        _get_physical_plan(JOBS[job](spark, make_source(api_requests=requests))),
    )
    assert scans and all("EqualTo(calendar_id,7)" in scan for scan in scans)


def test_usage_read_prunes_partitions_by_day(spark, awkward, output):
    JOBS["usage_metering_load"](spark, awkward, output)
    day_df = (
        get_usage_table(spark, output).read([date(2025, 5, 1)]).filter("user_id = 2")
    )
    assert all("/part=2025-05-01/" in path for path in day_df.inputFiles())
    assert day_df.select("pk", "date_pk").distinct().collect() == [
        ("USER#2", "DATE#2025-05-01")
    ]


def test_staged_table_read_prunes_partitions_by_country(spark, awkward, output):
    staged_df = JOBS["holiday_etl"](spark, awkward, output)
    for country, partition in (("AU", "AU"), ("au", "other")):
        country_df = filter_by_country(
            OutputTable(spark, f"{output}/staged_holidays").latest(), country
        )
        assert re.search(
            rf"PartitionFilters: \[[^]]*= {partition}\)", _get_physical_plan(country_df)
        )
        assert (
            country_df.count() == staged_df.filter(staged_df.country == country).count()
        )


def test_store_is_filtered_to_affected_years_before_shuffle(spark, awkward, plan_of):
    store_df = read_table(spark, awkward, "holiday_store")
    items_df = store_df.filter("calendar_id = 1 and pk = 'COUNTRY#AU#2025'")
    for merge in (plan_versioned_merge, with_outcome):
        plan = _get_physical_plan(merge(items_df, store_df))
        scans = re.findall(
            r"BroadcastHashJoin.*LeftSemi.*\n(?:(?!.*Exchange).*\n)*?(.*holiday_store.parquet.*)",
            plan,
        )
        assert len(scans) == plan.count("holiday_store.parquet") > 0
        assert all(
            "EqualTo(calendar_id,1)" in scan and "EqualTo(pk,COUNTRY#AU#2025)" in scan
            for scan in scans
        )
