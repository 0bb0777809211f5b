"""Scalability tests: data that grows with table size is not broadcast, held by a single task or repeatedly shuffled."""

import re
from datetime import date

import pytest

from daymark.operators import keyed
from daymark.operators.usage import history, metering
from daymark.plans.store.cleanup import quick_store_repair
from daymark.plans.usage import accounts, items
from daymark.sources import periods
from daymark.streaming import summary
from daymark.vocabulary import STATES
from tests.support import assert_rows, at, plans_written, collect_tuples

ANZAC_DAY = {
    "pk": "COUNTRY#AU#2025",
    "country": "AU",
    "holiday_date": date(2025, 4, 25),
    "holiday_name": "Anzac Day",
}
ITEMS = [
    {**ANZAC_DAY, "calendar_id": calendar_id, "sk": state, "regions": [state]}
    for calendar_id in (1, 2)
    for state in STATES
]


def _make_call(event_id, ts, received=None):
    return {
        "event_id": event_id,
        "user_id": 1,
        "ts": at(f"2025-{ts}"),
        "received_at": at(f"2025-{received or ts}"),
    }


def _get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_over_limit_are_not_broadcast_regardless_of_file_size(
    spark, make_source, monkeypatch
):
    for module in (keyed, summary):
        monkeypatch.setattr(module, "BROADCAST_KEYS", 1, raising=False)
    with plans_written() as plans:
        summary_df = summary.stream_store_summary(
            spark, make_source(holiday_store=ITEMS), batches=2
        )
    assert plans and [path for path, plan in plans if "BroadcastExchange" in plan] == []
    expected = [
        (stage, calendar_id, count)
        for stage, count in (("cleaned", 1), ("loaded", 8))
        for calendar_id in (1, 2)
    ]
    assert collect_tuples(summary_df, "stage", "calendar_id", "items") == expected


def test_usage_history_shuffles_once_on_load_and_scans_full_rows_once_on_lookup(
    spark, make_source, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    requests = [{"request_id": 1, "user_id": 1, "ts": at("2025-05-01")}]
    source = make_source(usage_events=[_make_call(1, "05-01")], api_requests=requests)
    with plans_written() as plans:
        result_df = items.usage_history_lookup(spark, source)
    assert sum(plan.count("Exchange") for _path, plan in plans) == 1
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*api_key", _get_physical_plan(result_df)
            )
        )
        == 1
    )
    assert collect_tuples(result_df, "period_kind", "seq_no", "event_id") == [
        ("day", 1, 1),
        ("month", 1, 1),
    ]


def test_find_usage_numbers_items_across_hours_and_days_and_invalid_queries_match_nothing(
    spark, make_table
):
    calls = [
        _make_call(1, "05-01 23:00"),
        _make_call(2, "05-31 01:10"),
        _make_call(3, "05-31 01:20"),
        _make_call(4, "05-31 02:00"),
    ]
    first_day = date(2025, 5, 1)
    last_day = date(2025, 5, 31)
    invalid_queries = [
        (1, "month", last_day),
        (1, "week", first_day),
        (None, "day", first_day),
        (1, "day", None),
    ]
    queries_df = spark.createDataFrame(
        [(1, "day", last_day), (1, "month", first_day), *invalid_queries] * 2,
        history.QUERY_KEY,
    )
    result_df = history.find_usage(
        queries_df, metering.usage_items(make_table("usage_events", calls * 2))
    )
    day_rows = [(1, "day", last_day, seq_no, 3, seq_no + 1) for seq_no in (1, 2, 3)]
    month_rows = [(1, "month", first_day, seq_no, 4, seq_no) for seq_no in (1, 2, 3, 4)]
    unmatched_rows = [(*query, 0, 0, None) for query in invalid_queries]
    assert_rows(
        result_df.select(*history.QUERY_KEY, "seq_no", "match_count", "event_id"),
        day_rows + month_rows + unmatched_rows,
    )


@pytest.fixture
def late_call(spark, make_source, output):
    """Return a source with two calls already loaded and a late-arriving third that will replace the second."""
    calls = [
        _make_call(1, "05-01 01:00"),
        _make_call(2, "05-01 02:00"),
        _make_call(3, "05-01 02:00", received="06-10"),
    ]
    source = make_source(usage_events=calls)
    items.usage_table_run(spark, source, output, at("2025-06-01"))
    return source


def test_late_call_rewrites_daily_partition_without_shuffle(
    spark, late_call, output, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with plans_written() as plans:
        items.usage_table_run(spark, late_call, output)
    (rewrite_plan,) = (plan for path, plan in plans if "/usage_items/data/" in path)
    assert not re.search(r"\bExchange", rewrite_plan)
    assert collect_tuples(items.get_usage_table(spark, output).read(), "event_id") == [
        (1,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("module", "limit"), [(keyed, "BROADCAST_KEYS"), (periods, "_FILES_PER_PERIOD")]
)
def test_many_replacements_or_small_files_trigger_partition_rebalance(
    spark, late_call, output, monkeypatch, module, limit
):
    monkeypatch.setattr(module, limit, 0)
    with plans_written() as plans:
        report_df = items.usage_table_run(spark, late_call, output)
    assert any(
        "REBALANCE" in plan for path, plan in plans if "/usage_items/data/" in path
    )
    assert collect_tuples(report_df, "inserted", "replaced", "items_after") == [
        (0, 1, 2)
    ]
    assert collect_tuples(items.get_usage_table(spark, output).read(), "event_id") == [
        (1,),
        (3,),
    ]


def test_incremental_load_filters_scan_to_arrival_range_of_new_calls(
    spark, late_call, output
):
    with plans_written() as plans:
        report_df = items.usage_table_run(spark, late_call, output)
    (load_plan,) = (plan for path, plan in plans if "/usage-items-" in path)
    arrival_minute = int(at("2025-06-10").timestamp()) // 60
    assert re.search(
        rf"Filter .*>= {arrival_minute}\).*<= {arrival_minute}\).*\n.*FileScan",
        load_plan,
    )
    assert collect_tuples(report_df, "calls_loaded", "replaced") == [(1, 1)]


def test_quick_repair_does_not_broadcast_repaired_keys(spark, make_source):
    with plans_written() as plans:
        repaired_df = quick_store_repair(spark, make_source(holiday_store=ITEMS))
    assert "BroadcastExchange" not in "".join(
        [_get_physical_plan(repaired_df), *(plan for _path, plan in plans)]
    )
    assert collect_tuples(repaired_df, "data_source", "source_added") == [
        ("legacy_import", True)
    ] * len(ITEMS)


def test_retention_repartitions_calls_before_aggregating_or_sorting(spark, make_source):
    with plans_written() as plans:
        report_df = accounts.usage_retention(
            spark,
            make_source(
                usage_events=[_make_call(1, "03-01"), _make_call(2, "06-01")] * 2
            ),
        )
    for plan in (plans[0][1], _get_physical_plan(report_df)):
        assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])
    assert collect_tuples(report_df, "kept_calls", "expired_calls") == [(0, 1), (1, 0)]
