"""Boundary-case tests with hand-calculated expected results. API keys and IP addresses are synthetic."""

import json
from datetime import date
from functools import partial
from itertools import count

import pytest

from daymark.catalog import discover_jobs
from daymark.operators.joins import SkewedKeys
from daymark.plans.statements import load_statement
from tests.support import assert_rows, assert_table, at, run_sql

JOBS = discover_jobs()
SYDNEY = {
    "box_id": 1,
    "min_lat": -40.0,
    "max_lat": -30.0,
    "min_lng": 140.0,
    "max_lng": 155.0,
}


@pytest.fixture
def result(spark, make_source):
    """Return a function that runs a job on input tables built from the given rows."""
    return lambda job, **tables: JOBS[job](spark, make_source(**tables))


def _may_first_at(time):
    return at(f"2025-05-01 {time}")


def _make_holiday(day, name, regions=None, holiday_type="public"):
    keys = {
        "calendar_id": 1,
        "pk": f"COUNTRY#AU#{day[:4]}",
        "sk": f"HOLIDAY#{day}#{name}",
        "country": "AU",
    }
    attributes = {
        "holiday_name": name,
        "holiday_type": holiday_type,
        "regions": regions,
    }
    return {**keys, **attributes, "holiday_date": date.fromisoformat(day)}


def _requests(kind, *request_params):
    return [
        {"request_id": n, "request_kind": kind, "calendar_id": 1, **params}
        for n, params in enumerate(request_params, 1)
    ]


def _make_source_files(kind, label, *bodies):
    metadata = {
        "calendar_id": 1,
        "file_kind": kind,
        "source_label": label,
        "http_status": 200,
    }
    return [
        {**metadata, "file_id": n, "body": body} for n, body in enumerate(bodies, 1)
    ]


def _calls(*groups):
    """Build `size` calls for each (size, ts, overrides) group. Every call appears twice in the result."""
    ids = count()
    calls = [
        {"event_id": next(ids), "user_id": 1, "ts": ts, **overrides}
        for size, ts, overrides in groups
        for _ in range(size)
    ]
    return calls * 2


def _points(name, samples):
    return [
        {
            "resource_id": 1,
            "metric_name": name,
            "ts": _may_first_at(time),
            "metric_value": value,
        }
        for time, value in samples
    ]


def _make_log_rows(service, *messages):
    return [
        {"log_id": n, "ts": _may_first_at("10:00"), "service": service, "message": text}
        for n, text in enumerate(messages)
    ]


def _make_run_rows(run_type, *runs):
    return [
        {"run_id": str(n), "calendar_id": 1, "run_type": run_type, **run}
        for n, run in enumerate(runs)
    ]


def test_holiday_lookup_is_unchanged_by_salting_join_keys(spark, awkward, monkeypatch):
    monkeypatch.setattr(SkewedKeys, "of", partial(SkewedKeys.of, per_salt=2))
    assert_table(
        JOBS["holiday_lookup"](spark, awkward),
        run_sql(awkward, load_statement("holiday_lookup")),
    )


def test_holiday_lookup_handles_data_skewed_to_one_year(spark, make_source):
    n_regions, partition_key = 16_000, {"calendar_id": 1, "pk": "COUNTRY#DE#2025"}
    store = [
        {
            **partition_key,
            "sk": f"HOLIDAY#2025-01-01#{i:05}",
            "holiday_name": str(i),
            "regions": [f"R{i}"],
        }
        for i in range(n_regions)
    ]
    request = {
        "calendar_id": 1,
        "request_kind": "holidays",
        "country": "DE",
        "year_text": "2025",
    }
    requests = [
        {**request, "request_id": i, "region_code": f"R{i}"}
        for i in range(n_regions + 1)
    ]
    source = make_source(
        holiday_store=store, api_requests=[*requests, {**request, "request_id": -1}]
    )
    single_region_rows = [(i, 1, 1, str(i)) for i in range(n_regions)]
    all_region_rows = [(-1, i + 1, n_regions, str(i)) for i in range(n_regions)]
    result_df = JOBS["holiday_lookup"](spark, source).select(
        "request_id", "seq_no", "match_count", "holiday_name"
    )
    assert_rows(
        result_df, [*single_region_rows, *all_region_rows, (n_regions, 0, 0, None)]
    )


def test_holiday_lookup(spark, make_source):
    store = [
        _make_holiday("2025-01-01", "Everywhere"),
        _make_holiday("2025-01-02", "Nowhere", []),
        _make_holiday("2025-11-04", "Cup", ["VIC", "VIC", None]),
        _make_holiday("2025-11-05", "Both", ["ALL", "VIC"], "bank"),
    ]
    filters = [
        {"region_code": "vic"},
        {"month_text": "1"},
        {"holiday_type": "bank"},
        {"month_text": "2"},
    ]
    requests = _requests(
        "holidays",
        *({"country": "au", "year_text": "2025", **params} for params in filters),
    )
    result_df = JOBS["holiday_lookup"](
        spark, make_source(holiday_store=store, api_requests=requests), full_record=True
    )
    victoria_rows = [(1, 1, 3, "Everywhere"), (1, 2, 3, "Cup"), (1, 3, 3, "Both")]
    other_rows = [
        (2, 1, 2, "Everywhere"),
        (2, 2, 2, "Nowhere"),
        (3, 1, 1, "Both"),
        (4, 0, 0, None),
    ]
    assert_rows(
        result_df.select("request_id", "seq_no", "match_count", "holiday_name"),
        victoria_rows + other_rows,
    )
    record_df = result_df.filter("request_id = 3").select(
        "day_of_week", "country_name", "regions"
    )
    assert_rows(record_df, [("Wednesday", "Australia", ["ALL", "VIC"])])


def test_holiday_history_check(result):
    previous = [
        _make_holiday("2024-03-29", "Moves"),
        _make_holiday("2024-05-01", "Goes", []),
        _make_holiday("2022-01-01", "Lone"),
    ]
    current = [
        _make_holiday("2025-04-18", "Moves", ["ALL"]),
        _make_holiday("2025-06-01", "Comes", ["WA", "NT", "WA"]),
    ]
    expected = [
        (
            2025,
            "Moves",
            "kept",
            date(2025, 4, 18),
            date(2024, 3, 29),
            "ALL",
            "ALL",
            True,
            False,
        ),
        (2025, "Goes", "dropped", None, date(2024, 5, 1), None, "", None, None),
        (2025, "Comes", "added", date(2025, 6, 1), None, "NT,WA", None, None, None),
    ]
    assert_rows(
        result("holiday_history_check", holiday_store=previous + current).drop(
            "calendar_id", "country"
        ),
        expected,
    )


def test_timezone_search(result):
    zone_names = ["Europe/London", "Europe/London", "europe/london"]
    zones = [
        {"record_id": n, "calendar_id": 1, "timezone": zone, "country": "UK"}
        for n, zone in enumerate(zone_names)
    ]
    requests = _requests(
        "zone_search",
        {"country": "gb", "city": "", "ts": at("2025-03-30 01:00")},
        {"city": "Leeds"},
    )
    matches_df = result("timezone_search", zone_feed=zones, api_requests=requests)
    expected = [(1, 0, 2, 3_600), (1, 1, 2, 3_600), (2, None, 0, None)]
    assert_rows(
        matches_df.select("request_id", "record_id", "match_count", "utc_offset"),
        expected,
    )


def _make_sydney_inputs(*timestamps):
    point = {"lat": "-30", "lng": "155", "country": "au", "region_code": "nsw"}
    requests = _requests("zone_point", *({**point, "ts": at(ts)} for ts in timestamps))
    return {
        "api_requests": requests,
        "zone_boxes": [{**SYDNEY, "timezone": "Australia/Sydney"}],
    }


def test_local_time_at_point(result):
    times_df = result(
        "local_time_at_point",
        **_make_sydney_inputs("2025-04-05 15:59:59.9", "2025-04-05 16:00"),
    )
    expected = [
        (1, 39_600, 3_600, True, "2025-04-06 02:59:59"),
        (2, 36_000, 0, False, "2025-04-06 02:00:00"),
    ]
    assert_rows(times_df.drop("timezone"), expected)


def test_local_next_business_day(result):
    easter = [
        _make_holiday("2025-04-18", "Fri"),
        _make_holiday("2025-04-21", "Mon"),
        _make_holiday("2025-04-22", "Tue", ["TAS"]),
    ]
    days_df = result(
        "local_next_business_day",
        holiday_store=easter,
        **_make_sydney_inputs("2025-04-17 13:59", "2025-04-17 14:00"),
    )
    thursday, friday, tuesday = (date(2025, 4, day) for day in (17, 18, 22))
    assert_rows(days_df, [(1, thursday, True, tuesday), (2, friday, False, tuesday)])


def test_monthly_working_days(result):
    store = [
        _make_holiday("2025-03-01", "Saturday"),
        *(_make_holiday("2025-03-10", name, ["VIC"]) for name in ("One", "Same")),
    ]
    march_df = result("monthly_working_days", holiday_store=store).filter(
        "month(month_start) = 3"
    )
    scopes_df = march_df.filter("region_scope in ('*', 'VIC', 'WA')").drop(
        "calendar_id", "country", "month_start"
    )
    assert_rows(scopes_df, [("*", 10, 1, 20), ("VIC", 10, 1, 20), ("WA", 10, 0, 21)])


def test_national_csv_parse(result):
    header = "\ufeffJurisdiction,Date,Holiday Name\r\n\r\n"
    body = header + ' nat ,20260101," A, ""B"" "\r\nwa,20250229,No\r\nwa,20250303,\r\n'
    parsed_df = result(
        "national_csv_parse",
        source_files=_make_source_files("national_csv", "2025", body),
    )
    expected = [
        (1, date(2026, 1, 1), 'A, "B"', "ALL", 2025),
        (3, date(2025, 3, 3), "", "WA", 2025),
    ]
    assert_rows(parsed_df.drop("file_id", "calendar_id", "data_source"), expected)


def test_state_csv_parse(result):
    body = "HOLIDAY,Day,Date\nA,1/2/2024,x\nOld,31-12-2023\nB, 2025-3-4 \n ,20250101\nC,20251231\n"
    parsed_df = result(
        "state_csv_parse", source_files=_make_source_files("state_csv", "Vic", body)
    )
    expected = [
        (1, date(2024, 2, 1), "A"),
        (3, date(2025, 3, 4), "B"),
        (5, date(2025, 12, 31), "C"),
    ]
    lineage = ("VIC", "vic_government")
    assert_rows(
        parsed_df.drop("file_id", "calendar_id", "holiday_year"),
        [(*row, *lineage) for row in expected],
    )


def test_holiday_file_validation(result):
    valid = {"date": "2024-02-29", "name": "A", "country": "UK", "type": "bank"}
    invalid = {**valid, "date": "2025-02-29", "name": 5}
    files = _make_source_files(
        "holiday_json", None, json.dumps([valid, invalid, valid]), "[]", "[{"
    )
    expected = [
        (1, 3, 2, 2, 66.67, False, "1:date,1:name"),
        (2, 0, 0, 0, 0.0, True, ""),
    ]
    unreadable = (3, 0, 0, 0, 0.0, False, "unreadable")
    assert_rows(
        result("holiday_file_validation", source_files=files), [*expected, unreadable]
    )


def test_zone_file_validation(result):
    valid = {"timezone": " ", "country": "x", "utcOffset": 0}
    files = _make_source_files(
        "zone_json", None, json.dumps([valid, {**valid, "utcOffset": "0"}, None])
    )
    errors = "1:utcOffset,2:timezone,2:country,2:utcOffset"
    assert_rows(
        result("zone_file_validation", source_files=files),
        [(1, 3, 1, 4, 33.33, False, errors)],
    )


def test_daily_quota_status(result):
    calls = _calls(
        (999, at("2025-04-29"), {"tier": "gold"}),
        (1_000, at("2025-04-30"), {}),
        (1, _may_first_at("00:00"), {}),
    )
    status_df = result("daily_quota_status", usage_events=calls).select(
        "tier", "daily_used", "monthly_used", "allowed"
    )
    assert_rows(
        status_df,
        [("free", 999, 999, True), ("free", 1_000, 1_999, False), ("free", 1, 1, True)],
    )


def test_key_quota_audit(result):
    calls = _calls(
        (10_001, _may_first_at("23:59:59"), {"api_key": "made-up"}),
        (1, _may_first_at("10:00"), {}),
    )
    assert_rows(
        result("key_quota_audit", usage_events=calls),
        [("made-up", date(2025, 5, 1), 10_001, 100.01, 1)],
    )


def test_tier_rate_audit(result):
    calls = _calls(
        (10, _may_first_at("10:00:00"), {}),
        (1, _may_first_at("10:00:00.999"), {"tier": "odd"}),
        (10, _may_first_at("10:00:01"), {}),
    )
    assert_rows(
        result("tier_rate_audit", usage_events=calls),
        [(1, "free", _may_first_at("10:00"), 11, 10, 1)],
    )


def test_source_rate_audit(result):
    call_counts = {"10:00:00": 2_000, "10:04:59": 1, "10:05:00": 1}
    calls = _calls(
        *(
            (size, _may_first_at(time), {"source_ip": "192.0.2.1"})
            for time, size in call_counts.items()
        )
    )
    expected = (
        "192.0.2.1",
        2_002,
        2_001,
        _may_first_at("10:04:59"),
        1,
        _may_first_at("10:04:59"),
    )
    assert_rows(result("source_rate_audit", usage_events=calls), [expected])


def test_concurrency_audit(result):
    adjacent_groups = (5, _may_first_at("10:00:01"), {"response_ms": 1_000}), (
        1,
        _may_first_at("10:00:02"),
        {"response_ms": 1_000},
    )
    calls = _calls(
        *adjacent_groups,
        (6, _may_first_at("00:00"), {"response_ms": 1}),
        (9, _may_first_at("10:00"), {"response_ms": 0}),
    )
    expected = [
        (1, "free", date(2025, 4, 30), 6, 5, True),
        (1, "free", date(2025, 5, 1), 5, 5, False),
    ]
    assert_rows(result("concurrency_audit", usage_events=calls), expected)


def test_latency_p99_alarm(result):
    slow_groups = [
        (1, _may_first_at(time), {"response_ms": 1_000})
        for time in ("10:00", "10:09:59", "10:10", "10:20", "10:25")
    ]
    calls = _calls(
        *slow_groups,
        (99, _may_first_at("10:00"), {"response_ms": 1}),
        (100, _may_first_at("10:25"), {"response_ms": 999}),
    )
    expected = {
        "10:00": (100, 1_000, True, False),
        "10:05": (1, 1_000, True, False),
        "10:10": (1, 1_000, True, True),
        "10:20": (1, 1_000, True, False),
        "10:25": (101, 999, False, False),
    }
    assert_rows(
        result("latency_p99_alarm", usage_events=calls),
        [(_may_first_at(time), *row) for time, row in expected.items()],
    )


def test_cache_hit_rate(result):
    misses = _points(
        "ItemCacheMisses",
        [(time, 1.0) for time in ("10:00", "10:05", "10:10", "10:15")],
    )
    rates_df = result(
        "cache_hit_rate",
        metric_points=misses
        + _points("ItemCacheHits", [("10:15", 4.0), ("10:20", 0.0)]),
    )
    expected = [
        (0.0, True, False),
        (0.0, True, False),
        (0.0, True, True),
        (80.0, False, False),
        (None, False, False),
    ]
    assert_rows(rates_df.select("hit_rate", "breaching", "in_alarm"), expected)


def test_metric_alarm_episodes(result):
    errors = _points(
        "Errors", [("10:00", 5.0), ("10:05", 2.5), ("10:05", 2.5), ("10:15", 9.0)]
    )
    success = _points("SuccessPercent", [("10:00", 89.0), ("10:15", 90.0)])
    expected = [
        (
            1,
            "Errors",
            _may_first_at("10:00"),
            _may_first_at("10:10"),
            _may_first_at("10:10"),
            2,
            0,
        ),
        (
            1,
            "SuccessPercent",
            _may_first_at("10:00"),
            _may_first_at("10:10"),
            _may_first_at("10:15"),
            3,
            2,
        ),
    ]
    assert_rows(
        result("metric_alarm_episodes", metric_points=errors + success), expected
    )


def test_etl_run_alarms(result):
    slow = {
        "start_time": _may_first_at("10:01"),
        "end_time": _may_first_at("10:15"),
        "run_status": "completed",
    }
    failed = {
        "start_time": _may_first_at("11:00"),
        "end_time": _may_first_at("11:13:59"),
        "run_status": "failed",
    }
    alarms_df = result(
        "etl_run_alarms",
        etl_runs=_make_run_rows("government_fetch", slow, failed)
        + _make_run_rows("holiday_etl", slow),
    )
    expected = [
        ("FetchSeconds", _may_first_at("10:05")),
        ("FetchFailures", _may_first_at("11:05")),
    ]
    assert_rows(alarms_df.select("metric_name", "alarm_at"), expected)


def test_monitored_load_workflow(result):
    counters = {"errors": 3, "duplicates_prevented": 50}
    runs = [
        {"start_time": _may_first_at(time), "counters": counters}
        for time in ("10:05", "10:55", "11:04:59")
    ]
    run_rows = _make_run_rows("government_fetch", *runs) + _make_run_rows(
        "timezone_etl", *runs[1:]
    )
    report_df = result(
        "monitored_load_workflow",
        etl_runs=run_rows,
        holiday_store=[_make_holiday("2025-05-01", "A", ["wa"])],
    )
    expected = [
        ("government_fetch", _may_first_at("10:00"), 2, True, False, None, None),
        ("government_fetch", _may_first_at("11:00"), 1, False, True, None, None),
        ("timezone_etl", _may_first_at("10:00"), 1, False, False, None, None),
        ("timezone_etl", _may_first_at("11:00"), 1, False, False, None, None),
        ("holiday_etl", at("2025-07-01"), 1, False, False, 2, True),
    ]
    columns = [
        "run_type",
        "hour_start",
        "runs",
        "surge_alarm",
        "error_alarm",
        "issues_found",
        "issue_alarm",
    ]
    assert_rows(report_df.select(columns), expected)


def test_missed_runs(result):
    statuses = {
        "2025-04-01": "failed",
        "2025-05-01": "completed",
        "2025-05-02": None,
        "2025-07-02": "completed",
    }
    runs = _make_run_rows(
        "holiday_etl",
        *(
            {"start_time": at(day), "run_status": status}
            for day, status in statuses.items()
        ),
    )
    expected = (
        1,
        "holiday_etl",
        at("2025-05-01"),
        at("2025-07-01"),
        at("2025-05-31"),
        1,
        True,
    )
    assert_rows(result("missed_runs", etl_runs=runs), [expected])


def test_errors_by_type(result):
    valid_json = '{"level":"ERROR","error":{"name":"Timeout"}}'
    lines = _make_log_rows(
        "timezone", valid_json, valid_json, valid_json[:-1], "ERROR", "error"
    ) + _make_log_rows("fetcher", valid_json)
    assert_rows(
        result("errors_by_type", log_lines=lines), [("Timeout", 2, 1), (None, 2, 2)]
    )


def test_requests_by_country(result):
    lines = _make_log_rows(
        "holidays",
        '"country":"","country":"de"',
        '"country":"UK" "country":"AU"',
        '"country": "AU"',
        None,
    )
    assert_rows(
        result("requests_by_country", log_lines=lines),
        [(None, 2, 1), ("UK", 1, 2), ("de", 1, 3)],
    )


def test_slow_requests(result):
    durations = [1_000.0, 1_000.5, float("inf"), 2_000.0, 1_000.5, None]
    lines = [
        {**line, "duration_ms": ms}
        for line, ms in zip(_make_log_rows("holidays", *"abcdef"), durations)
    ]
    assert_rows(
        result("slow_requests", log_lines=lines).select("slow_rank", "message"),
        [(1, "d"), (2, "b"), (3, "e")],
    )


def test_top_api_keys(result):
    lines = _make_log_rows(
        "authorizer",
        *(f'"x-api-key":"{key}"' for key in "kjihgfedcbak"),
        '"X-API-KEY":"k"',
    )
    expected = [
        (1, "k", 2),
        *((rank, key, 1) for rank, key in enumerate("abcdefghi", 2)),
    ]
    assert_rows(result("top_api_keys", log_lines=lines), expected)


def test_latest_fetch_errors(result):
    latest_df = result(
        "latest_fetch_errors",
        log_lines=_make_log_rows("fetcher", *["an ERROR"] * 21, "an error"),
    )
    assert_rows(
        latest_df.select("recent_rank", "log_id"),
        [(rank, 21 - rank) for rank in range(1, 21)],
    )
