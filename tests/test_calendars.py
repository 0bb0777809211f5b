"""Tests for business day calculations, observed holidays and holiday date prediction."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from daymark.operators.calendars import business_days, fact_dates, prediction, rules
from daymark.operators.requests import validate_add_requests, validate_span_requests
from daymark.plans.calendars.derived import holiday_date_prediction, observed_holidays
from daymark.plans.runs import REPORTING_TIME
from daymark.sources.tables import read_table
from tests.support import assert_rows, collect_dicts, read_input_rows, collect_tuples

# (start date, days, region, include weekends) -> (end date, total days, weekend days, holidays skipped)
ADD_DAYS_CASES = [
    (("2024-01-15", "10", None, False), ("2024-01-30", 15, 4, "2024-01-26")),
    (("2024-03-01", "5", "NSW", False), ("2024-03-08", 7, 2, "")),
    (("2024-01-15", "-5", None, False), ("2024-01-08", 7, 2, "")),
    (("2024-12-20", "5", "VIC", False), ("2024-12-31", 11, 4, "2024-12-25,2024-12-26")),
    (("2024-12-28", "-3", "NSW", False), ("2024-12-23", 5, 0, "2024-12-26,2024-12-25")),
    (("2024-03-28", "1", "VIC", False), ("2024-04-02", 5, 2, "2024-03-29,2024-04-01")),
    (("2024-03-28", "1", "VIC", True), ("2024-03-31", 3, 0, "2024-03-29,2024-03-30")),
    (("2024-02-28", "2", "NSW", False), ("2024-03-01", 2, 0, "")),
    (("2023-12-29", "1", "NSW", False), ("2024-01-02", 4, 2, "2024-01-01")),
    (("2024-01-27", "1", "NSW", False), ("2024-01-29", 2, 1, "")),
    (("2024-01-27", "-1", "NSW", False), ("2024-01-25", 2, 0, "2024-01-26")),
    (("2024-11-04", "1", "VIC", False), ("2024-11-06", 2, 0, "2024-11-05")),
    (("2024-11-04", "1", "nsw", False), ("2024-11-05", 1, 0, "")),
    (("2024-11-04", "1", None, False), ("2024-11-06", 2, 0, "2024-11-05")),
]

DAYS_BETWEEN_CASES = [
    ("2025-12-20", "2025-12-31", 6),
    ("2024-01-01", "2024-01-31", 21),
    ("2024-01-01", "2024-01-01", 0),
    ("2024-02-28", "2024-03-01", 3),
    ("2023-12-30", "2024-01-02", 1),
    ("2024-01-02", "2024-01-01", None),
]


@pytest.fixture
def statutory(spark):
    calendar_df = spark.range(1).toDF("calendar_id")
    return rules.statutory_items(calendar_df, ["AU"], 2023, 2025, REPORTING_TIME)


def _requests(make_table, kind, columns, cases):
    defaults = {
        "request_kind": kind,
        "calendar_id": 0,
        "country": "AU",
        "region_code": "NSW",
    }
    rows = [
        {**defaults, "request_id": request_id, **dict(zip(columns, case))}
        for request_id, case in enumerate(cases)
    ]
    return make_table("api_requests", rows)


def test_add_business_days_with_statutory_calendar(make_table, statutory):
    columns = ("start_text", "days_text", "region_code", "include_weekends")
    requests_df = validate_add_requests(
        _requests(
            make_table, "add_days", columns, [inputs for inputs, _ in ADD_DAYS_CASES]
        )
    )
    expected = [
        (n, None, date.fromisoformat(end), *rest)
        for n, (_, (end, *rest)) in enumerate(ADD_DAYS_CASES)
    ]
    assert_rows(business_days.add_business_days(requests_df, statutory), expected)


def test_count_business_days_with_statutory_calendar(make_table, statutory):
    requests_df = validate_span_requests(
        _requests(
            make_table, "days_between", ("start_text", "end_text"), DAYS_BETWEEN_CASES
        )
    )
    result_df = business_days.count_business_days(requests_df, statutory)
    assert collect_tuples(result_df, "request_id", "business_days") == [
        (n, days) for n, (_, _, days) in enumerate(DAYS_BETWEEN_CASES)
    ]


def test_due_dates_support_multi_year_payment_terms(make_table):
    orders_df = make_table(
        "orders", [{"o_orderkey": 1, "o_orderdate": datetime(2023, 12, 31)}]
    )
    # Germany has 253 business days in 2024 and 252 in 2025.
    due_dates_df = fact_dates.compute_due_dates(
        orders_df, days=253 + 252 + 1, country="DE"
    )
    assert collect_tuples(due_dates_df, "due_date", "holiday_days") == [
        (date(2026, 1, 2), 19)
    ]


def test_lead_times_include_years_without_input_rows(make_table):
    order_date = datetime(2023, 12, 31)
    ship_date = datetime(2026, 1, 2)
    orders_df = make_table("orders", [{"o_orderkey": 1, "o_orderdate": order_date}])
    line_items_df = make_table(
        "lineitem",
        [{"l_orderkey": 1, "l_shipdate": day} for day in (ship_date, datetime.min)],
    )
    assert_rows(
        fact_dates.compute_lead_times(orders_df, line_items_df, country="DE"),
        [(1, 2, 1, 253 + 252 + 1, 253 + 252 + 1)],
    )


def test_observed_holidays_match_sequential_assignment(spark, source):
    holidays = defaultdict(set)
    for row in read_input_rows(source, "holiday_store"):
        is_complete = None not in (
            row["country"],
            row["holiday_date"],
            row["holiday_name"],
        )
        if (
            is_complete
            and row["holiday_type"] == "public"
            and (row["regions"] is None or "ALL" in row["regions"])
        ):
            holidays[row["calendar_id"], row["country"]].add(
                (row["holiday_date"], row["holiday_name"])
            )
    expected = []
    for calendar_key, days in holidays.items():
        occupied_dates = {day for day, _ in days}
        for day, name in sorted(days):
            if day.weekday() >= 5:
                observed_date = day
                while observed_date.weekday() >= 5 or observed_date in occupied_dates:
                    observed_date += timedelta(1)
                occupied_dates.add(observed_date)
                expected.append(
                    (*calendar_key, day, name, observed_date, f"{name} Holiday")
                )
    assert_rows(observed_holidays(spark, source), expected)


def _get_series_dates(source):
    series = defaultdict(dict)
    for row in read_input_rows(source, "holiday_store"):
        key = tuple(row[name] for name in prediction.SERIES_KEYS)
        day = row["holiday_date"]
        if day and None not in key:
            series[key][day.year] = min(day, series[key].get(day.year, day))
    return series


def _matches_recurrence_rule(days):
    key_funcs = (
        lambda day: (day.month, day.day),
        lambda day: (day.month, day.weekday(), (day.day - 1) // 7),
        lambda day: day - easter(day.year),
    )
    return any(len({key_func(day) for day in days}) == 1 for key_func in key_funcs)


def test_predicts_date_in_target_year_for_every_series_with_enough_history(
    spark, source
):
    rows = collect_dicts(holiday_date_prediction(spark, source))
    expected = {
        key: (sum(year < 2027 for year in dates_by_year), dates_by_year.get(2027))
        for key, dates_by_year in _get_series_dates(source).items()
        if sum(year < 2027 for year in dates_by_year) >= 2
    }
    assert len(rows) == len(expected)
    assert {
        tuple(row.values())[:3]: (row["training_years"], row["actual_date"])
        for row in rows
    } == expected
    assert {row["predicted_date"].year for row in rows} == {2027}


def test_prediction_accuracy_on_held_out_year(spark, sample):
    series = _get_series_dates(sample)
    hits, baseline_hits, recurring_hits = [], [], []
    for row in collect_dicts(holiday_date_prediction(spark, sample).dropna()):
        training_dates = [
            day for day in series[tuple(row.values())[:3]].values() if day.year < 2027
        ]
        actual = row["actual_date"]
        hits.append(row["predicted_date"] == actual)
        baseline_hits.append(
            (max(training_dates).month, max(training_dates).day)
            == (actual.month, actual.day)
        )
        if len(training_dates) >= 4 and _matches_recurrence_rule(
            [*training_dates, actual]
        ):
            recurring_hits.append(hits[-1])
    assert sum(hits) > sum(baseline_hits)
    assert sum(recurring_hits) >= 0.95 * len(recurring_hits) > 0


def test_target_year_data_does_not_leak_into_predictions(spark, sample):
    holidays_df = read_table(spark, sample, "holiday_store")
    with_target_year_df = prediction.predict_holiday_dates(holidays_df, 2027)
    history_only_df = prediction.predict_holiday_dates(
        holidays_df.filter(F.year("holiday_date") < 2027), 2027
    )
    assert collect_tuples(history_only_df.drop("actual_date")) == collect_tuples(
        with_target_year_df.drop("actual_date")
    )
