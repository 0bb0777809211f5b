"""Test reports on small inputs against explicit expected rows. Keys and addresses are synthetic."""

from datetime import date

import pytest

from daymark.catalog import discover_jobs
from tests.support import assert_rows, at

JOBS = discover_jobs()
ANZAC = date(2025, 4, 25)
CHRISTMAS = date(2025, 12, 25)
APRIL_30 = date(2025, 4, 30)
MAY_1 = date(2025, 5, 1)
MAY_2 = date(2025, 5, 2)
THIS_YEAR, LEGACY = "COUNTRY#AU#2025", "COUNTRY#AU"


def _make_rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


STORE = _make_rows(
    "calendar_id pk sk holiday_date holiday_name regions holiday_year country",
    (1, THIS_YEAR, "a", ANZAC, "Anzac Day", ["NSW", "VIC", "QLD"], 2025, "AU"),
    (1, THIS_YEAR, "b", ANZAC, "Anzac Day", ["NSW", "NSW", "nsw", None], 2024, "AU"),
    (1, LEGACY, "c", ANZAC, "Anzac Day", ["WA", "XX"], 2020, "AU"),
    (1, THIS_YEAR, "d", ANZAC, "ANZAC Day", None, None, "AU"),
    (1, THIS_YEAR, "e", CHRISTMAS, "Christmas Day", ["ALL", "TAS"], 2025, "AU"),
    (2, "CLEANUP_REPORT", "f"),
    (2, "CLEANUP_REPORT", "g"),
)

CALLS = _make_rows(
    "event_id user_id ts endpoint status_code response_ms bytes_sent tier from_cache",
    (1, 1, at("2025-04-30 23:59:59.999999"), "/holidays", 200, 50, 100, "free", False),
    *[(2, 1, at("2025-05-01 00:00"), "/holidays", 399, 10, 200, None, True)] * 2,
    (3, 2, at("2025-05-01 00:04:59"), "/holidays", 400, 30, None, "free", False),
    (4, 1, at("2025-05-01 00:05"), "/holidays", 500, None, 400, "Free", True),
    (5, 1, at("2025-05-02 12:00"), "/health", 600, 7, None, "growth", True),
)

HOLIDAY_REQUESTS = _make_rows(
    "request_id request_kind country year_text month_text holiday_type region_code",
    (1, "holidays", "gb", "+2035", "012", "bank", "sct"),
    (2, "holidays", "AU", "2015", "", "", "nsw"),
    (3, "holidays", "", "1900"),
    (4, "holidays", " AU", "1900"),
    (5, "holidays", "AU", "2036", "13"),
    (6, "holidays", "AU", "2025", "0", "odd"),
    (7, "holidays", "AU", "2025", None, "Public", "XX"),
    (8, "holidays", "AU", "2025", None, None, "ALL"),
    (9, "add_days", "AU", "2025"),
)

NATIONAL_FILE = """20250101,Header Day,NSW
20250425, "ANZAC Day" ,nat\r
2025-11-04,Melbourne Cup,other
20250804,Bank Holiday,
20251226,"Boxing Day Holiday",tas,more
20250230,Unreal Day,NSW
20250303,Short Line
20250310,"One, Two",WA"""

CASES = {
    "unified_feed_extract": (
        {
            "source_files": _make_rows(
                "file_id calendar_id file_kind url http_status body",
                (1, 9, "national_csv", "https://feeds.example/NSW", 200, NATIONAL_FILE),
                (2, 9, "national_csv", "https://feeds.example/NSW", 404, NATIONAL_FILE),
            )
        },
        [
            (1, 1, 9, ANZAC, "Anzac Day", "ALL"),
            (1, 2, 9, date(2025, 11, 4), "Melbourne Cup", "VIC"),
            (1, 3, 9, date(2025, 8, 4), "Bank Holiday", "NSW"),
            (1, 4, 9, date(2025, 12, 26), "Boxing Day", "TAS"),
            (1, 7, 9, date(2025, 3, 10), "One", "ALL"),
        ],
    ),
    "duplicate_holiday_check": (
        {"holiday_store": STORE},
        [(1, THIS_YEAR, ANZAC, "Anzac Day", 2)],
    ),
    "national_duplication_findings": (
        {"holiday_store": STORE},
        [(1, ANZAC, "Anzac Day", 3, "NSW,QLD,VIC,WA,XX,nsw")],
    ),
    "load_verification": (
        {"holiday_store": STORE},
        [(1, 4, 1, 3, "2024,2025", "NSW,QLD,VIC,nsw", 100), (2, 0, 0, 0, "", "", 0)],
    ),
    "region_holiday_distribution": (
        {"holiday_store": STORE},
        [
            (1, THIS_YEAR, "ALL", 1, CHRISTMAS, CHRISTMAS, "2025-12-25=Christmas Day"),
            (
                1,
                THIS_YEAR,
                "NSW",
                2,
                ANZAC,
                ANZAC,
                "2025-04-25=Anzac Day;2025-04-25=Anzac Day",
            ),
            *(
                (1, THIS_YEAR, region, 1, ANZAC, ANZAC, "2025-04-25=Anzac Day")
                for region in ("QLD", "VIC", "nsw")
            ),
            *(
                (1, LEGACY, region, 1, ANZAC, ANZAC, "2025-04-25=Anzac Day")
                for region in ("WA", "XX")
            ),
        ],
    ),
    "holiday_request_validation": (
        {"api_requests": HOLIDAY_REQUESTS},
        [
            (1, None, "UK", 2035, 12, "bank", "SCT"),
            (2, None, "AU", 2015, None, None, "NSW"),
            (3, "missing_field", None, None, None, None, None),
            (4, "bad_country", None, None, None, None, None),
            (5, "bad_year", None, None, None, None, None),
            (6, "bad_month", None, None, None, None, None),
            (7, "bad_type", None, None, None, None, None),
            (8, "bad_region", None, None, None, None, None),
        ],
    ),
    "request_parameter_typing": (
        {
            "api_requests": _make_rows(
                "request_id country year_text month_text days_text lat lng",
                (1, "false", "True", "", "-.5e1", "1e999", " 5"),
                (2, None, "2025."),
            )
        },
        [
            (1, "country", "boolean", False, None, None),
            (1, "year_text", "string", None, None, "True"),
            (1, "month_text", "string", None, None, ""),
            (1, "days_text", "number", None, -5.0, None),
            (1, "lat", "string", None, None, "1e999"),
            (1, "lng", "string", None, None, " 5"),
            (2, "year_text", "number", None, 2025.0, None),
        ],
    ),
    "monthly_usage": (
        {"usage_events": CALLS},
        [(1, date(2025, 4, 1), 1, 100, 1), (1, MAY_1, 3, 600, 2), (2, MAY_1, 1, 0, 1)],
    ),
    "tier_daily_usage": (
        {"usage_events": CALLS},
        [
            ("free", APRIL_30, 1, 100, 1, 1),
            ("free", MAY_1, 2, 200, 1, 2),
            ("Free", MAY_1, 1, 400, 1, 1),
            ("growth", MAY_2, 1, 0, 1, 1),
        ],
    ),
    "user_key_inventory": (
        {
            "api_keys": _make_rows(
                "key_id user_id is_active expires_at usage_count",
                (10, 1, True, at("2025-07-01"), 5),
                (9, 1, True),
                (3, 1, True, at("2025-06-30 23:59:59.999999"), 2),
                (4, 2, False, at("2025-01-01")),
            )
        },
        [(1, 3, 2, 0, 1, 7, "9,10"), (2, 1, 0, 1, 0, 0, "")],
    ),
    "endpoint_traffic": (
        {"usage_events": CALLS},
        [
            ("/holidays", at("2025-04-30 23:55"), 1, 0, 0, 50.0),
            ("/holidays", at("2025-05-01 00:00"), 2, 1, 0, 20.0),
            ("/holidays", at("2025-05-01 00:05"), 1, 0, 1, None),
            ("/health", at("2025-05-02 12:00"), 1, 0, 0, 7.0),
        ],
    ),
    "endpoint_tier_outcomes": (
        {"usage_events": CALLS},
        [
            ("/holidays", "free", 3, 2, 1, 100 / 3),
            ("/holidays", "Free", 1, 0, 1, 100.0),
            ("/health", "growth", 1, 0, 1, 100.0),
        ],
    ),
    "latency_cache_comparison": (
        {"usage_events": CALLS},
        [
            ("/holidays", 2, 1, 40.0, 10.0, 50, 10, 75.0, 80.0),
            ("/health", 0, 1, None, 7.0, None, 7, None, None),
        ],
    ),
    "service_level_report": (
        {"usage_events": CALLS},
        [
            ("/holidays", APRIL_30, 1, 100.0, True, 50, 50, False),
            ("/holidays", MAY_1, 3, 200 / 3, False, 30, 50, True),
            ("/health", MAY_2, 1, 0.0, False, 7, None, None),
        ],
    ),
}


@pytest.mark.parametrize("job", CASES)
def test_report_returns_expected_rows(spark, make_source, job):
    tables, expected = CASES[job]
    assert_rows(JOBS[job](spark, make_source(**tables)), expected)


def test_rules_expand_only_to_dates_that_exist_in_each_year(spark, make_source):
    rules = _make_rows(
        "rule_id rule_kind month_no day_no weekday_no nth easter_offset",
        (1, "fixed", 2, 29),
        (2, "easter", None, None, None, None, -1),
        (3, "nth_weekday", 11, None, 2, 1),
        (4, "nth_weekday", 1, None, 5, 5),
        (5, "last_weekday", 9, None, 1),
        (6, "Fixed", 1, 1),
    )
    expanded_df = JOBS["rule_calendar_expand"](spark, make_source(holiday_rules=rules))
    expected = [
        (1, date(2024, 2, 29), "Thursday", False),
        (2, date(2024, 3, 30), "Saturday", True),
        (2, date(2025, 4, 19), "Saturday", True),
        (3, date(2024, 11, 5), "Tuesday", False),
        (3, date(2025, 11, 4), "Tuesday", False),
        (4, date(2025, 1, 31), "Friday", False),
        (5, date(2024, 9, 30), "Monday", False),
        (5, date(2025, 9, 29), "Monday", False),
    ]
    two_years_df = expanded_df.filter("rule_year in (2024, 2025)")
    assert_rows(
        two_years_df.select("rule_id", "holiday_date", "day_of_week", "is_weekend"),
        expected,
    )
    assert_rows(
        expanded_df.filter("rule_id = 3").select("rule_year"), zip(range(2015, 2036))
    )
