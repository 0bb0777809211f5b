"""Small input tables generated from pools of edge-case values.

All data is synthetic, including the API keys and the deliberately malformed documents.
The pools are intentionally small to force key collisions, timestamp ties and values exactly at thresholds.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from daymark.sources.tables import RUN_COUNTERS
from daymark.vocabulary import STATES
from tests.support import Row, at

NAMES = [
    *("Anzac Day", "Christmas Day", "Queen's Birthday", "Show Day") * 3,
    *(
        "Anzac_Day",
        "ANZAC Day",
        "Show_Day",
        " Show Day",
        "Show\N{NO-BREAK SPACE}Day",
        "Christmas Day Holiday",
    ),
    *("Melbourne Cup Eve", "Bank Holiday", "Fête 🎉", "\N{FULLWIDTH TILDE}", "", None),
]
DATES = [
    *(date(2025, 4, 25), date(2025, 12, 25), date(2026, 12, 26)) * 3,
    *(
        date(2023, 12, 31),
        date(2024, 2, 29),
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2026, 12, 27),
    ),
    *(date(2026, 12, 28), date(2027, 12, 25), date(2028, 1, 1), date(1969, 12, 28)),
]
BAD_DATES = [
    *("2025-02-29", "0000-01-01", "2025-1-1", "2025"),
    *(" 2025-04-25", "2025-04-25\n", "2025-04-25T00:00", "", None),
]
COUNTRIES = [
    *["AU"] * 12,
    "UK",
    "UK",
    "DE",
    "GB",
    "au",
    "AU ",
    "A/U=#",
    "007",
    "",
    None,
]
REQUEST_COUNTRIES = [*["AU"] * 8, "au", "gb", "UK", "DE", "FR", "XX", " AU", "", None]
REGIONS = [*STATES, *STATES, "ALL", "all", "nsw", "Vic", "NSW ", "XX", "süd", "", None]
TYPES = ["public", "public", "public", "bank", "observance", "Public", "", None]
FLAGS = [True, True, False, None]
TIERS = ["free", "free", "starter", "growth", "enterprise", "Growth", "gold", "", None]
API_KEYS = [
    "made-up-1",
    "made-up-1",
    "made-up-2",
    "made-up-3",
    "MADE-UP-1",
    "made-up-4",
    "",
    None,
]
ZONES = [
    *(
        "Australia/Sydney",
        "Australia/Lord_Howe",
        "Europe/London",
        "Europe/Belfast",
        "Europe/Dublin",
        "Asia/Kathmandu",
    ),
    *("America/St_Johns", "Pacific/Kiritimati", "UTC", "EST", "GB", "ROC", "Etc/GMT+5"),
    *(
        "PST",
        "Z",
        "+10:00",
        "UTC+1",
        "SystemV/EST5",
        "europe/london",
        "Europe/London ",
        "Europe/Munich",
        "",
    ),
]
CITIES = ["Perth", "Brisbane", "perth", "Köln", "", None]
INVALID_NUMBERS = [
    "true",
    "True",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    " 5",
    "5\n",
    "٥",
    ".",
    "-",
    "1.2.3",
    "",
    None,
]
YEAR_TEXTS = ["2025", "2026", "+02025"] * 8 + [
    "2015",
    "2014",
    "2036",
    "2025.0",
    "9" * 30,
    "",
    None,
]
DAYS_TEXTS = ["1", "-1", "+5", "-7", "365", "-365", "0" * 30 + "2"] * 6 + [
    "366",
    "-00",
    *INVALID_NUMBERS,
]
REQUEST_KINDS = [
    "holidays",
    "add_days",
    "days_between",
    "zone_point",
    "zone_search",
    "revoke_key",
]

# Timestamps at day, month, retention and DST boundaries, plus one before the Unix epoch.
BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "2025-03-30 01:00",
        "2025-04-01 00:00",
        "2025-04-02 06:00",
        "2025-04-05 15:00",
        "2025-05-01 00:00",
        "2025-05-31 00:00",
        "2025-06-01 00:00",
        "2025-07-01 00:00",
        "2025-09-28 03:00",
        "1969-12-31 23:59:59",
    )
]
ONE_MICROSECOND = timedelta(microseconds=1)


def _random_timestamp(random: Random) -> datetime:
    return (
        random.choice(BOUNDARY_TIMESTAMPS)
        + random.choice([-1000, -1, 0, 0, 1, 999, 1000]) * ONE_MICROSECOND
    )


def _random_regions(random: Random) -> list | None:
    size = random.choice([None, 0, 1, 1, 1, 1, 1, 1, 2, 3])
    if size is None:
        return None
    return ["ALL"] if random.random() < 0.15 else random.choices(REGIONS, k=size)


def _random_date_text(random: Random) -> str | None:
    return (
        random.choice(BAD_DATES)
        if random.random() < 0.1
        else random.choice(DATES).isoformat()
    )


def _random_item(random: Random) -> Row:
    day = random.choice(DATES)
    name = random.choice(NAMES)
    regions = _random_regions(random)
    country = random.choice(COUNTRIES)
    sk_prefix = f"HOLIDAY#{day}#{str(name).replace(' ', '_')}"
    sk_suffix = (
        "_".join(sorted(region for region in regions or [] if region is not None))
        or "ALL"
    )
    return {
        "calendar_id": random.choice([1, 1, 1, 1, 2, 2, 3, random.randint(4, 40)]),
        "pk": random.choice(
            [f"COUNTRY#{country}#{day.year}"] * 8
            + [f"COUNTRY#{country}", "COUNTRY#AU#2025"]
        ),
        "sk": random.choice(
            [f"{sk_prefix}#{sk_suffix}"] * 6
            + [sk_prefix, f"{sk_prefix}#ALL", f"DATE#{day}", f"DATE#{day}#again"]
        ),
        "holiday_date": random.choice([day] * 20 + [None]),
        "holiday_name": name,
        "holiday_type": random.choice(TYPES),
        "country": country,
        "holiday_year": random.choice([day.year] * 6 + [2023, 999, None]),
        "is_fixed": random.choice(FLAGS),
        "regions": regions,
        "data_source": random.choice(["manual_entry", "", None]),
        "last_updated": random.choice([_random_timestamp(random), None]),
        "item_version": random.choice([1, 7, None]),
        "etl_run_id": random.choice(["older-run", None]),
    }


def _random_store(random: Random) -> list[Row]:
    # Calendar 2 has 500 consecutive holidays, forcing business-day searches to span more than a year.
    closure_items = [
        {
            "calendar_id": 2,
            "pk": f"COUNTRY#UK#{day.year}",
            "sk": f"HOLIDAY#{day}#Closure#ALL",
            "holiday_date": day,
            "holiday_name": "Closure",
            "holiday_type": "public",
            "country": "UK",
        }
        for day in (date(2024, 12, 1) + timedelta(offset) for offset in range(500))
    ]
    audit_item = {"calendar_id": 50, "pk": "CLEANUP_REPORT", "sk": "REPORT#1"}
    items = [*(_random_item(random) for _ in range(2500)), *closure_items, audit_item]
    return list(
        {(item["calendar_id"], item["pk"], item["sk"]): item for item in items}.values()
    )


def _random_feed_record(random: Random, number: int) -> Row:
    return {
        "record_id": number * 100_003 - 7_000_000,
        "calendar_id": random.choice([1, 1, 1, 2, 60]),
        "published_at": random.choice(BOUNDARY_TIMESTAMPS[:3]),
        "publisher": random.choice(["portal", None]),
        "date_text": _random_date_text(random),
        "holiday_name": random.choice([NAMES[0], random.choice(NAMES)]),
        "country": random.choice(COUNTRIES),
        "holiday_type": random.choice(TYPES),
        "regions": _random_regions(random),
        "is_fixed": random.choice(FLAGS),
    }


def _make_new_calendar_records() -> list[Row]:
    """Build feed records for calendar 99, which is queried but has no stored items, so loading them changes results."""
    base_record = {
        "calendar_id": 99,
        "published_at": BOUNDARY_TIMESTAMPS[0],
        "holiday_name": "Show Day",
        "country": "AU",
    }
    return [
        {
            **base_record,
            "record_id": number,
            "date_text": day.isoformat(),
            "regions": ["NSW"] if number % 2 else None,
        }
        for number, day in enumerate(DATES)
    ]


def _random_rule(random: Random, number: int) -> Row:
    return {
        "rule_id": number,
        "calendar_id": 1,
        "holiday_name": random.choice(NAMES),
        "rule_kind": random.choice(
            ["fixed", "easter", "nth_weekday", "last_weekday", "Fixed", None]
        ),
        "month_no": random.choice([1, 2, 2, 4, 12, 0, 13, None]),
        "day_no": random.choice([1, 29, 30, 31, 0, 32, -(2**31), None]),
        "weekday_no": random.choice([1, 4, 7, 0, 8, None]),
        "nth": random.choice([1, 4, 5, 0, 6, 2**31 - 1, None]),
        "easter_offset": random.choice([0, -2, 366, -366, 367, 2**31 - 1, None]),
    }


def _csv(random: Random, headers: list[str], value_factory) -> str:
    buffer = io.StringIO(newline="")
    quoting = random.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=random.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(headers)
    for _ in range(random.choice([0, 5, 150])):
        fields = [value_factory(header.lower()) for header in headers]
        writer.writerow(
            random.choice([fields] * 12 + [fields[:-1], [*fields, "extra"], [], [""]])
        )
    body = (
        random.choice(
            ["", "", "", "\N{BYTE ORDER MARK}", "\n", "\N{BYTE ORDER MARK}\r\n"]
        )
        + buffer.getvalue()
    )
    return random.choice([body, body.rstrip("\r\n")])


def _random_csv_document(random: Random, kind: str) -> str:
    is_national = kind == "national_csv"
    date_formats = ["{0:%Y%m%d}"] * (12 if is_national else 1) + [
        "{0}",
        " {0:%Y%m%d}\t",
        "20250231",
        "",
        "{0:%y-%m-%d}",
    ]
    date_formats += [
        "{0.day}/{0.month}/{0.year}",
        " {0:%d-%m-%Y} ",
        "{0.year}-{0.month}-{0.day}",
    ]

    def random_value(header: str) -> str:
        if header in ("date", "day", "holiday_date"):
            return random.choice(date_formats).format(random.choice(DATES))
        if header == "jurisdiction":
            return random.choice(
                [*STATES, *STATES, "NAT", " nat ", "Federal", "vic", "other", ""]
            )
        return (
            random.choice(
                [
                    *NAMES,
                    NAMES[0],
                    'The "Big" Day',
                    "One, Two",
                    "Two\r\n\nLines",
                    " padded ",
                ]
            )
            or ""
        )

    if is_national:
        base_headers = ["Date", "Holiday Name", "Jurisdiction"]
        return _csv(
            random,
            random.choice(
                [
                    base_headers,
                    base_headers,
                    [*base_headers, "Information"],
                    base_headers[::-1],
                    base_headers[:2],
                ]
            ),
            random_value,
        )
    headers = ["DATE", "Day", "holiday_date", "Name", "significance", " name", "Area"]
    return _csv(random, random.sample(headers, 3), random_value)


def _random_json_document(random: Random, kind: str) -> str:
    edge_case_values = [
        None,
        5,
        -2.5,
        1e30,
        "5",
        True,
        [],
        ["NSW", 5, None, ["VIC"], ""],
        {"date": "2025-01-01"},
    ]
    corruption_rate = random.choice([0, 0.2])

    def random_element():
        if random.random() < corruption_rate / 2:
            return random.choice(edge_case_values)
        if kind == "holiday_json":
            date_text = _random_date_text(random) if corruption_rate else "2024-02-29"
            fields = {
                "date": date_text,
                "name": random.choice(NAMES),
                "type": random.choice(TYPES),
            }
            fields["regions"] = _random_regions(random)
        else:
            fields = {
                "timezone": random.choice(ZONES),
                "city": random.choice(CITIES),
                "lat": -33.5,
                "lng": 151,
            }
            fields["utcOffset"] = random.choice([9.5, 0, 36000])
        fields |= {
            "country": random.choice(COUNTRIES),
            random.choice(["note", "Date", "a.b", ""]): 'say "ü"',
        }
        retained_fields = {
            name: value
            for name, value in fields.items()
            if random.random() >= corruption_rate
        }
        return {
            name: (
                random.choice(edge_case_values)
                if random.random() < corruption_rate
                else value
            )
            for name, value in retained_fields.items()
        }

    text = json.dumps(
        [random_element() for _ in range(random.choice([0, 3, 16]))],
        indent=random.choice([None, 1]),
    )
    malformed = [
        text[:-1],
        f"{text} trailing",
        f"{text},{text}",
        f"{text}]",
        f'{{"items": {text}}}',
        "null",
        "",
    ]
    return random.choice([text, f" {text}\n"] * 8 + malformed)


def _random_source_file(random: Random, number: int) -> Row:
    kind = random.choice(["national_csv", "state_csv", "holiday_json", "zone_json"])
    years = ["2025", "2025", "2026", "2024", "20255", "2025\n", None]
    labels = years if kind == "national_csv" else ["nsw", "VIC", "", None]
    body = (_random_csv_document if kind.endswith("csv") else _random_json_document)(
        random, kind
    )
    return {
        "file_id": number,
        "calendar_id": random.choice([1, 1, 2, 3, random.randint(30, 70)]),
        "file_kind": kind,
        "source_label": random.choice(labels),
        "url": random.choice(
            ["https://feeds.example/NSW/a", "https://feeds.example/nsw/b"]
        ),
        "fetched_at": _random_timestamp(random),
        "http_status": random.choice([200] * 10 + [404, None]),
        "body": random.choice([body] * 15 + [None]),
    }


def _request(random: Random, number: int) -> Row:
    def random_request_date() -> str | None:
        nearby_date = (
            random.choice(DATES) + timedelta(random.randint(-9, 9))
        ).isoformat()
        return random.choice(
            [nearby_date] * 8 + [_random_date_text(random), "1900-02-28"]
        )

    def random_coordinate(limit: int) -> str | None:
        valid_values = [
            "0",
            "-0.005",
            "0.004",
            "2",
            "+2.",
            "1.999",
            "2.001",
            ".4e1",
            "-3.5",
            str(limit),
            str(-limit),
        ]
        return random.choice(
            [random.choice(valid_values)] * 9
            + [random.choice([*INVALID_NUMBERS, f"{limit}.0001"])]
        )

    return {
        "request_id": number,
        "request_kind": random.choice(REQUEST_KINDS),
        "ts": _random_timestamp(random),
        "user_id": random.randint(1, 4),
        "calendar_id": random.choice([1, 1, 2, 2, 3, 99]),
        "country": random.choice(REQUEST_COUNTRIES),
        "region_code": random.choice([None, random.choice(REGIONS)]),
        "year_text": random.choice(YEAR_TEXTS),
        "month_text": random.choice(
            [None, None, "", "4", "012", random.choice(["0", "13", *INVALID_NUMBERS])]
        ),
        "holiday_type": random.choice([None, random.choice(TYPES)]),
        "start_text": random_request_date(),
        "end_text": random_request_date(),
        "days_text": random.choice(DAYS_TEXTS),
        "lat": random_coordinate(90),
        "lng": random_coordinate(180),
        "timezone": random.choice([None, None, random.choice(ZONES)]),
        "city": random.choice(CITIES),
        "include_weekends": random.choice([True, False, None]),
        "key_id": random.choice([random.randint(-3, 20), None]),
    }


def _box(random: Random, number: int) -> Row:
    latitudes, longitudes = (
        random.choices([-limit, -4, -3.5, 0, 2, 4, limit, 999], k=2)
        for limit in (90, 180)
    )
    return {
        "box_id": 100 - number,
        **dict(zip(("min_lat", "max_lat"), latitudes)),
        **dict(zip(("min_lng", "max_lng"), sorted(longitudes))),
        "timezone": random.choice(ZONES),
        "offset_text": "+09:30",
        "dst": random.random() < 0.5,
    }


def _calls(random: Random) -> list[Row]:
    delays = [
        timedelta(hours=1),
        timedelta(hours=1) + ONE_MICROSECOND,
        timedelta(90),
        timedelta(90) - ONE_MICROSECOND,
        -timedelta(2),
        -ONE_MICROSECOND,
    ]
    calls = []
    for number in range(4000):
        jitter_step_ms = random.choice([0, 1, 1, 100, 60_000])
        ts = _random_timestamp(random) + timedelta(
            milliseconds=random.randint(-20, 20) * jitter_step_ms
        )
        calls.append(
            {
                "event_id": number - 50,
                "user_id": random.choice([1, 1, 1, 2, 3]),
                "ts": ts,
                "received_at": ts + random.choice([timedelta(minutes=1)] * 20 + delays),
                "endpoint": random.choice(
                    ["/holidays"] * 20 + ["/timezones", "/business-days", "/Holidays"]
                ),
                "http_method": "GET",
                "status_code": random.choice(
                    [200, 399, 400, 499, 500, 500, 599, 599, 600]
                ),
                "response_ms": random.choice(
                    [1, 2, 50, 999, 1000, 1000, 0, -5, 2**31 - 1, None]
                ),
                "bytes_sent": random.choice([0, 2**40, None]),
                "tier": random.choice(TIERS),
                "api_key": random.choice([*API_KEYS, "never-issued"]),
                "source_ip": random.choice(
                    ["192.0.2.1", "2001:db8::1", "2001:DB8::1", None]
                ),
                "from_cache": random.choice(FLAGS),
            }
        )
    return [
        *calls,
        {**calls[0], "event_id": 10**12, "endpoint": "", "response_ms": None},
    ]


def _random_log_line(random: Random, number: int) -> Row:
    error_names = ["Timeout", "timeout", "Überlauf", "", 5, None, {"name": "Inner"}]
    error = random.choice(
        [{"name": random.choice(error_names)}] * 6
        + ["Timeout", [{"name": "Listed"}], None]
    )
    query = {"country": random.choice(COUNTRIES)}
    fields = {
        "level": random.choice(["ERROR", "error"]),
        "error": error,
        "query": query,
    }
    fields |= {
        "country": "DE",
        "headers": {"x-api-key": f"made-up-{random.randint(1, 14)}"},
    }
    text = json.dumps(
        fields,
        separators=random.choice([(",", ":"), (",", ":"), (", ", ": ")]),
        ensure_ascii=False,
    )
    malformed = [
        text[:-9],
        f"{text} and more",
        f"[{text}]",
        json.dumps(text),
        "ERROR",
        None,
    ]
    return {
        "log_id": number,
        "ts": _random_timestamp(random),
        "service": random.choice(
            ["holidays", "business-days", "timezone", "authorizer", "fetcher"]
        ),
        "message": random.choice([text] * 5 + malformed),
        "duration_ms": random.choice(
            [1000, 1000.5, 2500, float("nan"), float("inf"), None]
        ),
    }


def _random_metric_sample(random: Random) -> Row:
    counter_metrics = [
        "5XXError",
        "Errors",
        "Throttles",
        "DuplicatesPrevented",
        "ItemCacheHits",
        "ItemCacheMisses",
        "errors",
    ]
    score_metrics = ["SuccessPercent", "HolidayDataQualityScore", "completeness"]
    name = random.choice(counter_metrics + score_metrics)
    values = (
        [89.75, 90, 94.5, 95, 95.5, 100]
        if name in score_metrics
        else [0, 0, 1, 4, 5, 10, 50, -1]
    )
    return {
        "resource_id": random.randint(1, 2),
        "metric_name": name,
        "ts": random.choice(BOUNDARY_TIMESTAMPS[:4])
        + timedelta(minutes=5 * random.randint(-8, 8))
        + random.choice([0, -1]) * ONE_MICROSECOND,
        "metric_value": random.choice(
            [*values, *values, float("nan"), float("inf"), float("-inf"), None]
        ),
    }


def _random_run(random: Random, number: int) -> Row:
    start = (
        random.choice(BOUNDARY_TIMESTAMPS[:-1])
        + random.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
    )
    counters = {name: random.choice([0, 7, 2**40, -1, None]) for name in RUN_COUNTERS}
    return {
        "run_id": f"{random.choice('aZé')}-{number}",
        "calendar_id": random.randint(1, 25),
        "run_type": random.choice(["holiday_etl", "government_fetch", ""]),
        "start_time": start,
        "end_time": random.choice(
            [
                *(
                    start + timedelta(seconds=seconds)
                    for seconds in (0, -1e-6, 1.5, 840)
                ),
                None,
            ]
        ),
        "run_status": random.choice(
            ["completed", "completed", "Completed", "failed", "running", None]
        ),
        "counters": random.choice([counters, counters, None]),
    }


def _key(random: Random, number: int) -> Row:
    return {
        "key_id": 17 - number,
        "user_id": random.randint(1, 4),
        "api_key": random.choice(API_KEYS),
        "last_used_at": random.choice([_random_timestamp(random), None]),
        "expires_at": random.choice(
            [_random_timestamp(random), at("2025-07-01"), None]
        ),
        "is_active": random.random() < 0.75,
        "tier": random.choice(TIERS),
        "usage_count": random.choice([3, None]),
    }


def _random_zone_record(random: Random, number: int) -> Row:
    return {
        "record_id": number,
        "calendar_id": random.choice([1, 1, 2, 80]),
        "timezone": random.choice([*ZONES, None]),
        "country": random.choice(COUNTRIES),
        "city": random.choice(CITIES),
        "stated_offset": random.choice(
            [0, 3600, 36000, 39600, 28800, -12600, 10, None]
        ),
    }


def generate_tables(seed: int) -> dict[str, list[Row]]:
    """Generate all input tables with shuffled rows and some duplicate calls, feed records and line items."""
    random = Random(seed)

    def generate_rows(row_factory, count: int) -> list[Row]:
        return [row_factory(random, number) for number in range(count)]

    def add_duplicates(records: list[Row]) -> list[Row]:
        return records + random.choices(records, k=len(records) // 10)

    def random_shipping_timestamp() -> datetime | None:
        ts = datetime.combine(random.choice(DATES), datetime.max.time()) + timedelta(
            random.randint(-20, 20)
        )
        return random.choice([ts] * 9 + [None])

    tables = {
        "holiday_store": _random_store(random),
        "holiday_feed": add_duplicates(generate_rows(_random_feed_record, 1200))
        + _make_new_calendar_records(),
        "holiday_rules": generate_rows(_random_rule, 300),
        "source_files": generate_rows(_random_source_file, 200),
        "api_requests": generate_rows(_request, 3000),
        "api_keys": generate_rows(_key, 20),
        "zone_feed": generate_rows(_random_zone_record, 200),
        "zone_boxes": generate_rows(_box, 20),
        "usage_events": add_duplicates(_calls(random)),
        "log_lines": generate_rows(_random_log_line, 800),
        "metric_points": [_random_metric_sample(random) for _ in range(2500)],
        "etl_runs": generate_rows(_random_run, 400),
        "orders": [
            {"o_orderkey": number, "o_orderdate": random_shipping_timestamp()}
            for number in range(300)
        ],
        "lineitem": add_duplicates(
            [
                {
                    "l_orderkey": random.randint(20, 320),
                    "l_shipdate": random_shipping_timestamp(),
                }
                for _ in range(900)
            ]
        ),
    }
    return {name: random.sample(table, len(table)) for name, table in tables.items()}
