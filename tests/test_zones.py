"""Test time zone offsets against zoneinfo, and spatial operators against simpler reference implementations."""

from datetime import timedelta
from random import Random
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql.functions import lit

from daymark.operators.requests import validate_point_requests
from daymark.operators.zones import cell_cache, coordinates, offsets
from daymark.plans.feeds.weekly import timezone_etl
from daymark.plans.zones.points import timezone_lookup
from daymark.sources.tables import read_table
from tests.support import assert_rows, at, read_input_rows, collect_tuples

JANUARY, JULY = at("2025-01-01"), at("2025-07-01")
IANA_ZONES = available_timezones() - {"localtime"}


def _get_utc_offset_seconds(zone, instant):
    return int(instant.astimezone(ZoneInfo(zone)).utcoffset().total_seconds())


def test_zone_lookup_contains_every_iana_zone_with_its_offset(spark):
    zones = offsets.with_offsets(offsets.build_zone_lookup(spark), lit(JULY))
    assert_rows(
        zones.select("timezone", "utc_offset"),
        [(zone, _get_utc_offset_seconds(zone, JULY)) for zone in IANA_ZONES],
    )


def test_timezone_etl_matches_row_by_row_enrichment(spark, source):
    records = [
        r
        for r in read_input_rows(source, "zone_feed")
        if r["timezone"] in IANA_ZONES and r["country"] is not None
    ]
    records.sort(key=lambda record: record["record_id"])
    latest_ids = {
        (r["calendar_id"], r["country"], r["timezone"]): r["record_id"] for r in records
    }.values()
    names = {"AU": "Australia", "UK": "United Kingdom", "DE": "Germany"}
    expected = []
    for record in records:
        zone = record["timezone"]
        country = record["country"]
        offset = _get_utc_offset_seconds(zone, JULY)
        dst_shift = offset - min(offset, _get_utc_offset_seconds(zone, JANUARY))
        location = (
            record["record_id"],
            record["calendar_id"],
            zone,
            country,
            names.get(country, country),
            record["city"],
        )
        tz_fields = (
            offset,
            offset / 3600,
            dst_shift,
            dst_shift > 0,
            dst_shift > 0,
            JULY.astimezone(ZoneInfo(zone)).tzname(),
        )
        expected.append((*location, *tz_fields, record["record_id"] in latest_ids))
    assert_rows(timezone_etl(spark, source), expected)


def test_non_broadcast_box_lookup_matches_broadcast_lookup(spark, source):
    points = validate_point_requests(read_table(spark, source, "api_requests"))
    boxes = read_table(spark, source, "zone_boxes")
    broadcast = coordinates.with_first_box(points, boxes)
    joined = coordinates.with_first_box(points, boxes, broadcast_rows=0)
    assert collect_tuples(joined, "request_id", "box.box_id") == collect_tuples(
        broadcast, "request_id", "box.box_id"
    )


def test_lookup_uses_first_containing_box_with_inclusive_bounds(spark, make_source):
    columns = ("box_id", "min_lat", "max_lat", "min_lng", "max_lng", "timezone")
    boxes = [
        (2, 40.0, 70.0, -20.0, 30.0, "Europe/Berlin"),
        (1, 48.0, 60.0, -10.0, 2.0, "Europe/London"),
    ]
    points = [
        ("51.5074", "-0.1278"),
        ("60", "2"),
        ("60", "2.0001"),
        ("0", "0"),
        ("91", "0"),
    ]
    requests = [
        {"request_kind": "zone_point", "lat": lat, "lng": lng} for lat, lng in points
    ]
    source = make_source(
        zone_boxes=[dict(zip(columns, box)) for box in boxes],
        api_requests=[
            {"request_id": request_id, **request}
            for request_id, request in enumerate(requests)
        ],
    )
    zones = [
        zone
        for _, zone in collect_tuples(
            timezone_lookup(spark, source), "request_id", "timezone"
        )
    ]
    assert zones == ["Europe/London", "Europe/London", "Europe/Berlin", "UTC", None]


def test_unmatched_point_has_null_zone_when_fallback_is_disabled(spark, make_source):
    source = make_source(
        api_requests=[
            {"request_id": 1, "request_kind": "zone_point", "lat": "0", "lng": "0"}
        ]
    )
    assert_rows(
        timezone_lookup(spark, source, fallback=False),
        [(1, "unresolved", 0.0, 0.0, None, None, None, None)],
    )


@pytest.mark.parametrize("phases", [1, 7, cell_cache.PHASES])
def test_cell_cache_matches_sequential_replay_on_skewed_data(spark, phases):
    rng = Random(1)
    rows = []
    expected = []
    last_miss = {}
    for request_id, hours in enumerate(
        sorted(rng.choices([*range(200), *range(400, 500)], k=600))
    ):
        ts = JANUARY + timedelta(hours=hours)
        cell = rng.choice([0, rng.randrange(60)])
        if cell not in last_miss or ts >= last_miss[cell][1] + timedelta(3):
            last_miss[cell] = request_id, ts
        rows.append((request_id, ts, float(cell), 0.0, "zone"))
        expected.append((request_id, last_miss[cell][0]))
    points = spark.createDataFrame(
        rows, ["request_id", "ts", "latitude", "longitude", "timezone"]
    )
    assert_rows(
        cell_cache.simulate_cell_cache(points, timedelta(3), phases).select(
            "request_id", "answered_by"
        ),
        expected,
    )


def test_cell_cache_hits_do_not_extend_ttl(spark):
    days = [0, 29, 30, 59, 61, 61]
    rows = [
        (n, JANUARY + timedelta(day), 0.001 * (n % 2), 0.0, f"zone {n % 2}")
        for n, day in enumerate(days)
    ]
    points = spark.createDataFrame(
        rows, ["request_id", "ts", "latitude", "longitude", "timezone"]
    )
    actual = collect_tuples(
        cell_cache.simulate_cell_cache(points), "request_id", "answered_by", "differs"
    )
    assert actual == [
        (0, 0, False),
        (1, 0, True),
        (2, 2, False),
        (3, 2, True),
        (4, 4, False),
        (5, 4, True),
    ]
