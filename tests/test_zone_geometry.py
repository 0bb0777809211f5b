"""Test local time conversion against zoneinfo, and nearest-box lookup against a brute-force vector search."""

import math
from datetime import UTC, datetime, timedelta
from random import Random
from zoneinfo import ZoneInfo, available_timezones

import numpy as np
import pytest
from pyspark.sql.functions import col

from daymark.operators.joins import as_of_join
from daymark.operators.zones.nearest import candidate_boxes, with_nearest_box
from daymark.operators.zones.transitions import to_instants
from daymark.plans.zones.points import (
    convert_local_times,
    nearest_zone_fallback,
    timezone_lookup,
)
from daymark.plans.zones.records import zone_clock_changes
from daymark.sources.outputs import OutputTable
from daymark.sources.tables import read_table
from tests.support import assert_rows, at, read_input_rows, collect_tuples

ZONES = available_timezones()


def reference_resolve_local_time(zone_name, local_time):
    if zone_name not in ZONES:
        return "unknown_zone", None, None, None
    zone = ZoneInfo(zone_name)
    local_dt = datetime.fromisoformat(local_time).replace(tzinfo=zone)
    first, second = (local_dt.replace(fold=fold).astimezone(UTC) for fold in (0, 1))
    if first == second:
        return "unique", first, first, None
    transition = min(first, second)
    while transition.astimezone(zone).utcoffset() == local_dt.utcoffset():
        transition += timedelta(seconds=1)
    return (
        ("repeated", first, second, transition)
        if first < second
        else ("skipped", None, None, transition)
    )


def test_converted_times_match_zoneinfo_and_are_persisted(spark, sample, output):
    zones = {row["timezone"] for row in read_input_rows(sample, "zone_boxes")}
    days = ("2025-03-09", "2025-03-30", "2025-04-06")
    rows = [
        (zone, f"{day} {hour:02}:30:00")
        for zone in zones
        for day in days
        for hour in range(5)
    ]
    expected = [(*row, *reference_resolve_local_time(*row)) for row in rows]
    assert {row[2] for row in expected} >= {"unique", "skipped", "repeated"}
    assert_rows(
        convert_local_times(
            spark, output, spark.createDataFrame(rows, ["timezone", "local_time"])
        ),
        expected,
    )
    assert_rows(OutputTable(spark, f"{output}/utc_instants").latest(), expected)


def test_finds_transitions_of_any_size_and_date_with_second_precision(spark):
    days = {
        "Australia/Lord_Howe": ["2025-04-06", "2025-10-05"],
        "Africa/Casablanca": ["2025-02-23", "2025-04-06"],
        "Pacific/Apia": ["2011-12-30"],
        "Asia/Kathmandu": ["1986-01-01"],
        "Africa/Monrovia": ["1972-01-07"],
        "America/New_York": ["1883-11-18", "2150-03-08", "9998-11-01", "0002-01-01"],
        "Pacific/Chatham": ["2025-09-28"],
    }
    deltas = [
        timedelta(minutes=15 * step, seconds=seconds)
        for step in range(-4, 100)
        for seconds in (-1, 0)
    ]
    rows = [
        (zone, str(datetime.fromisoformat(day) + delta))
        for zone in days
        for day in days[zone]
        for delta in deltas
    ]
    expected = [(*row, *reference_resolve_local_time(*row)) for row in rows]
    assert {zone for zone, _time, status, *_ in expected if status != "unique"} == set(
        days
    )
    assert_rows(
        to_instants(spark.createDataFrame(rows, "timezone string, local_time string")),
        expected,
    )


def test_flags_invalid_zones_and_times_and_preserves_fractional_seconds(spark):
    rows = [
        (None, "2025-01-01"),
        ("+10:00", "2025-01-01"),
        ("UTC", "2025-02-30"),
        ("UTC", None),
    ]
    rows.append(("CET", "2025-01-01 01:00:00.5"))
    actual = to_instants(
        spark.createDataFrame(rows, "timezone string, local_time string")
    ).select("status", "latest_utc")
    assert_rows(
        actual,
        [
            *[("unknown_zone", None), ("bad_time", None)] * 2,
            ("unique", at("2025-01-01 00:00:00.5")),
        ],
    )


def test_lists_clock_changes_once_per_distinct_zone(spark, make_source):
    zones = [
        {"timezone": name}
        for name in (
            "Australia/Lord_Howe",
            "Australia/Lord_Howe",
            "Asia/Tokyo",
            "Nowhere",
            None,
        )
    ]
    changes = zone_clock_changes(
        spark, make_source(zone_feed=zones), years=(2025, 2025)
    ).drop("timezone")
    autumn = (
        at("2025-04-05 15:00"),
        39_600,
        37_800,
        "2025-04-06 02:00:00",
        "2025-04-06 01:30:00",
    )
    assert_rows(
        changes,
        [
            autumn,
            (
                at("2025-10-04 15:30"),
                37_800,
                39_600,
                "2025-10-05 02:00:00",
                "2025-10-05 02:30:00",
            ),
        ],
    )


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    timeline = spark.createDataFrame(
        [("a", 5, "late"), ("a", 2, "early"), ("b", 0, "other")],
        ["key", "start", "name"],
    )
    events = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 4), ("a", 9), ("a", None), ("c", 9)], ["key", "at"]
    )
    joined = as_of_join(events, timeline, ["key"], "at", "start", "found").select(
        "key", "at", "found.name"
    )
    assert [row[2] for row in collect_tuples(joined)] == [
        None,
        None,
        "early",
        "early",
        "late",
        None,
    ]


def _to_unit_vectors(latitudes, longitudes):
    latitudes = np.radians(latitudes)
    longitudes = np.radians(longitudes)
    return np.stack(
        [
            np.cos(latitudes) * np.cos(longitudes),
            np.cos(latitudes) * np.sin(longitudes),
            np.sin(latitudes),
        ],
        -1,
    )


def _reference_nearest_box(latitude, longitude, boxes):
    """Find the nearest box by searching along each box's west and east edges and along the point's meridian."""
    ids, south, north, west, east = np.array(
        [list(box.values())[:5] for box in boxes]
    ).T
    south = np.maximum(south, -90)
    north = np.minimum(north, 90)
    west = np.maximum(west, -180)
    east = np.minimum(east, 180)
    meridians = np.stack([west, east, np.clip(longitude, west, east)])
    point = _to_unit_vectors(latitude, longitude)

    def chord_distance(latitudes):
        return np.linalg.norm(
            _to_unit_vectors(latitudes + 0 * meridians, meridians) - point, axis=-1
        )

    best_lats = (south + north) / 2 + 0 * meridians
    step = (north - south) / 8
    for _ in range(14):
        lat_grid = np.clip(
            best_lats + np.arange(-4, 5)[:, None, None] * step, south, north
        )
        best_lats = np.take_along_axis(
            lat_grid, chord_distance(lat_grid).argmin(axis=0)[None], 0
        )[0]
        step = step / 4
    distances = (
        2 * 6371 * np.arcsin(np.minimum(chord_distance(best_lats).min(axis=0) / 2, 1))
    )
    distances[(south > north) | (west > east)] = math.inf
    return int(ids[distances <= distances.min() + 0.001].min()), pytest.approx(
        distances.min(), abs=5e-4
    )


def _box(box_id, *bounds):
    return dict(
        zip(("box_id", "min_lat", "max_lat", "min_lng", "max_lng"), (box_id, *bounds))
    )


def _nearest(spark, make_table, points, boxes):
    df = spark.createDataFrame(
        [tuple(map(float, point)) for point in points],
        "latitude double, longitude double",
    )
    return collect_tuples(with_nearest_box(df, make_table("zone_boxes", boxes)))


def test_nearest_box_for_unresolved_points_matches_brute_force(spark, sample):
    boxes = read_input_rows(sample, "zone_boxes")
    zone_by_box_id = {box["box_id"]: box["timezone"] for box in boxes}
    unresolved = collect_tuples(
        timezone_lookup(spark, sample).filter("status = 'unresolved'"),
        "request_id",
        "latitude",
        "longitude",
    )
    actual = collect_tuples(
        nearest_zone_fallback(spark, sample),
        "request_id",
        "box_id",
        "distance_km",
        "timezone",
    )
    assert [row[:3] for row in actual] == [
        (key, *_reference_nearest_box(*point, boxes)) for key, *point in unresolved
    ]
    assert all(
        zone_by_box_id[box_id] == zone for _key, box_id, _distance, zone in actual
    )


@pytest.mark.parametrize("n_boxes", [1, 60])
def test_nearest_box_for_random_global_points_matches_brute_force(
    spark, make_table, n_boxes
):
    rng = Random(n_boxes)
    corners = [(rng.uniform(-90, 89), rng.uniform(-180, 179)) for _ in range(n_boxes)]
    sizes = [0, 0.5, 3, 40]
    boxes = [
        _box(box_id, lat, lat + rng.choice(sizes), lng, lng + rng.choice(sizes))
        for box_id, (lat, lng) in enumerate(corners)
    ]
    points = [
        (rng.uniform(-90, 90), rng.choice([-180, 180, 179.9, rng.uniform(-180, 180)]))
        for _ in range(400)
    ]
    points += [(90, 17), (-90, -100)]
    assert _nearest(spark, make_table, points, boxes) == [
        (*point, *_reference_nearest_box(*point, boxes)) for point in sorted(points)
    ]


def test_nearest_box_handles_antimeridian_poles_ties_and_empty_boxes(spark, make_table):
    boxes = [
        _box(1, 5, 4, 0, 1),
        _box(2, 91, 95, 0, 1),
        _box(3, -1, 1, -180, -179),
        _box(4, 89, 999, 10, 11),
    ]
    boxes += [
        _box(5, -1, 1, 1.000005, 2),
        _box(6, -1, 1, -2, -1),
        _box(7, -1, 1, -2, -1),
    ]
    degree_km = pytest.approx(6371 * math.pi / 180)
    expected = [
        (0, 0, 5, degree_km),
        (0, 179, 3, degree_km),
        (0, 179, 3, degree_km),
        (0.3, 180, 3, 0),
        (90, -120, 4, 0),
    ]
    assert _nearest(spark, make_table, [row[:2] for row in expected], boxes) == expected
    assert _nearest(spark, make_table, [(0, 0)], boxes[:2]) == [(0, 0, None, None)]


def test_candidate_boxes_prunes_most_point_box_pairs(spark, sample):
    points = spark.range(2_000).select(
        (col("id") % 181 - 90).alias("latitude"),
        (col("id") * 7 % 361 - 180).alias("longitude"),
    )
    boxes = read_table(spark, sample, "zone_boxes")
    assert candidate_boxes(points, boxes).count() < 0.01 * 2_000 * boxes.count()
