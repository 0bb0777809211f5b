"""Time zone lookups by coordinate, and conversion of local times to UTC."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.operators.calendars.business_days import next_business_day
from daymark.operators.holidays.items import STORE
from daymark.operators.joins import lookup_join
from daymark.operators.requests import validate_point_requests
from daymark.operators.zones.cell_cache import simulate_cell_cache
from daymark.operators.zones.coordinates import (
    FALLBACK_ZONE,
    resolve_points,
    with_local_time,
)
from daymark.operators.zones.nearest import with_nearest_box
from daymark.operators.zones.transitions import to_instants
from daymark.session import materialize
from daymark.sources.outputs import OutputTable
from daymark.sources.tables import read_table


def _resolve_point_requests(
    spark: SparkSession, source: str, fallback: bool = True
) -> DataFrame:
    requests = validate_point_requests(read_table(spark, source, "api_requests"))
    return resolve_points(requests, read_table(spark, source, "zone_boxes"), fallback)


def timezone_lookup(
    spark: SparkSession, source: str, fallback: bool = True
) -> DataFrame:
    """Resolve each point to the time zone of the first bounding box containing it, or else the fallback or an error."""
    return _resolve_point_requests(spark, source, fallback).select(
        "request_id",
        "status",
        "latitude",
        "longitude",
        "box_id",
        "timezone",
        "offset_text",
        "dst",
    )


def timezone_cell_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Simulate caching each grid cell's first lookup for 30 days, and flag points that get the wrong time zone."""
    return simulate_cell_cache(
        _resolve_point_requests(spark, source).filter(col("latitude").isNotNull())
    )


def local_time_at_point(spark: SparkSession, source: str) -> DataFrame:
    """Return the actual UTC offset, DST status and local time for each resolved point at request time."""
    return with_local_time(_resolve_point_requests(spark, source)).select(
        "request_id",
        "timezone",
        "utc_offset",
        "dst_offset",
        "is_dst_active",
        col("local_time").cast("string"),
    )


def local_next_business_day(spark: SparkSession, source: str) -> DataFrame:
    """Return each resolved point's local date, whether it is a business day there, and the next business day."""
    local_times = with_local_time(_resolve_point_requests(spark, source)).dropna(
        subset=["rules_id", "country"]
    )
    local_dates = local_times.select(
        "request_id",
        "calendar_id",
        "country",
        "region_code",
        col("local_time").cast("date").alias("local_date"),
    )
    results = next_business_day(
        local_dates, read_table(spark, source, STORE), "local_date"
    )
    return results.select(
        "request_id", "local_date", "is_business_day", "next_business_day"
    )


def nearest_zone_fallback(spark: SparkSession, source: str) -> DataFrame:
    """Return the nearest bounding box's time zone and great-circle distance for each valid point outside all boxes."""
    boxes = read_table(spark, source, "zone_boxes")
    point_columns = ["request_id", "latitude", "longitude"]
    unresolved_points = materialize(
        _resolve_point_requests(spark, source)
        .filter("status = 'unresolved'")
        .select(point_columns),
        "unresolved-points",
    )
    resolved_points = lookup_join(
        with_nearest_box(unresolved_points, boxes),
        boxes.select("box_id", *FALLBACK_ZONE),
        ["box_id"],
    )
    return resolved_points.select(
        *point_columns, "box_id", *FALLBACK_ZONE, "distance_km"
    )


def convert_local_times(
    spark: SparkSession, output: str, local_times: DataFrame
) -> DataFrame:
    """Convert each ``timezone`` and ``local_time`` to UTC, and write the results as the latest ``utc_instants``.

    Flags nonexistent and ambiguous times at offset transitions, as well as unknown zones and unparseable timestamps.
    """
    return OutputTable(spark, f"{output}/utc_instants").write(
        to_instants(local_times), uuid.uuid4().hex
    )
