"""Resolve coordinates to time zones and local times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from daymark.functions.columns import pushdown_barrier, alias_columns
from daymark.functions.instants import to_local_timestamp
from daymark.operators.joins import BROADCAST_ROWS, lookup_join
from daymark.operators.zones.offsets import with_offsets, build_zone_lookup

# Default zone for points outside every bounding box.
FALLBACK_ZONE = {"timezone": "UTC", "offset_text": "+00:00", "dst": False}

TILE_DEGREES = 2
_TILE_KEY = ["_lat_tile", "_lng_tile"]


def _tile(degrees: Column) -> Column:
    return floor(degrees / TILE_DEGREES)


def _explode_boxes_by_tile(boxes: DataFrame) -> DataFrame:
    """Return one row per box and intersecting tile, with the box as a struct that sorts by ``box_id``."""
    tiled_boxes = boxes.withColumn(
        "_box", struct("box_id", *(name for name in boxes.columns if name != "box_id"))
    )
    for axis, limit in (("lat", 90), ("lng", 180)):
        low = greatest(f"min_{axis}", lit(-limit))
        high = least(f"max_{axis}", lit(limit))
        tiled_boxes = tiled_boxes.filter(low <= high).withColumn(
            f"_{axis}_tile", explode(sequence(_tile(low), _tile(high)))
        )
    return tiled_boxes.select(*_TILE_KEY, "_box")


def _contains_point(box: Column) -> Column:
    in_latitude_range = col("latitude").between(box["min_lat"], box["max_lat"])
    return in_latitude_range & col("longitude").between(box["min_lng"], box["max_lng"])


def with_first_box(
    points: DataFrame, boxes: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add the first ``box`` that contains each point, or null. The rows of ``points`` must be distinct.

    Boxes are indexed by tile, so each point is tested only against nearby boxes. If the index is small
    enough, it is broadcast with a sorted array of boxes per tile, which avoids shuffling the points.
    A larger index is joined on the tile key, and the first match is selected by aggregation.
    """
    tile_index = _explode_boxes_by_tile(boxes)
    tiled_points = points.withColumns(
        dict(zip(_TILE_KEY, (_tile(col("latitude")), _tile(col("longitude")))))
    )
    if tile_index.count() <= broadcast_rows:
        boxes_by_tile = tile_index.groupBy(_TILE_KEY).agg(
            sort_array(collect_list("_box")).alias("_boxes")
        )
        first_box = pushdown_barrier(get(F.filter("_boxes", _contains_point), 0))
        return tiled_points.join(broadcast(boxes_by_tile), _TILE_KEY, "left").select(
            *points.columns, first_box.alias("box")
        )
    first_box = F.min(when(_contains_point(col("_box")), col("_box")))
    return (
        lookup_join(tiled_points, tile_index.hint("merge"), _TILE_KEY)
        .groupBy(points.columns)
        .agg(first_box.alias("box"))
    )


def resolve_points(
    requests: DataFrame, boxes: DataFrame, use_fallback: bool = True
) -> DataFrame:
    """Add a ``status`` and time zone to validated point requests.

    A point outside every box is ``unresolved`` and gets the fallback zone if ``use_fallback`` is set.
    """
    box = col("box")
    can_fall_back = col("error_code").isNull() & lit(use_fallback)
    result_columns = {
        "status": coalesce(
            "error_code", when(box.isNull(), "unresolved").otherwise("resolved")
        ),
        "box_id": box["box_id"],
        **{
            name: coalesce(box[name], when(can_fall_back, value))
            for name, value in FALLBACK_ZONE.items()
        },
    }
    return (
        with_first_box(requests, boxes)
        .select(*requests.columns, *alias_columns(result_columns))
        .drop("error_code")
    )


def with_local_time(points: DataFrame) -> DataFrame:
    """Return the resolved points with their actual offsets and ``local_time`` at ``ts`` (null for unknown zones)."""
    zones = build_zone_lookup(points.sparkSession).select("timezone", "rules_id")
    resolved = points.filter(col("box_id").isNotNull()).join(zones, "timezone", "left")
    return with_offsets(resolved, col("ts")).withColumn(
        "local_time", to_local_timestamp("ts", col("utc_offset"))
    )
