"""Exact nearest-box spatial join on the sphere, comparing each point with only a few candidate boxes.

Every point in a grid cell lies within the cell's *radius* of its centre. By the triangle inequality, the point's
nearest box is no further from that centre than the centre's own nearest box plus twice the radius. Candidates are
pruned by this bound on a coarse grid first, and each finer cell considers only its parent's candidates. Cells without
points are skipped. All distances are great-circle distances, so the antimeridian and poles need no special handling.

The points themselves are joined only to the finest grid, in a single equi-join, however far they are from any box.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
)

from daymark.functions.columns import (
    pushdown_barrier,
    let,
    alias_columns,
    truncating_divide,
)
from daymark.functions.sphere import EARTH_RADIUS_KM, distance_to_box, longitude_gap
from daymark.operators.joins import broadcast_if_small, lookup_join
from daymark.session import materialize

# Boxes within this tolerance of the minimum distance are treated as tied.
TIE_KM = 0.001

# Number of subdivisions per axis from one grid level to the next.
_SUBDIVISION_FACTOR = 4
# Cell size at each grid level. The finest grid has 32,768 cells, so a table of cells can always be broadcast.
_CELL_SIZES_DEGREES = tuple(22.5 / _SUBDIVISION_FACTOR**level for level in range(3))

_CELL_KEY = ["_row", "_column"]
_COORDINATE_LIMITS = {"lat": 90, "lng": 180}
_BOUND_COLUMNS = [
    f"{bound}_{axis}" for axis in _COORDINATE_LIMITS for bound in ("min", "max")
]


def _cell_columns(cell_size: float) -> dict[str, Column]:
    """Return a point's cell key columns. The north pole and longitude 180 are clamped to the last row and column."""
    axes = zip(_CELL_KEY, ("latitude", "longitude"), _COORDINATE_LIMITS.values())
    return {
        name: least(
            floor((col(axis) + limit) / cell_size),
            lit(round(2 * limit / cell_size) - 1),
        )
        for name, axis, limit in axes
    }


def _deduplicate_boxes(boxes: DataFrame) -> DataFrame:
    """Clip boxes to valid coordinates and deduplicate by bounds, keeping the ``_box`` with the lowest ID."""
    for axis, limit in _COORDINATE_LIMITS.items():
        min_col, max_col = f"min_{axis}", f"max_{axis}"
        clipped_bounds = {
            min_col: greatest(min_col, lit(-limit)),
            max_col: least(max_col, lit(limit)),
        }
        boxes = boxes.withColumns(clipped_bounds).filter(col(min_col) <= col(max_col))
    unique_boxes = boxes.groupBy(_BOUND_COLUMNS).agg(F.min("box_id").alias("box_id"))
    return unique_boxes.select(struct("box_id", *_BOUND_COLUMNS).alias("_box"))


def _prune_candidates(
    candidates: DataFrame, occupied_cells: DataFrame, cell_size: float
) -> DataFrame:
    """Keep the candidate boxes within the distance bound of each occupied cell at one grid level."""
    centre_lat, centre_lng = (
        (col(name) + 0.5) * cell_size - limit
        for name, limit in zip(_CELL_KEY, _COORDINATE_LIMITS.values())
    )
    cells = occupied_cells.select(
        *(
            truncating_divide(
                col(name), round(cell_size / _CELL_SIZES_DEGREES[-1])
            ).alias(name)
            for name in _CELL_KEY
        )
    ).distinct()
    distances = materialize(
        candidates.join(broadcast(cells), _CELL_KEY)
        .withColumn("_gap", longitude_gap(centre_lng, col("_box")))
        .select(
            *_CELL_KEY,
            "_box",
            distance_to_box(centre_lat, col("_gap"), col("_box")).alias("_distance"),
        ),
        "cell-distances",
    )
    # A degree of longitude is never longer than one of latitude, so half the diagonal at the equator is an upper bound.
    cell_radius_km = EARTH_RADIUS_KM * math.radians(cell_size) / math.sqrt(2)
    distance_bounds = distances.groupBy(_CELL_KEY).agg(
        (F.min("_distance") + 2 * (cell_radius_km + TIE_KM)).alias("_outer")
    )
    return (
        distances.join(broadcast(distance_bounds), _CELL_KEY)
        .filter("_distance <= _outer")
        .select(*_CELL_KEY, "_box")
    )


def candidate_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return, for each occupied cell of the finest grid, the boxes that could be nearest to a location in it."""
    occupied_cells = materialize(
        points.select(
            *alias_columns(_cell_columns(_CELL_SIZES_DEGREES[-1]))
        ).distinct(),
        "occupied-cells",
    )
    candidates = _deduplicate_boxes(boxes).withColumns(
        dict.fromkeys(_CELL_KEY, lit(0).cast("bigint"))
    )
    split_factors = [
        round(2 * limit / _CELL_SIZES_DEGREES[0])
        for limit in _COORDINATE_LIMITS.values()
    ]
    for cell_size in _CELL_SIZES_DEGREES:
        for name, factor in zip(_CELL_KEY, split_factors):
            first_child = col(name) * factor
            candidates = candidates.withColumn(
                name, explode(sequence(first_child, first_child + factor - 1))
            )
        candidates = _prune_candidates(candidates, occupied_cells, cell_size)
        split_factors = [_SUBDIVISION_FACTOR, _SUBDIVISION_FACTOR]
    return materialize(candidates, "candidate-boxes")


def with_nearest_box(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add the nearest box's ``box_id`` and ``distance_km`` to points with a valid ``latitude`` and ``longitude``.

    Ties within ``TIE_KM`` go to the lowest ``box_id``. The distance is 0 for a point inside a box or on its boundary.
    Boxes that cover no valid coordinate are ignored; if no boxes remain, both columns are null.
    """

    def compute_distance(box: Column) -> Column:
        distance = let(
            longitude_gap(col("longitude"), box),
            lambda gap: distance_to_box(col("latitude"), gap, box),
        )
        return struct(box["box_id"].alias("box_id"), distance.alias("distance"))

    def select_nearest(box_distances: Column) -> Column:
        min_distance = array_min(box_distances["distance"])
        tied_boxes = let(
            min_distance,
            lambda minimum: F.filter(
                box_distances, lambda box: box["distance"] <= minimum + TIE_KM
            ),
        )
        return struct(
            array_min(tied_boxes["box_id"]).alias("box_id"),
            min_distance.alias("distance_km"),
        )

    candidates = candidate_boxes(points, boxes)
    boxes_by_cell = candidates.groupBy(_CELL_KEY).agg(
        collect_list("_box").alias("_boxes")
    )
    return (
        lookup_join(
            points.withColumns(_cell_columns(_CELL_SIZES_DEGREES[-1])),
            broadcast_if_small(boxes_by_cell, candidates.count()),
            _CELL_KEY,
        )
        .withColumn(
            "_nearest",
            pushdown_barrier(
                let(transform("_boxes", compute_distance), select_nearest)
            ),
        )
        .select(
            *(name for name in points.columns if name not in ("box_id", "distance_km")),
            "_nearest.*",
        )
    )
