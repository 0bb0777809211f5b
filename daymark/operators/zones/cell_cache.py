"""Simulate a TTL cache of coordinate lookups, keyed by grid cell.

A request that finds no unexpired entry is a cache *miss* and populates the cache. Each miss depends on
the previous one, so a cell's misses form a chain with at most one miss per TTL. The chains are built
first; each request then looks up the miss that populated its entry.

Time is divided into *periods* of one TTL, and each period into buckets called *phases*. An entry expires one period
later, in the same phase it was written in. The next miss is therefore either in that phase or the first request of
a later one. This lets each phase compute its chain segments independently, even for a heavily skewed cell.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from daymark.functions.columns import floor_divide, null_to_false
from daymark.functions.instants import to_micros
from daymark.operators.joins import lookup_join
from daymark.session import materialize

CELLS_PER_DEGREE = 100
CACHE_TTL = timedelta(days=30)

CELL_KEY = ["lat_cell", "lng_cell"]

# To handle skew, a hot cell is split into this many buckets, yielding at most this many small rows per period.
PHASES = 16_384


def grid_cell(degrees: Column) -> Column:
    """Convert a coordinate to hundredths of a degree, rounding ties toward positive infinity."""
    return floor(degrees * CELLS_PER_DEGREE + 0.5).cast("int")


def _is_cache_expired(request: Column, misses: Column, ttl_micros: int) -> Column:
    """Return whether the entry written by the last miss has expired at the time of the request."""
    return request["at"] >= element_at(misses, -1)["at"] + ttl_micros


def _stretches(requests: Column, ttl_micros: int) -> Column:
    """Build candidate chain segments from one phase's sorted requests, assuming each period's first is a miss."""

    def period(request: Column) -> Column:
        return floor_divide(request["at"], ttl_micros)

    def append_miss(misses: Column, request: Column) -> Column:
        is_next_miss = _is_cache_expired(request, misses, ttl_micros) & (
            period(request) == period(element_at(misses, -1)) + 1
        )
        return when(is_next_miss, concat(misses, array(request))).otherwise(misses)

    segment_starts = F.filter(
        requests,
        lambda request, i: ~null_to_false(
            period(request) == period(get(requests, i - 1))
        ),
    )
    return transform(
        segment_starts, lambda start: aggregate(requests, array(start), append_miss)
    )


def _build_miss_chains(
    requests: DataFrame, ttl_micros: int, num_phases: int
) -> DataFrame:
    """Build each cell's ``_misses`` by repeatedly appending the earliest segment that starts once the cache expires."""

    def append_segment(misses: Column, segment: Column) -> Column:
        return when(
            _is_cache_expired(segment[0], misses, ttl_micros), concat(misses, segment)
        ).otherwise(misses)

    phase = floor_divide(
        pmod("_request.at", lit(ttl_micros)), math.ceil(ttl_micros / num_phases)
    )
    return (
        requests.groupBy(*CELL_KEY, "_request.at")
        .agg(F.min("_request").alias("_request"))
        .groupBy(*CELL_KEY, phase.alias("_phase"))
        .agg(sort_array(collect_list("_request")).alias("_requests"))
        .select(
            *CELL_KEY,
            explode(_stretches(col("_requests"), ttl_micros)).alias("_stretch"),
        )
        .groupBy(CELL_KEY)
        .agg(sort_array(collect_list("_stretch")).alias("_stretches"))
        .select(
            *CELL_KEY,
            aggregate("_stretches", col("_stretches")[0], append_segment).alias(
                "_misses"
            ),
        )
    )


def simulate_cell_cache(
    points: DataFrame, ttl: timedelta = CACHE_TTL, num_phases: int = PHASES
) -> DataFrame:
    """Match each resolved request to the miss that serves it, and flag whether the cached zone differs from its own.

    ``num_phases`` does not affect the results.
    """
    if ttl <= timedelta(0):
        raise ValueError("Answers must live for some time.")
    request = col("_request")
    requests = materialize(
        points.select(
            grid_cell(col("latitude")).alias("lat_cell"),
            grid_cell(col("longitude")).alias("lng_cell"),
            struct(unix_micros("ts").alias("at"), "request_id", "timezone").alias(
                "_request"
            ),
        ),
        "cell-requests",
    )
    miss = col("_miss")
    return (
        lookup_join(
            requests, _build_miss_chains(requests, to_micros(ttl), num_phases), CELL_KEY
        )
        .withColumn(
            "_miss",
            array_max(F.filter("_misses", lambda candidate: candidate <= request)),
        )
        .select(
            request["request_id"].alias("request_id"),
            *CELL_KEY,
            (miss != request).alias("cache_hit"),
            miss["request_id"].alias("answered_by"),
            miss["timezone"].alias("timezone"),
            (miss["timezone"] != request["timezone"]).alias("differs"),
        )
    )
