"""Find UTC offset transitions and convert local times to UTC instants.

Spark converts a local time to a single instant even if it is ambiguous or nonexistent. This module instead builds
a table of transitions and as-of joins each local time to the latest transition that starts at or before it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    make_date,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    when,
)

from daymark.functions.columns import bit_mask, first_match, alias_columns
from daymark.functions.instants import (
    DAY,
    MICROS_PER_SECOND,
    to_local_timestamp,
    local_epoch_micros,
)
from daymark.operators.joins import as_of_join
from daymark.operators.zones.offsets import utc_offset, build_zone_lookup
from daymark.session import materialize

_ZONE_YEAR_KEY = ["rules_id", "_year"]

# Each year's timeline extends this many days into the adjacent years, more than any offset or offset change.
_MARGIN_DAYS = 3


def _offset_at(epoch_seconds: Column) -> Column:
    return utc_offset(timestamp_seconds(epoch_seconds))


def _year_start_seconds(year: Column) -> Column:
    return unix_date(make_date(year, lit(1), lit(1))).cast("bigint") * DAY


def _build_offset_timeline(zone_years: DataFrame) -> DataFrame:
    """Return each transition's epoch ``second`` and the offsets ``before`` and ``after`` it, per zone and year.

    The first row is not a transition; it only holds the initial offset. Offsets are sampled daily, and a binary search
    finds the exact second on days with a change. This relies on no zone having changed twice within a day.
    """
    first_day = _year_start_seconds(col("_year")) - _MARGIN_DAYS * DAY
    last_day = _year_start_seconds(col("_year") + 1) + _MARGIN_DAYS * DAY
    day, offset_before = col("day"), col("before")

    def binary_search_step(lower_bound: Column, bit_position: Column) -> Column:
        candidate = least(lower_bound + bit_mask(bit_position), day + DAY - 1)
        return when(_offset_at(candidate) == offset_before, candidate).otherwise(
            lower_bound
        )

    last_unchanged = aggregate(
        sequence(lit(DAY.bit_length() - 1), lit(0)), day, binary_search_step
    )
    return (
        zone_years.withColumn(
            "day", explode(sequence(first_day, last_day, lit(DAY).cast("bigint")))
        )
        .withColumns({"before": _offset_at(day), "after": _offset_at(day + DAY)})
        .filter((day == first_day) | (offset_before != col("after")))
        .select(
            *_ZONE_YEAR_KEY, (last_unchanged + 1).alias("second"), "before", "after"
        )
    )


def _with_rules_id(df: DataFrame) -> DataFrame:
    return df.join(
        build_zone_lookup(df.sparkSession).select("timezone", "rules_id"),
        "timezone",
        "left",
    )


def find_offset_transitions(
    zones: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return all offset transitions in the given UTC years for each distinct known ``timezone``.

    Each row has the transition instant, and the offsets and local times before and after it.
    """
    years = explode(sequence(lit(first_year), lit(last_year)))
    known_zones = _with_rules_id(zones.select("timezone").distinct()).filter(
        isnotnull("rules_id")
    )
    epoch_seconds = col("second")
    instant = timestamp_seconds("second")
    result_columns = {
        "transition_at": instant,
        "offset_before": col("before"),
        "offset_after": col("after"),
        "clock_before": to_local_timestamp(instant, col("before")).cast("string"),
        "clock_after": to_local_timestamp(instant, col("after")).cast("string"),
    }
    return (
        _build_offset_timeline(
            known_zones.select("rules_id").distinct().withColumn("_year", years)
        )
        .filter(
            (epoch_seconds >= _year_start_seconds(col("_year")))
            & (epoch_seconds < _year_start_seconds(col("_year") + 1))
        )
        .join(known_zones, "rules_id")
        .select("timezone", *alias_columns(result_columns))
    )


def to_instants(local_times: DataFrame) -> DataFrame:
    """Convert each row's ``local_time`` in its ``timezone`` to the matching UTC instants.

    ``local_time`` is a ``timestamp_ntz`` or its string form, in years 1 to 9999. Adds a ``status`` (unique, repeated,
    skipped, unknown_zone or bad_time); the ``earliest_utc`` and ``latest_utc`` matching instants, if any; and, for a
    repeated or skipped time, the ``transition_at`` that caused the overlap or gap.

    Transitions are computed only for the zone-year pairs in the input. The input is not shuffled unless there are
    hundreds of thousands of such pairs.
    """
    parsed_time = col("local_time").try_cast("timestamp_ntz")
    zoned_times = _with_rules_id(local_times).withColumn(
        "_shown", when(F.year(parsed_time).between(1, 9_999), parsed_time)
    )
    zoned_times = zoned_times.withColumns(
        {"_year": F.year("_shown"), "_local": local_epoch_micros("_shown")}
    )
    zone_years = materialize(
        zoned_times.select(_ZONE_YEAR_KEY).dropna().distinct(), "zone-years"
    )
    transition_at, offset_before, offset_after = (
        col(name).cast("bigint") * MICROS_PER_SECOND
        for name in ("second", "before", "after")
    )
    # A transition skips or repeats the local times in [start, end).
    bounds = {
        "start": transition_at + least(offset_before, offset_after),
        "end": transition_at + greatest(offset_before, offset_after),
    }
    timeline = _build_offset_timeline(zone_years).select(
        *_ZONE_YEAR_KEY,
        *alias_columns(
            bounds
            | {"at": transition_at, "before": offset_before, "after": offset_after}
        ),
    )

    local_micros = col("_local")
    transition = col("_change")
    in_transition = local_micros < transition["end"]
    is_skipped = in_transition & (transition["after"] > transition["before"])
    status_conditions = {
        "unknown_zone": isnull("rules_id"),
        "bad_time": isnull("_shown"),
        "skipped": is_skipped,
        "repeated": in_transition,
    }
    instants = {
        "earliest_utc": when(
            ~is_skipped,
            local_micros
            - when(in_transition, transition["before"]).otherwise(transition["after"]),
        ),
        "latest_utc": when(~is_skipped, local_micros - transition["after"]),
        "transition_at": when(in_transition, transition["at"]),
    }
    result_columns = {
        name: timestamp_micros(micros) for name, micros in instants.items()
    }
    status = first_match(
        ((condition, name) for name, condition in status_conditions.items()), "unique"
    )
    joined = as_of_join(
        zoned_times, timeline, _ZONE_YEAR_KEY, "_local", "start", "_change"
    )
    passthrough_columns = (
        name for name in local_times.columns if name not in ("status", *result_columns)
    )
    return joined.select(
        *passthrough_columns, status.alias("status"), *alias_columns(result_columns)
    )
