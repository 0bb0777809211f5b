"""IANA time zones and their UTC offsets.

Spark fails on unknown zone names, yet accepts bare offsets that are not zones. Zone names from input data
are therefore first joined to a lookup table of the few hundred valid zones, and only the resulting
``rules_id`` is passed to Spark's time functions.
"""

from datetime import datetime
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_utc_timestamp,
    inline,
    least,
    lit,
    make_date,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

from daymark.functions.columns import literal_struct_array
from daymark.functions.instants import DAY, to_utc_date
from daymark.operators.joins import broadcast_if_small

# IANA names missing from Java, each mapped to a zone with the same rules.
_NAMES_UNKNOWN_TO_JAVA = {
    "EST": "America/Panama",
    "Factory": "Etc/UTC",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}
_DEPRECATED_ZONE_PREFIX = "SystemV/"


def _get_rules_ids(spark: SparkSession) -> dict[str, str]:
    java = spark._jvm.java
    names = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    return {
        **_NAMES_UNKNOWN_TO_JAVA,
        **{
            name: name
            for name in sorted(names)
            if not name.startswith(_DEPRECATED_ZONE_PREFIX)
        },
    }


def _get_abbreviation(zone: str, as_of: datetime) -> str | None:
    try:
        return as_of.astimezone(ZoneInfo(zone)).tzname()
    except ZoneInfoNotFoundError:
        return None


def build_zone_lookup(
    spark: SparkSession, abbreviated_at: datetime | None = None
) -> DataFrame:
    """Build a lookup table of all IANA zones and links: ``timezone``, ``rules_id`` and optional ``timezone_abbr``."""
    zones = [
        {
            "timezone": name,
            "rules_id": rules_id,
            "timezone_abbr": abbreviated_at and _get_abbreviation(name, abbreviated_at),
        }
        for name, rules_id in _get_rules_ids(spark).items()
    ]
    rows = inline(
        literal_struct_array(
            zones, "timezone: string, rules_id: string, timezone_abbr: string"
        )
    )
    return broadcast_if_small(spark.range(1, numPartitions=1).select(rows), len(zones))


def utc_offset(instant: Column) -> Column:
    """Return the UTC offset in seconds for the row's ``rules_id`` at the given instant."""
    return (
        unix_seconds(from_utc_timestamp(instant, col("rules_id")))
        - unix_seconds(instant)
    ).cast("int")


def seasonal_offsets(year: Column) -> list[Column]:
    """Return the UTC offsets on 1 January and 1 July, covering winter and summer in either hemisphere."""
    epoch_days = (
        unix_date(make_date(year, lit(month), lit(1))).cast("bigint")
        for month in (1, 7)
    )
    return [utc_offset(timestamp_seconds(day * DAY)) for day in epoch_days]


def with_offsets(zones: DataFrame, instant: Column) -> DataFrame:
    """Add the UTC offset at the given instant, its DST component, and whether DST is active."""
    standard_offset = least(*seasonal_offsets(F.year(to_utc_date(instant))))
    return (
        zones.withColumn("utc_offset", utc_offset(instant))
        .withColumn("dst_offset", col("utc_offset") - standard_offset)
        .withColumn("is_dst_active", col("dst_offset") > 0)
    )
