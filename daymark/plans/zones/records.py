"""Search, audit and seed time zone records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daymark.operators.keyed import upsert
from daymark.operators.zones.records import (
    ZONE_KEY,
    ZONE_STORE,
    audit_offsets,
    search_records,
    build_seed_items,
)
from daymark.operators.zones.transitions import find_offset_transitions
from daymark.plans.runs import REPORTING_TIME, Run, YearRange, get_served_years
from daymark.sources.tables import read_table


def timezone_search(spark: SparkSession, source: str) -> DataFrame:
    """Return the zone records matching each search by zone, country or city, with the UTC offset at request time."""
    return search_records(
        read_table(spark, source, "api_requests"),
        read_table(spark, source, "zone_feed"),
    )


def zone_offset_audit(
    spark: SparkSession, source: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Check whether each published offset matches its zone's standard or DST offset in the ``as_of`` year."""
    return audit_offsets(read_table(spark, source, "zone_feed"), as_of.year)


def zone_seed_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Seed ``zone_store`` using only the published offsets, and return the updated table."""
    run = Run.start(
        spark,
        "zone_seed_load",
        source,
        output,
        run_time,
        reads=["zone_feed", ZONE_STORE],
    )
    items = build_seed_items(run.read("zone_feed"))
    return run.write(
        ZONE_STORE, upsert(run.current(ZONE_STORE), items, ZONE_KEY)
    ).select(items.columns)


def zone_clock_changes(
    spark: SparkSession,
    source: str,
    as_of: datetime = REPORTING_TIME,
    years: YearRange | None = None,
) -> DataFrame:
    """List offset transitions in ``years`` (default: served years) for every zone in the feed or bounding boxes."""
    feed_zones, box_zones = (
        read_table(spark, source, table).select("timezone")
        for table in ("zone_feed", "zone_boxes")
    )
    return find_offset_transitions(
        feed_zones.union(box_zones), *(years or get_served_years(as_of))
    )
