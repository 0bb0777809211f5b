"""Validate raw feed records from publishers and transform them into items."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, year

from daymark.functions.columns import pushdown_barrier, first_failed_check
from daymark.functions.dates import parse_date
from daymark.functions.keys import holiday_key, year_key
from daymark.functions.places import sorted_or_nationwide
from daymark.operators.holidays.items import ITEM_KEY, with_derived_attributes
from daymark.operators.keyed import get_latest_per_key


def check_records(feed: DataFrame) -> DataFrame:
    """Parse each record's date and set ``problem`` to its first validation error, or null if it is valid."""
    required_columns = {
        "bad_date": "holiday_date",
        "no_name": "holiday_name",
        "no_country": "country",
    }
    first_error = first_failed_check(
        {
            error_code: col(name).isNotNull()
            for error_code, name in required_columns.items()
        }
    )
    return feed.withColumn(
        "holiday_date", pushdown_barrier(parse_date("date_text"))
    ).withColumn("problem", first_error)


def filter_valid_records(feed: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return the valid records dated within the inclusive year range."""
    is_valid_in_range = col("problem").isNull() & year("holiday_date").between(
        first_year, last_year
    )
    return (
        check_records(feed)
        .filter(is_valid_in_range)
        .drop("problem", "date_text", "note")
    )


def stage_holidays(records: DataFrame, processed_at: datetime) -> DataFrame:
    """Deduplicate records, then add the derived date and country attributes and ``processed_at``."""
    return with_derived_attributes(records.distinct()).withColumn(
        "processed_at", lit(processed_at)
    )


def with_item_keys(records: DataFrame) -> DataFrame:
    """Add key and lineage columns. Records without regions default to nationwide."""
    return records.withColumn("regions", sorted_or_nationwide("regions")).withColumns(
        {
            "pk": year_key("country", year("holiday_date")),
            "sk": holiday_key("holiday_date", "holiday_name", "regions"),
            "data_source": col("publisher"),
            "last_updated": col("published_at"),
        }
    )


def get_latest_items(records: DataFrame) -> DataFrame:
    """Return one item per key from the most recently published record, breaking ties by latest arrival."""
    attribute_columns = [
        "holiday_date",
        "holiday_name",
        "holiday_type",
        "country",
        "is_fixed",
        "regions",
        "data_source",
    ]
    keyed_records = with_item_keys(records).select(
        *ITEM_KEY, *attribute_columns, "last_updated", "record_id"
    )
    return with_derived_attributes(
        get_latest_per_key(keyed_records, ITEM_KEY, ["last_updated", "record_id"])
    )
