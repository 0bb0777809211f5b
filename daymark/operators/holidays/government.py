"""Merge holiday data from the national portal and state sources."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
    when,
)

from daymark.functions.columns import null_to_zero
from daymark.functions.keys import holiday_key, year_key
from daymark.functions.text import join_with_commas, slugify
from daymark.operators.holidays.items import with_derived_attributes
from daymark.operators.keyed import get_latest_per_key
from daymark.operators.tallies import sum_by_key
from daymark.sources.documents import STATE_CSV, fetch_failure_reason
from daymark.vocabulary import FEDERAL_COUNTRY


def prefer_state_rows(records: DataFrame) -> DataFrame:
    """Deduplicate holidays by calendar, date and slugified name.

    States are authoritative for their own holidays, so state rows take precedence over national ones.
    Remaining ties go to the row read last.
    """
    priority = [col("file_kind") == STATE_CSV, "file_id", "record_no"]
    records_with_slug = records.withColumn("_slug", slugify("holiday_name"))
    return get_latest_per_key(
        records_with_slug, ["calendar_id", "holiday_date", "_slug"], priority
    ).drop("_slug")


def government_items(
    unique_records: DataFrame, current_year: int, run_time: datetime
) -> DataFrame:
    """Convert the deduplicated records for the current and next year to items. Item keys omit the region."""
    attributes = {
        "pk": year_key(lit(FEDERAL_COUNTRY), "holiday_year"),
        "sk": holiday_key("holiday_date", "holiday_name"),
        "country": lit(FEDERAL_COUNTRY),
        "holiday_type": lit("public"),
        "is_fixed": lit(True),
        "regions": array("region_code"),
        "last_updated": lit(run_time),
    }
    return with_derived_attributes(
        unique_records.filter(
            col("holiday_year").isin(current_year, current_year + 1)
        ).withColumns(attributes)
    )


def build_source_report(sources: DataFrame, records: DataFrame) -> DataFrame:
    """Report each source's fetch failure or file-level error, if any, and its valid and skipped record counts."""
    is_record = col("record_no").isNotNull()
    counts = records.groupBy("file_id").agg(
        count_if(col("problem").isNull()).alias("row_count"),
        count_if(col("problem").isNotNull() & is_record).alias("skipped_records"),
        F.max(when(~is_record, col("problem"))).alias("file_problem"),
    )
    return (
        sources.select(
            "calendar_id",
            "file_id",
            "file_kind",
            "source_label",
            "url",
            fetch_failure_reason().alias("failure"),
        )
        .join(counts, "file_id", "left")
        .withColumns(
            {name: null_to_zero(name) for name in ("row_count", "skipped_records")}
        )
    )


def build_fetch_summary(
    source_report: DataFrame, unique_records: DataFrame, loaded_items: DataFrame
) -> DataFrame:
    """Summarize ``build_source_report`` output per calendar, adding unique and loaded counts and year and region coverage."""
    failure = col("failure")
    fetch_metrics = {
        "sources_ok": failure.isNull(),
        "sources_failed": failure.isNotNull(),
        "total_fetched": col("row_count"),
    }
    counts = sum_by_key(
        ["calendar_id"],
        (source_report, fetch_metrics),
        (unique_records, {"total_unique": True}),
        (loaded_items, {"loaded": True}),
    )
    coverage = loaded_items.groupBy("calendar_id").agg(
        join_with_commas(sort_array(collect_set("holiday_year"))).alias(
            "years_covered"
        ),
        join_with_commas(sort_array(collect_set("region_code"))).alias(
            "regions_covered"
        ),
    )
    return counts.join(coverage, "calendar_id", "left").fillna(
        "", ["years_covered", "regions_covered"]
    )
