"""Quality gates and verification reports for the holiday table. None of them modifies the table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.operators.holidays import deduplication, history, inventory, quality
from daymark.operators.holidays.items import STORE
from daymark.plans.runs import REPORTING_TIME, Run, get_served_years
from daymark.session import run_in_parallel
from daymark.sources.tables import read_table
from daymark.vocabulary import FEDERAL_COUNTRY

ISSUES_METRIC = "DataQualityIssues"
QUALITY_METRICS = {
    "totalRecords": ("total_records", "Count"),
    **{dimension: (dimension, "Percent") for dimension in quality.DIMENSION_WEIGHTS},
}


def score_and_publish(run: Run, store: DataFrame, threshold: int) -> DataFrame:
    """Score a table, log the scores to ``quality_scores`` and publish each dimension as a metric."""
    scores = run.record("quality_scores", quality.score_dimensions(store, threshold))
    run.publish_metrics(scores, QUALITY_METRICS)
    return scores


def validate_and_publish(run: Run, store: DataFrame) -> DataFrame:
    """Validate a table, log the report to ``daily_validations``, publish issue counts and alert on failures."""
    report = run.record("daily_validations", quality.validate_items(store))
    run_in_parallel(
        lambda: run.publish_metrics(report, {ISSUES_METRIC: ("issues_found", "Count")}),
        lambda: run.notify(report.filter(~col("passed")), "quality_alert"),
    )
    return report


def store_quality_gate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    threshold: int = quality.WEEKLY_THRESHOLD,
) -> DataFrame:
    """Score each calendar on five quality dimensions, publish the scores, and recommend approval or review."""
    run = Run.start(
        spark, "store_quality_gate", source, output, run_time, threshold, reads=[STORE]
    )
    return score_and_publish(run, run.current(STORE), threshold)


def unified_quality_gate(
    spark: SparkSession, source: str, threshold: int = quality.MONTHLY_THRESHOLD
) -> DataFrame:
    """Score each calendar on completeness and on how well its national holidays are consolidated."""
    return quality.score_consolidation(read_table(spark, source, STORE), threshold)


def daily_store_validation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Check every item for incorrect region casing and missing lineage, and log an alert per affected calendar."""
    run = Run.start(
        spark, "daily_store_validation", source, output, run_time, reads=[STORE]
    )
    return validate_and_publish(run, run.current(STORE))


def store_spot_sample(
    spark: SparkSession, source: str, size: int = inventory.SAMPLE_SIZE
) -> DataFrame:
    """Return a bounded, deterministic sample of each calendar's items for manual review."""
    return inventory.sample_first_items(read_table(spark, source, STORE), size)


def duplicate_holiday_check(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate holidays with the same date and name."""
    return deduplication.find_duplicates(read_table(spark, source, STORE))


def holiday_history_check(spark: SparkSession, source: str) -> DataFrame:
    """Find holidays that were added or removed, or whose date or regions changed, year over year."""
    return history.compare_with_previous_years(read_table(spark, source, STORE))


def load_verification(
    spark: SparkSession,
    source: str,
    country: str = FEDERAL_COUNTRY,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Count each calendar's national and state holidays in the served years, and report their coverage."""
    return inventory.verify_load(
        read_table(spark, source, STORE), country, *get_served_years(as_of)
    )


def region_holiday_distribution(spark: SparkSession, source: str) -> DataFrame:
    """List nationwide and region-specific holidays per country and year."""
    return inventory.compute_region_distribution(read_table(spark, source, STORE))


def holidays_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Build the year index: each calendar's holidays across all countries, numbered in date order."""
    return inventory.build_year_index(read_table(spark, source, STORE))
