"""Cleanup jobs for the Australian holidays: full cleanup, dry runs, audit report and quick repair."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.functions.text import join_with_commas
from daymark.operators.holidays import cleanup
from daymark.operators.holidays.items import ITEM_KEY, STORE
from daymark.operators.keyed import Edits, compute_change_feed
from daymark.plans.runs import REPORTING_TIME, Run
from daymark.session import run_in_parallel, materialize
from daymark.sources.tables import read_table

CLEANUP_METRICS = {
    "HolidaysScanned": ("total_records", "Count"),
    "CaseInconsistenciesFixed": ("case_fixes", "Count"),
    "HolidaysConsolidated": ("holidays_consolidated", "Count"),
    "MetadataAdded": ("metadata_added", "Count"),
}


def _plan_national_merges(run: Run, store: DataFrame) -> DataFrame:
    return run.record(
        "cleanup_folds", cleanup.plan_national_consolidation(store, run.time)
    )


def clean_store(
    run: Run, store: DataFrame, merge_plan: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Apply all repairs, computing ``merge_plan`` if omitted, and return the changed items and the updated table."""
    merge_plan = _plan_national_merges(run, store) if merge_plan is None else merge_plan
    changed_items = run.record(
        "cleaned_items",
        cleanup.filter_changed_by_cleanup(
            cleanup.clean(store, merge_plan, run.time), run.time
        ),
    )
    return changed_items, run.edit_store(
        store, cleanup.build_cleanup_edits(store, merge_plan, changed_items)
    )


def store_cleanup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    dry_run: bool = False,
) -> DataFrame:
    """Fix region casing, merge per-state duplicates of national holidays, and backfill missing lineage.

    The issues and the merge plan are logged first; a dry run stops there. Otherwise the changed items are logged
    to ``cleaned_items`` and upserted into ``holiday_store``, then the audit report is appended to ``cleanup_audit``
    and its counts to ``metrics``. Returns the resulting table.
    """
    run = Run.start(spark, "store_cleanup", source, output, run_time, reads=[STORE])
    result = store = run.current(STORE)
    analysis_run = run.step("dry_run") if dry_run else run
    merge_plan, _ = run_in_parallel(
        lambda: _plan_national_merges(analysis_run, store),
        lambda: analysis_run.record("cleanup_issues", cleanup.list_issues(store)),
    )
    if not dry_run:
        changed_items, result = clean_store(run, store, merge_plan)
        report = run.record(
            "cleanup_audit",
            cleanup.build_audit_report(store, merge_plan, changed_items, result),
        )
        run.publish_metrics(report, CLEANUP_METRICS)
    region_columns = (
        join_with_commas(name).alias(name) for name in ("regions", "original_regions")
    )
    return result.select(
        *ITEM_KEY,
        "holiday_date",
        "holiday_name",
        *region_columns,
        "data_source",
        "last_updated"
    )


def cleanup_dry_run(spark: SparkSession, source: str) -> DataFrame:
    """List the data quality issues in the Australian items, one per row, without modifying the table."""
    return cleanup.list_issues(read_table(spark, source, STORE))


def national_duplication_findings(spark: SparkSession, source: str) -> DataFrame:
    """Find national holidays that are stored per state instead of once for the whole country."""
    findings = cleanup.find_national_duplicates(read_table(spark, source, STORE))
    return findings.withColumn("regions_covered", join_with_commas("regions_covered"))


def cleanup_audit_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Report the cleanup's findings and fixes per calendar, appending them to ``cleanup_audit`` idempotently.

    Shares its run id with ``store_cleanup`` for the same run time, but does not write the holiday table.
    """
    run = Run.start(spark, "store_cleanup", source, output, run_time, reads=[STORE])
    store = run.current(STORE)
    merge_plan = _plan_national_merges(run, store)
    cleaned_store = cleanup.clean(store, merge_plan, run.time)
    changed_items = cleanup.filter_changed_by_cleanup(cleaned_store, run.time)
    return run.record(
        "cleanup_audit",
        cleanup.build_audit_report(store, merge_plan, changed_items, cleaned_store),
    )


def store_change_feed(
    spark: SparkSession, source: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the inserts, updates and deletes a cleanup would make, with before and after images for replicas."""
    store = read_table(spark, source, STORE)
    merge_plan = materialize(
        cleanup.plan_national_consolidation(store, run_time), "cleanup-folds"
    )
    image_columns = {
        "name": col("holiday_name"),
        "regions": join_with_commas("regions"),
        "source": col("data_source"),
        "updated": col("last_updated"),
    }
    return compute_change_feed(
        store, cleanup.clean(store, merge_plan, run_time), ITEM_KEY, image_columns
    )


def quick_store_repair(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Fix region casing and missing data sources without merging items or changing their keys.

    Repaired items are logged to ``repaired_items``, and issue counts from before and after the repair to
    ``repair_counts``. Returns the Australian items.
    """
    run = Run.start(
        spark, "quick_store_repair", source, output, run_time, reads=[STORE]
    )
    store = run.current(STORE)
    run.step("before_repair").record("repair_counts", cleanup.count_issues(store))
    repaired = run.record(
        "repaired_items",
        cleanup.quick_repair(store, run.time).filter("case_fixed or source_added"),
    )
    updated_store = run.edit_store(store, Edits(repaired))
    run.step("after_repair").record(
        "repair_counts", cleanup.count_issues(updated_store)
    )
    regions = join_with_commas("regions").alias("regions")
    flag_columns = ["case_fixed", "source_added"]
    items = updated_store.filter(cleanup.in_cleanup_scope()).select(
        *ITEM_KEY, regions, "data_source", "last_updated"
    )
    return items.join(
        repaired.select(*ITEM_KEY, *flag_columns).hint("merge"), ITEM_KEY, "left"
    ).fillna(False, flag_columns)
