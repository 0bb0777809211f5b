"""The monthly unified refresh: a versioned load of the national files, deduplication and a quality gate."""

import time
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from daymark.functions.text import join_with_commas
from daymark.operators.holidays import quality, unified
from daymark.operators.holidays.items import STORE
from daymark.operators.keyed import Edits
from daymark.operators.monitoring.run_log import COMPLETED
from daymark.operators.tallies import sum_by_key
from daymark.plans.runs import REPORTING_TIME, Run
from daymark.plans.store.maintenance import deduplicate
from daymark.session import run_in_parallel
from daymark.sources.csv_feeds import read_positional_lines
from daymark.sources.documents import NATIONAL_CSV, filter_by_kind
from daymark.sources.tables import (
    OUTPUT_LOG_TABLES,
    RUN_COUNTERS,
    conform_to_schema,
    read_table,
)

RUN_TYPE = "holiday_etl"
SCORE_METRIC = "HolidayDataQualityScore"
LOAD_METRICS = {
    "RecordsExtracted": ("extracted", "Count"),
    "NewRecords": ("new_records", "Count"),
    "DuplicatesPrevented": ("duplicates_prevented", "Count"),
    "ETLErrors": ("errors", "Count"),
}


class LoadResult(NamedTuple):
    """The outputs of a load, read back from storage."""

    plan: DataFrame
    store: DataFrame
    counters: DataFrame


def _read_normalised_lines(files: DataFrame) -> DataFrame:
    return unified.normalise_lines(read_positional_lines(files))


def _log_run(run: Run, counters: DataFrame, elapsed: timedelta) -> DataFrame:
    """Append one run log row per calendar using the ``etl_runs`` schema, and return the persisted counters."""
    log_columns = {
        "run_id": concat_ws("-", lit(run.id), "calendar_id"),
        "run_type": lit(RUN_TYPE),
        "start_time": lit(run.time),
        "end_time": lit(run.time + elapsed),
        "run_status": lit(COMPLETED),
        "counters": struct(*RUN_COUNTERS),
        "data_sources": lit("unified"),
    }
    log_rows = run.write(
        OUTPUT_LOG_TABLES["etl_runs"],
        conform_to_schema(counters.withColumns(log_columns), "etl_runs"),
    )
    return log_rows.select("calendar_id", "counters.*")


def _load(run: Run, timed: bool = True) -> LoadResult:
    start_time = time.monotonic()
    files = run.read("source_files")
    store = run.current(STORE)
    sources = filter_by_kind(files, NATIONAL_CSV)
    with run.reporting_failure(
        sources.select("calendar_id").union(store.select("calendar_id"))
    ):
        items = unified.build_unified_items(
            unified.consolidate_lines(_read_normalised_lines(files)), run.id, run.time
        )
        merge_plan = run.write(
            "merge_plans", unified.plan_versioned_merge(items, store)
        )
        updated_store = run.edit_store(
            store, Edits(unified.select_items_to_write(merge_plan))
        )
    elapsed = timedelta(seconds=time.monotonic() - start_time if timed else 0)
    counters = _log_run(
        run, unified.compute_run_counters(sources, merge_plan, store), elapsed
    )
    run.publish_metrics(counters, LOAD_METRICS)
    return LoadResult(merge_plan, updated_store, counters)


def refresh(
    run: Run, threshold: int, timed: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Load, deduplicate, score and notify, then return the report and the final table.

    If ``timed`` is False, the load is logged with its end time equal to the run time.
    """
    result = _load(run.step("load"), timed)
    _, store, merge_counts = deduplicate(run.step("deduplication"), result.store)
    scores = run.record("unified_scores", quality.score_consolidation(store, threshold))
    counter_columns = {
        name: col(name)
        for name in ("extracted", "transformed", *unified.OUTCOME_COUNTERS.values())
    }
    counts = sum_by_key(
        ["calendar_id"],
        (result.counters, {"sources_failed": col("errors"), **counter_columns}),
        (merge_counts, {"groups_merged": col("consolidations")}),
        (scores, {"store_items": col("total_records")}),
    )
    score_defaults = {"quality_score": 0.0, "recommendation": quality.REVIEW}
    summary = counts.join(
        scores.select("calendar_id", *score_defaults), "calendar_id", "left"
    ).fillna(score_defaults)
    report, _ = run_in_parallel(
        lambda: run.record("unified_reports", summary),
        lambda: run.publish_metrics(
            scores, {SCORE_METRIC: ("quality_score", "Percent")}
        ),
    )
    run.notify(
        report,
        when(col("recommendation") == quality.APPROVE, "success").otherwise("failure"),
    )
    return report, store


def unified_feed_extract(spark: SparkSession, source: str) -> DataFrame:
    """Parse the national files by column position, giving each line a canonical holiday name and a region."""
    return _read_normalised_lines(read_table(spark, source, "source_files"))


def unified_feed_consolidate(spark: SparkSession, source: str) -> DataFrame:
    """Consolidate the national files' per-state lines into one holiday per date and name."""
    return unified.consolidate_lines(unified_feed_extract(spark, source)).withColumn(
        "regions", join_with_commas("regions")
    )


def unified_holiday_etl(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Merge the consolidated national files into ``holiday_store`` with version checks.

    Appends each calendar's counters to ``run_log`` and ``metrics``. Returns each holiday's merge outcome.
    """
    run = Run.start(
        spark,
        "unified_holiday_etl",
        source,
        output,
        run_time,
        reads=["source_files", STORE],
    )
    return _load(run).plan.select(
        "calendar_id",
        "holiday_date",
        "holiday_name",
        "pk",
        "sk",
        "outcome",
        "item_version",
        "previous_etl_run_id",
    )


def unified_refresh_workflow(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    threshold: int = quality.MONTHLY_THRESHOLD,
) -> DataFrame:
    """Load, deduplicate and score, then log a notification per calendar. A failed load aborts the run."""
    run = Run.start(
        spark,
        "unified_refresh",
        source,
        output,
        run_time,
        threshold,
        reads=["source_files", STORE],
    )
    report, _store = refresh(run, threshold)
    return report
