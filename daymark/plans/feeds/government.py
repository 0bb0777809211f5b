"""The monthly load of national and state CSV files."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from daymark.functions.columns import null_to_zero
from daymark.operators.holidays import government, quality
from daymark.operators.holidays.items import ITEM_KEY, STORE, with_outcome
from daymark.operators.keyed import Edits
from daymark.operators.tallies import union_all
from daymark.plans.runs import REPORTING_TIME, Run
from daymark.plans.store.checks import score_and_publish
from daymark.session import run_in_parallel
from daymark.sources import csv_feeds
from daymark.sources.documents import NATIONAL_CSV, STATE_CSV, filter_by_kind

READERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    NATIONAL_CSV: csv_feeds.read_national_records,
    STATE_CSV: csv_feeds.read_state_records,
}

FETCH_METRICS = {
    "DataFetchSuccess": ("sources_ok", "Count"),
    "DataFetchError": ("sources_failed", "Count"),
    "HolidaysLoaded": ("loaded", "Count"),
}


class LoadResult(NamedTuple):
    """The outputs of a load, read back from storage."""

    records: DataFrame
    sources: DataFrame
    items: DataFrame
    store: DataFrame


def _read_sources(run: Run) -> DataFrame:
    return filter_by_kind(run.read("source_files"), *READERS)


def _parse_sources(run: Run, *kinds: str) -> DataFrame:
    """Parse all sources of the given kinds and persist the records so later steps do not parse them again."""
    files = run.read("source_files")
    return run.write(
        "csv_records", union_all(*(READERS[kind](files) for kind in kinds))
    )


def _parse_and_report(run: Run, kind: str) -> DataFrame:
    records = _parse_sources(run, kind)
    run.record("skipped_records", csv_feeds.skipped(records))
    return csv_feeds.filter_valid_holidays(records).select(*csv_feeds.ROW_COLUMNS)


def _load(run: Run, current_year: int) -> LoadResult:
    records = _parse_sources(run, *READERS)
    store = run.current(STORE)
    items = government.government_items(
        government.prefer_state_rows(csv_feeds.filter_valid_holidays(records)),
        current_year,
        run.time,
    )
    source_report, loaded_items, _ = run_in_parallel(
        lambda: run.record(
            "source_reports",
            government.build_source_report(_read_sources(run), records),
        ),
        lambda: run.record("government_items", with_outcome(items, store)),
        lambda: run.record("skipped_records", csv_feeds.skipped(records)),
    )
    return LoadResult(
        records, source_report, loaded_items, run.edit_store(store, Edits(loaded_items))
    )


def national_csv_parse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Parse the national CSV files into holiday rows, logging excluded records to ``skipped_records``."""
    run = Run.start(
        spark, "national_csv_parse", source, output, run_time, reads=["source_files"]
    )
    return _parse_and_report(run, NATIONAL_CSV)


def state_csv_parse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Parse the state CSV files into holiday rows, logging invalid records and files to ``skipped_records``."""
    run = Run.start(
        spark, "state_csv_parse", source, output, run_time, reads=["source_files"]
    )
    return _parse_and_report(run, STATE_CSV)


def government_feed_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    current_year: int | None = None,
) -> DataFrame:
    """Merge the national and state files and load the current and next year into ``holiday_store``.

    State rows take precedence. Failed sources and invalid records are skipped and reported.
    Returns the items written.
    """
    input_tables = ["source_files", STORE]
    run = Run.start(
        spark,
        "government_feed_load",
        source,
        output,
        run_time,
        current_year,
        reads=input_tables,
    )
    return _load(run, current_year or run.time.year).items.select(
        *ITEM_KEY,
        "holiday_date",
        "holiday_name",
        "holiday_year",
        "region_code",
        "data_source",
        "outcome"
    )


def government_refresh_workflow(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    current_year: int | None = None,
    threshold: int = quality.MONTHLY_THRESHOLD,
) -> DataFrame:
    """Load the government files, score the updated table, and log a success or failure notification per calendar."""
    input_tables = ["source_files", STORE]
    run = Run.start(
        spark,
        "government_refresh",
        source,
        output,
        run_time,
        current_year,
        threshold,
        reads=input_tables,
    )
    with run.reporting_failure(_read_sources(run)):
        result = _load(run, current_year or run.time.year)
    preferred_rows = government.prefer_state_rows(
        csv_feeds.filter_valid_holidays(result.records)
    )
    scores = score_and_publish(run, result.store, threshold).select(
        "calendar_id", "quality_score"
    )
    score = null_to_zero("quality_score")
    summary = government.build_fetch_summary(
        result.sources, preferred_rows, result.items
    ).join(scores, "calendar_id", "left")
    decision_columns = {"quality_score": score, "accepted": score >= threshold}
    report = run.record("government_reports", summary.withColumns(decision_columns))
    run_in_parallel(
        lambda: run.step("fetch").publish_metrics(report, FETCH_METRICS),
        lambda: run.notify(
            report, when(col("accepted"), "success").otherwise("failure")
        ),
    )
    return report
