"""The weekly refresh of the pushed holiday and time zone feeds, with each branch also available as a standalone job."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from daymark.functions.dates import format_iso_date
from daymark.functions.text import is_full_match
from daymark.operators import validation
from daymark.operators.holidays import feed, quality
from daymark.operators.holidays.items import ITEM_KEY, STORE, upsert_items, with_outcome
from daymark.operators.keyed import Edits, upsert
from daymark.operators.tallies import sum_by_key, union_all
from daymark.operators.zones.records import (
    ZONE_KEY,
    ZONE_STORE,
    enrich_records,
    build_zone_items,
)
from daymark.plans.runs import REPORTING_TIME, Run, YearRange
from daymark.plans.store.checks import score_and_publish
from daymark.session import run_in_parallel


class BranchResult(NamedTuple):
    """The outputs of a branch, read back from storage."""

    staged: DataFrame
    extract: DataFrame
    keyed: DataFrame


def _previous_and_current_year(run: Run) -> YearRange:
    return run.time.year - 1, run.time.year


def _country_partition(country: Column) -> Column:
    return when(is_full_match(country, "[A-Z]{2}"), country).otherwise("other")


def _write_staging_table(
    run: Run, table: str, records: DataFrame, *extra_partition_columns: str
) -> DataFrame:
    """Overwrite a staging table, partitioned by country.

    Partition directory names cannot hold arbitrary strings, and an empty value reads back as null, so
    ``country`` stays in the data files. Values that are not two-letter codes share one partition.
    """
    output_df = records.withColumn("country_code", _country_partition(col("country")))
    return run.write(
        table, output_df, ["country_code", *extra_partition_columns], counted=True
    ).drop("country_code")


def filter_by_country(staged: DataFrame, country: str) -> DataFrame:
    """Filter ``staged_holidays`` or ``staged_zones`` to one country, using partition pruning."""
    return staged.filter(
        col("country_code") == _country_partition(lit(country))
    ).filter(col("country") == country)


def _finish_branch(
    run: Run,
    table: str,
    staged: DataFrame,
    extract_table: str,
    load: Callable[[], DataFrame],
) -> BranchResult:
    outputs = run_in_parallel(
        lambda: run.write(extract_table, staged, format="json"), load
    )
    run.mark_success(table)
    return BranchResult(staged, *outputs)


def _load_holidays(run: Run, years: YearRange, keyed_table: str) -> BranchResult:
    records = feed.filter_valid_records(run.read("holiday_feed"), *years)
    staged = _write_staging_table(
        run, "staged_holidays", feed.stage_holidays(records, run.time), "holiday_year"
    )
    existing_items = run.current(keyed_table)
    latest_items = feed.get_latest_items(staged)

    def upsert_holidays() -> DataFrame:
        if keyed_table == STORE:
            return run.edit_store(existing_items, Edits(latest_items))
        return run.write(keyed_table, upsert_items(existing_items, latest_items))

    return _finish_branch(
        run, "staged_holidays", staged, "holiday_extract", upsert_holidays
    )


def _load_zones(run: Run) -> BranchResult:
    zone_feed = run.read("zone_feed")
    records = enrich_records(zone_feed, run.time)
    is_valid = col("problem").isNull()
    staged, _ = run_in_parallel(
        lambda: _write_staging_table(
            run, "staged_zones", records.filter(is_valid).drop("problem")
        ),
        lambda: run.record(
            "rejected_zones",
            records.filter(~is_valid).select(*zone_feed.columns, "problem"),
        ),
    )
    updated_store = upsert(run.current(ZONE_STORE), build_zone_items(staged), ZONE_KEY)
    return _finish_branch(
        run,
        "staged_zones",
        staged,
        "zone_extract",
        lambda: run.write(ZONE_STORE, updated_store),
    )


def holiday_etl(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    years: YearRange | None = None,
    keyed_table: str = "published_holidays",
) -> DataFrame:
    """Stage the holiday feed records for a range of years, by default the previous and current year.

    Overwrites ``staged_holidays`` and its JSON copy ``holiday_extract``, upserts into the keyed table, and
    writes a success marker last. Returns the staged records.
    """
    input_tables = ["holiday_feed", keyed_table]
    run = Run.start(
        spark,
        "holiday_etl",
        source,
        output,
        run_time,
        years,
        keyed_table,
        reads=input_tables,
    )
    return _load_holidays(
        run, years or _previous_and_current_year(run), keyed_table
    ).staged.select(
        "record_id",
        "calendar_id",
        "holiday_date",
        "holiday_name",
        "holiday_type",
        "country",
        "country_name",
        "holiday_year",
        "month_no",
        "day_no",
        "day_of_week",
        "is_weekend",
        "processed_at",
    )


def timezone_etl(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Stage the zone feed records, enriched with each zone's actual offsets at the run time.

    Quarantines invalid records in ``rejected_zones``, overwrites ``staged_zones`` and ``zone_extract``,
    upserts into ``zone_store``, and writes a success marker last. Returns the staged records, with
    ``is_stored`` flagging those present in the keyed table.
    """
    run = Run.start(
        spark, "timezone_etl", source, output, run_time, reads=["zone_feed", ZONE_STORE]
    )
    result = _load_zones(run)
    join_keys = ["record_id", *ZONE_KEY]
    stored_keys = result.keyed.select(*join_keys, lit(True).alias("is_stored"))
    return (
        result.staged.join(stored_keys, join_keys, "left")
        .fillna({"is_stored": False})
        .select(
            "record_id",
            "calendar_id",
            "timezone",
            "country",
            "country_name",
            "city",
            "utc_offset",
            "utc_offset_hours",
            "dst_offset",
            "has_dst",
            "is_dst_active",
            "timezone_abbr",
            "is_stored",
        )
    )


def upsert_feed(
    run: Run, years: YearRange | None = None
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest feed record for each key, and return the upserted items and the updated table."""
    store = run.current(STORE)
    items = feed.get_latest_items(
        feed.filter_valid_records(
            run.read("holiday_feed"), *(years or _previous_and_current_year(run))
        )
    )
    upserted = run.record("upserted_items", with_outcome(items, store))
    return upserted, run.edit_store(store, Edits(upserted))


def holiday_store_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    years: YearRange | None = None,
) -> DataFrame:
    """Upsert feed records directly into ``holiday_store`` with last-write-wins semantics.

    Returns the full updated table, with ``outcome`` marking each item as inserted, replaced or kept.
    """
    run = Run.start(
        spark,
        "holiday_store_upsert",
        source,
        output,
        run_time,
        years,
        reads=["holiday_feed", STORE],
    )
    upserted, updated_store = upsert_feed(run, years)
    items = updated_store.select(
        *ITEM_KEY, "holiday_date", "holiday_name", "holiday_type", "country", "is_fixed"
    )
    return items.join(
        upserted.select(*ITEM_KEY, "outcome", "record_id"), ITEM_KEY, "left"
    ).fillna({"outcome": "kept"})


def weekly_refresh_workflow(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    threshold: int = quality.WEEKLY_THRESHOLD,
) -> DataFrame:
    """Load holidays and zones in parallel, validate both extracts, then apply the quality gate per calendar.

    An approval request is logged to ``notices`` for each calendar that scores below the threshold.
    Neither a low score nor invalid records roll back a load.
    """
    input_tables = ["holiday_feed", "zone_feed", STORE, ZONE_STORE]
    run = Run.start(
        spark, "weekly_refresh", source, output, run_time, threshold, reads=input_tables
    )
    calendars = union_all(
        *(
            run.read(table).select("calendar_id")
            for table in ("holiday_feed", "zone_feed")
        )
    )
    with run.reporting_failure(calendars):
        holidays, zones = run_in_parallel(
            lambda: _load_holidays(
                run.step("holiday_etl"), _previous_and_current_year(run), STORE
            ),
            lambda: _load_zones(run.step("timezone_etl")),
        )
    is_valid_holiday = validation.passes(
        validation.holiday_checks(format_iso_date("holiday_date"))
    )
    is_valid_zone = validation.passes(validation.zone_checks(col("utc_offset")))
    scores = score_and_publish(run, holidays.keyed, threshold)
    score = col("quality_score")
    counts = sum_by_key(
        ["calendar_id"],
        (calendars, {}),
        (
            holidays.extract,
            {"holidays_staged": True, "holidays_valid": is_valid_holiday},
        ),
        (zones.extract, {"zones_staged": True, "zones_valid": is_valid_zone}),
        (scores, {"store_items": col("total_records"), "quality_score": score}),
    )
    decision_columns = {
        "quality_score": score.cast("int"),
        "recommendation": quality.recommendation(score >= threshold),
    }
    report = run.record("weekly_reports", counts.withColumns(decision_columns))
    run.notify(
        report.filter(col("recommendation") == quality.REVIEW), "approval_request"
    )
    return report
