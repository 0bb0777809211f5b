"""Jobs that insert, merge and delete items in the holiday table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daymark.functions.keys import in_year_partitions
from daymark.functions.text import join_with_commas
from daymark.operators.calendars.rules import (
    STATUTORY_SOURCE,
    count_statutory_holidays,
    statutory_items,
)
from daymark.operators.holidays import deduplication, inventory, maintenance
from daymark.operators.holidays.items import (
    ITEM_KEY,
    STORE,
    find_changed_items,
    with_outcome,
)
from daymark.operators.keyed import Edits, delete_keys
from daymark.operators.tallies import sum_by_key, union_all
from daymark.plans.runs import REPORTING_TIME, Run, YearRange, get_served_years
from daymark.session import run_in_parallel
from daymark.sources.tables import SCHEMAS, conform_to_schema
from daymark.vocabulary import CURATED_COUNTRIES, FEDERAL_COUNTRY

DEDUP_YEARS_AHEAD = 2


def deduplicate(run: Run, store: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deduplicate current and upcoming years' Australian holidays; returns the merged items, new table and report."""
    items = store.filter(
        in_year_partitions(
            FEDERAL_COUNTRY, run.time.year, run.time.year + DEDUP_YEARS_AHEAD
        )
    )
    merge_plan = run.record(
        "deduplication_plans", deduplication.plan_merges(items, run.id)
    )
    edits = deduplication.build_merge_edits(items, merge_plan)
    updated_store, report = run_in_parallel(
        lambda: run.edit_store(store, edits),
        lambda: run.record(
            "deduplication_reports", deduplication.build_merge_report(items, merge_plan)
        ),
    )
    return edits.puts, updated_store, report


def store_deduplication(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Merge each holiday's duplicates in the current and next two years into one item covering their regions.

    Merged items and deletes are committed in a single table version, so an interrupted run cannot lose a holiday.
    Returns the full updated table; counts are recorded in ``deduplication_reports``.
    """
    run = Run.start(
        spark, "store_deduplication", source, output, run_time, reads=[STORE]
    )
    merged_items, updated_store, _ = deduplicate(run, run.current(STORE))
    regions = join_with_commas("regions").alias("regions")
    items = updated_store.select(
        *ITEM_KEY,
        "holiday_date",
        "holiday_name",
        "holiday_type",
        regions,
        "item_version",
    )
    return items.join(
        merged_items.select(*ITEM_KEY, "merged_from"), ITEM_KEY, "left"
    ).fillna({"merged_from": 1})


def migrate_keys(run: Run) -> DataFrame:
    """Copy legacy-keyed holidays to their new keys; returns the plan, which is logged in ``key_migrations``."""
    store = run.current(STORE)
    plan = run.record("key_migrations", maintenance.plan_key_migration(store))
    run.edit_store(store, Edits(maintenance.build_migrated_items(plan)))
    return plan


def legacy_key_migration(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Copy legacy-keyed holidays to the keys used by lookups, skipping keys that already exist."""
    plan = migrate_keys(
        Run.start(
            spark, "legacy_key_migration", source, output, run_time, reads=[STORE]
        )
    )
    return plan.select(
        *ITEM_KEY, "new_pk", "new_sk", "index_pk", "index_sk", "inserted"
    )


def _select_generated_holidays(items: DataFrame) -> DataFrame:
    regions = join_with_commas("regions").alias("regions")
    return items.select(
        *ITEM_KEY,
        "holiday_date",
        "holiday_name",
        "holiday_type",
        regions,
        "is_fixed",
        "outcome",
    )


def statutory_calendar_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    years: YearRange | None = None,
    country: str = FEDERAL_COUNTRY,
) -> DataFrame:
    """Generate a country's statutory holidays for a range of years and load them into every calendar.

    Unchanged items are not rewritten and keep their timestamp. The updated table is verified, with results recorded
    in ``load_verifications``, and the run fails if a calendar has fewer holidays than were loaded. Returns the
    generated items.
    """
    run = Run.start(
        spark,
        "statutory_calendar_load",
        source,
        output,
        run_time,
        years,
        country,
        reads=[STORE],
    )
    years = years or get_served_years(run.time)
    store = run.current(STORE)
    items = statutory_items(store, [country], *years, run.time)
    loaded_items = run.record("statutory_items", with_outcome(items, store))
    changed_items = find_changed_items(
        loaded_items, store.filter(col("data_source") == STATUTORY_SOURCE)
    )
    updated_store = run.edit_store(store, Edits(changed_items))
    verification = run.record(
        "load_verifications", inventory.verify_load(updated_store, country, *years)
    )
    expected_national, expected_regional = count_statutory_holidays(country, *years)
    if not verification.filter(
        (col("national_holidays") < expected_national)
        | (col("state_holidays") < expected_regional)
    ).isEmpty():
        raise RuntimeError(
            f"Run {run.id} left calendars without all their statutory holidays."
        )
    return _select_generated_holidays(loaded_items)


def starter_calendar_seed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    years: YearRange | None = None,
    countries: Sequence[str] = CURATED_COUNTRIES,
) -> DataFrame:
    """Seed each calendar with statutory holidays for the countries and years where it has no items.

    This lets lookups return results before any feed is loaded. Calendar IDs are collected from all input
    tables. Years that already have items are skipped. Returns the inserted items.
    """
    tables = [name for name, columns in SCHEMAS.items() if "calendar_id" in columns]
    run = Run.start(
        spark,
        "starter_calendar_seed",
        source,
        output,
        run_time,
        years,
        tuple(countries),
        reads=tables,
    )
    store = run.current(STORE)
    calendars = union_all(*(run.current(name).select("calendar_id") for name in tables))
    items = statutory_items(
        calendars, countries, *(years or get_served_years(run.time)), run.time
    )
    existing_partitions = store.select("calendar_id", "pk").distinct()
    seeded_items = run.record(
        "seeded_items",
        conform_to_schema(
            delete_keys(items, existing_partitions, existing_partitions.columns), STORE
        ),
    )
    run.edit_store(store, Edits(seeded_items))
    return _select_generated_holidays(
        seeded_items.withColumn("outcome", lit("inserted"))
    )


def purge(
    run: Run, years: YearRange | None = None, country: str = FEDERAL_COUNTRY
) -> DataFrame:
    """Delete a country's items for ``years`` (default: served years) and record the counts; returns the new table."""
    store = run.current(STORE)
    should_purge = maintenance.in_purge_scope(
        country, *(years or get_served_years(run.time))
    )
    updated_store = run.edit_store(store, Edits(deletes=should_purge))
    run.record(
        "purge_reports",
        sum_by_key(
            ["calendar_id"],
            (store, {"deleted_items": should_purge, "remaining_items": ~should_purge}),
        ),
    )
    return updated_store


def country_purge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    years: YearRange | None = None,
    country: str = FEDERAL_COUNTRY,
) -> DataFrame:
    """Delete a country's items for a range of years, along with its legacy-keyed items.

    Returns the remaining items; counts are recorded in ``purge_reports``.
    """
    run = Run.start(
        spark, "country_purge", source, output, run_time, years, country, reads=[STORE]
    )
    return purge(run, years, country).select(
        *ITEM_KEY, "holiday_date", "holiday_name", "country"
    )


def purge_and_reload_workflow(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    years: YearRange | None = None,
    country: str = FEDERAL_COUNTRY,
) -> DataFrame:
    """Replace a country's holidays with the statutory ones, and report the changes per year.

    The purge and reload are committed in a single table version, so readers never see an empty calendar.
    """
    run = Run.start(
        spark,
        "purge_and_reload",
        source,
        output,
        run_time,
        years,
        country,
        reads=[STORE],
    )
    years = years or get_served_years(run.time)
    store = run.current(STORE)
    items = statutory_items(store, [country], *years, run.time)
    updated_store = run.edit_store(
        store, Edits(items, maintenance.in_purge_scope(country, *years))
    )
    return maintenance.compare_years(store, updated_store, country, *years)
