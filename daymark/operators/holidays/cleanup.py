"""Detect and repair data quality issues that earlier loaders introduced in the Australian holidays."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    struct,
    transform,
    upper,
    when,
)

from daymark.functions.columns import first_match, null_to_false
from daymark.functions.keys import holiday_key
from daymark.functions.places import (
    invalid_regions,
    is_nationwide,
    count_non_uppercase,
    nationwide_regions,
    uppercase_regions,
)
from daymark.functions.text import join_with_commas
from daymark.operators.holidays.items import ITEM_KEY, aggregate_item_groups, is_holiday
from daymark.operators.joins import lookup_join
from daymark.operators.keyed import Edits, delete_keys, select_join_keys
from daymark.operators.tallies import sum_by_key, union_all
from daymark.vocabulary import (
    FEDERAL_COUNTRY,
    NATIONAL_HOLIDAYS,
    MIN_STATES_FOR_NATIONAL,
    NATIONWIDE,
    STATES,
)

CLEANUP_AUTHOR = "store_cleanup"
REPAIR_AUTHOR = "quick_store_repair"

# Items for earlier years were imported before the government feeds were connected.
FIRST_FEED_YEAR = 2024

DATE_NAME_KEY = ["calendar_id", "holiday_date", "holiday_name"]
_CONSOLIDATION_KEY = [*DATE_NAME_KEY, "country"]


def in_cleanup_scope() -> Column:
    """Return whether an item is subject to cleanup."""
    return col("country").eqNullSafe(FEDERAL_COUNTRY)


def list_issues(store: DataFrame) -> DataFrame:
    """Return one row per issue: a non-uppercase region, an item with no source, or an item with invalid regions."""

    def build_issue(
        condition: Column,
        name: str,
        element_no: Column | int = 0,
        detail: Column | None = None,
    ) -> Column:
        fields = (lit(name).alias("issue"), lit(element_no).alias("element_no"))
        return when(
            condition, struct(*fields, lit(detail).cast("string").alias("detail"))
        )

    invalid_codes = invalid_regions("regions")
    region_issues = transform(
        coalesce("regions", array()),
        lambda region, index: build_issue(
            region != upper(region), "case_inconsistency", index + 1, region
        ),
    )
    item_issues = array(
        build_issue(col("data_source").isNull(), "missing_data_source"),
        build_issue(
            array_size(invalid_codes) > 0,
            "invalid_regions",
            detail=join_with_commas(invalid_codes),
        ),
    )
    return store.filter(in_cleanup_scope()).select(
        *ITEM_KEY, inline(array_compact(concat(region_issues, item_issues)))
    )


def _find_repeated_national_holidays(store: DataFrame) -> DataFrame:
    national_holidays = store.filter(
        in_cleanup_scope() & is_holiday() & col("holiday_name").isin(*NATIONAL_HOLIDAYS)
    )
    return aggregate_item_groups(national_holidays, DATE_NAME_KEY).filter(
        col("item_count") > 1
    )


def _has_quorum() -> Column:
    return array_size("regions_covered") >= MIN_STATES_FOR_NATIONAL


def find_national_duplicates(store: DataFrame) -> DataFrame:
    """Find national holidays that are stored per state and have no nationwide item."""
    is_stored_per_state = _has_quorum() & ~is_nationwide("regions_covered")
    return (
        _find_repeated_national_holidays(store)
        .filter(is_stored_per_state)
        .drop("first")
    )


def _audit_columns(
    is_changed: Column, run_time: datetime, author: str
) -> dict[str, Column]:
    audit_values = {"last_updated": run_time, "updated_by": author}
    return {
        name: when(is_changed, lit(value)).otherwise(col(name))
        for name, value in audit_values.items()
    }


def fix_region_case(
    store: DataFrame, run_time: datetime, author: str = CLEANUP_AUTHOR
) -> DataFrame:
    """Uppercase region codes, updating the audit columns and setting ``case_fixed`` on changed items."""
    case_fixed = col("case_fixed")
    return store.withColumn(
        "case_fixed", in_cleanup_scope() & (count_non_uppercase("regions") > 0)
    ).withColumns(
        {
            "regions": when(case_fixed, uppercase_regions("regions")).otherwise(
                col("regions")
            ),
            **_audit_columns(case_fixed, run_time, author),
        }
    )


def plan_national_consolidation(store: DataFrame, run_time: datetime) -> DataFrame:
    """Build one nationwide replacement item for each duplicated national holiday that covers enough regions."""
    attributes = {
        "sk": holiday_key("holiday_date", "holiday_name"),
        "regions": nationwide_regions(),
        "original_regions": col("regions_covered"),
        "data_source": lit("consolidated_from_duplicates"),
        **_audit_columns(lit(True), run_time, CLEANUP_AUTHOR),
    }
    groups = _find_repeated_national_holidays(
        store.withColumn("regions", uppercase_regions("regions"))
    ).filter(_has_quorum())
    return (
        groups.select("first.*", "regions_covered")
        .withColumns(attributes)
        .select(store.columns)
    )


def backfill_lineage(store: DataFrame, run_time: datetime) -> DataFrame:
    """Infer missing sources and set audit columns on items with no timestamp, flagging both cases ``lineage_added``."""
    missing_source, missing_timestamp = (
        in_cleanup_scope() & col(name).isNull()
        for name in ("data_source", "last_updated")
    )
    source = first_match(
        [
            (~missing_source, col("data_source")),
            (~null_to_false(col("holiday_year") >= FIRST_FEED_YEAR), "legacy_import"),
            (missing_timestamp, "manual_entry"),
        ],
        "government_api",
    )
    return store.withColumns(
        {
            "lineage_added": missing_source | missing_timestamp,
            "data_source": source,
            **_audit_columns(missing_timestamp, run_time, CLEANUP_AUTHOR),
        }
    )


def clean(store: DataFrame, consolidations: DataFrame, run_time: datetime) -> DataFrame:
    """Return the full table after fixing region case, applying ``consolidations`` and backfilling lineage, in that order."""
    normalized = fix_region_case(store, run_time).drop("case_fixed")
    consolidation_count = consolidations.count()
    unconsolidated = lookup_join(
        normalized,
        select_join_keys(consolidations, _CONSOLIDATION_KEY, consolidation_count),
        _CONSOLIDATION_KEY,
        "left_anti",
    )
    retained_items = delete_keys(
        unconsolidated.select(store.columns),
        select_join_keys(consolidations, ITEM_KEY, consolidation_count),
        ITEM_KEY,
    )
    return backfill_lineage(union_all(retained_items, consolidations), run_time)


def filter_changed_by_cleanup(cleaned: DataFrame, run_time: datetime) -> DataFrame:
    """Return the items created or updated by the cleanup run at ``run_time``."""
    updated_in_run = (col("updated_by") == CLEANUP_AUTHOR) & (
        col("last_updated") == lit(run_time)
    )
    return cleaned.filter(in_cleanup_scope() & (col("lineage_added") | updated_in_run))


def build_cleanup_edits(
    store: DataFrame, consolidations: DataFrame, changed_items: DataFrame
) -> Edits:
    """Build edits that upsert ``changed_items`` and delete the duplicates that were consolidated."""
    consolidated_keys = select_join_keys(
        consolidations, _CONSOLIDATION_KEY, consolidations.count()
    )
    return Edits(
        changed_items,
        lookup_join(store, consolidated_keys, _CONSOLIDATION_KEY, "left_semi"),
    )


def build_audit_report(
    store: DataFrame,
    consolidations: DataFrame,
    changed_items: DataFrame,
    cleaned: DataFrame,
) -> DataFrame:
    """Count, per calendar, the issues found in ``store`` and the fixes applied to produce ``cleaned``."""
    issue_metrics = {
        "total_records": True,
        "case_inconsistencies": col("_miscased"),
        "missing_data_source": col("data_source").isNull(),
        "invalid_regions": array_size(invalid_regions("regions")) > 0,
    }
    original_items = store.filter(in_cleanup_scope()).withColumn(
        "_miscased", count_non_uppercase("regions")
    )
    counts = sum_by_key(
        ["calendar_id"],
        (original_items, {**issue_metrics, "case_fixes": col("_miscased") > 0}),
        (find_national_duplicates(store), {"duplicate_national_holidays": True}),
        (consolidations, {"holidays_consolidated": True}),
        (changed_items, {"metadata_added": col("lineage_added")}),
        (cleaned.filter(in_cleanup_scope()), {"records_after": True}),
    )
    # The estimate assumes that every consolidation replaced one item per state.
    estimate = col("total_records") - col("holidays_consolidated") * (len(STATES) - 1)
    return counts.select(
        "calendar_id",
        *issue_metrics,
        "duplicate_national_holidays",
        "case_fixes",
        "holidays_consolidated",
        "metadata_added",
        estimate.alias("estimated_records_after"),
        "records_after",
    )


def quick_repair(store: DataFrame, run_time: datetime) -> DataFrame:
    """Fix region case and missing sources item by item, flagging ``case_fixed`` and ``source_added``."""
    missing_source = in_cleanup_scope() & col("data_source").isNull()
    is_likely_official = (get("regions", 0) == NATIONWIDE) | col(
        "last_updated"
    ).isNotNull()
    source = first_match(
        [(~missing_source, col("data_source")), (is_likely_official, "government_api")],
        "legacy_import",
    )
    return fix_region_case(store, run_time, REPAIR_AUTHOR).withColumns(
        {
            "source_added": missing_source,
            "data_source": source,
            **_audit_columns(missing_source, run_time, REPAIR_AUTHOR),
        }
    )


def count_issues(store: DataFrame) -> DataFrame:
    """Count, per calendar, items with non-uppercase regions, items with no source and duplicated national holidays."""
    item_metrics = {
        "total_items": True,
        "miscased_items": count_non_uppercase("regions") > 0,
        "sourceless_items": col("data_source").isNull(),
    }
    duplicates = _find_repeated_national_holidays(store)
    return sum_by_key(
        ["calendar_id"],
        (store.filter(in_cleanup_scope()), item_metrics),
        (duplicates, {"duplicated_national_holidays": True}),
    )
