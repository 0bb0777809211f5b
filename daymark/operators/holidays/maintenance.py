"""Purge a country's items and migrate items from the legacy key layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index

from daymark.functions.columns import null_to_false
from daymark.functions.keys import (
    country_key,
    holiday_key,
    in_year_partitions,
    year_index_keys,
    year_key,
)
from daymark.functions.places import is_nationwide, sorted_or_nationwide
from daymark.operators.holidays.items import is_holiday
from daymark.operators.joins import lookup_join
from daymark.operators.keyed import delete_keys
from daymark.operators.tallies import sum_by_key


def in_purge_scope(country: str, first_year: int, last_year: int) -> Column:
    """Return whether an item is in the country's partitions for the given years or in its legacy partition."""
    return in_year_partitions(country, first_year, last_year) | (
        col("pk") == country_key(lit(country))
    )


def compare_years(
    before: DataFrame, after: DataFrame, country: str, first_year: int, last_year: int
) -> DataFrame:
    """Compare a country's item counts and dates between two table snapshots, per calendar and year."""
    group_keys = ["calendar_id", "holiday_year"]

    def filter_years(store: DataFrame) -> DataFrame:
        pk_year = substring_index("pk", "#", -1).cast("int")
        return store.filter(
            in_year_partitions(country, first_year, last_year)
        ).withColumn("holiday_year", pk_year)

    counts_by_date = sum_by_key(
        [*group_keys, "holiday_date"],
        (filter_years(before), {"items_before": True}),
        (
            filter_years(after),
            {"items_after": True, "national_after": is_nationwide("regions")},
        ),
    )
    in_before, in_after = (
        col("holiday_date").isNotNull() & (col(name) > 0)
        for name in ("items_before", "items_after")
    )
    item_counts = {
        name: col(name) for name in ("items_before", "items_after", "national_after")
    }
    date_flags = {
        "dates_kept": in_before & in_after,
        "dates_lost": in_before & ~in_after,
        "dates_gained": in_after & ~in_before,
    }
    return sum_by_key(group_keys, (counts_by_date, item_counts | date_flags))


def plan_key_migration(store: DataFrame) -> DataFrame:
    """Return the legacy-keyed holidays with their new keys and an ``inserted`` flag marking those to copy.

    Existing keys are never overwritten. If several items map to an unused key, the one with the lowest ``sk`` is copied.
    """
    year = F.year("holiday_date")
    new_key = ["calendar_id", "new_pk", "new_sk"]
    legacy_items = store.filter(
        (col("pk") == country_key("country")) & is_holiday()
    ).withColumns(
        {
            "new_pk": year_key("country", year),
            "new_sk": holiday_key(
                "holiday_date", "holiday_name", sorted_or_nationwide("regions")
            ),
            **year_index_keys("holiday_date", year),
        }
    )
    existing_keys = store.select(
        "calendar_id", col("pk").alias("new_pk"), col("sk").alias("new_sk")
    )
    assignments = delete_keys(
        legacy_items.groupBy(new_key).agg(F.min("sk").alias("_granted_to")),
        existing_keys,
        new_key,
    )
    should_insert = null_to_false(col("sk") == col("_granted_to"))
    return (
        lookup_join(legacy_items, assignments, new_key)
        .withColumn("inserted", should_insert)
        .drop("_granted_to")
    )


def build_migrated_items(plan: DataFrame) -> DataFrame:
    """Return the items that a migration plan inserts, under their new keys."""
    return plan.filter("inserted").withColumns(
        {"pk": col("new_pk"), "sk": col("new_sk")}
    )
