"""Transformations for items in the keyed holiday table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    min_by,
    posexplode_outer,
    sort_array,
    struct,
    upper,
)

from daymark.functions.dates import date_parts
from daymark.functions.keys import year_index_keys
from daymark.functions.places import country_name
from daymark.operators.keyed import delete_keys, build_key_filter, upsert
from daymark.session import materialize
from daymark.sources.tables import SCHEMAS, conform_to_schema

STORE = "holiday_store"
PARTITION_KEY = ["calendar_id", "pk"]
ITEM_KEY = [*PARTITION_KEY, "sk"]


def is_holiday() -> Column:
    """Return whether an item has a date and a name, which excludes audit and malformed items."""
    return col("holiday_date").isNotNull() & col("holiday_name").isNotNull()


def with_derived_attributes(holidays: DataFrame) -> DataFrame:
    """Add the columns derived from date and country, preserving an existing ``holiday_year``."""
    date_columns = date_parts("holiday_date")
    if "holiday_year" in holidays.columns:
        del date_columns["holiday_year"]
    return (
        holidays.withColumns(date_columns)
        .withColumn("country_name", coalesce(country_name(upper("country")), "country"))
        .withColumns(year_index_keys("holiday_date", "holiday_year"))
    )


def with_outcome(items: DataFrame, store: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: ``replaced`` if the item's key is already stored, otherwise ``inserted``."""
    items = materialize(items, "incoming-items")
    existing_keys = build_key_filter(items, PARTITION_KEY)(store).select(
        *ITEM_KEY, lit("replaced").alias("outcome")
    )
    return items.join(existing_keys.hint("merge"), ITEM_KEY, "left").fillna(
        {"outcome": "inserted"}
    )


def find_changed_items(items: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Return the items that are new or differ from the stored ones, ignoring ``last_updated``."""
    content = struct(
        *(name for name in SCHEMAS[STORE] if name not in (*ITEM_KEY, "last_updated"))
    )
    incoming, existing = (
        conform_to_schema(df, STORE).withColumn("_content", content)
        for df in (items, stored_items)
    )
    return delete_keys(incoming, existing, [*ITEM_KEY, "_content"]).drop("_content")


def upsert_items(store: DataFrame | None, items: DataFrame) -> DataFrame:
    """Upsert items into the table as full rows, setting any columns they lack to null."""
    return upsert(
        None if store is None else conform_to_schema(store, STORE),
        conform_to_schema(items, STORE),
        ITEM_KEY,
    )


def aggregate_item_groups(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``item_count``, sorted distinct ``regions_covered`` and ``first`` item by key.

    The aggregation buffer holds only these three values; a group's rows are never collected.
    """
    return (
        items.select("*", posexplode_outer("regions").alias("_place", "_region"))
        .groupBy(*keys)
        .agg(
            count_if(coalesce("_place", lit(0)) == 0).alias("item_count"),
            sort_array(collect_set("_region")).alias("regions_covered"),
            min_by(struct(*items.columns), struct("pk", "sk")).alias("first"),
        )
    )
