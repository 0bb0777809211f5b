"""Samples and summaries of the holiday table for verifying a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from daymark.functions.dates import format_iso_date
from daymark.functions.keys import in_year_partitions
from daymark.functions.places import is_nationwide, nationwide_regions
from daymark.functions.text import join_with_commas
from daymark.operators.holidays.items import is_holiday
from daymark.operators.ordering import top_n_per_group, with_group_row_number

SAMPLE_SIZE = 100


def sample_first_items(store: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return each calendar's first ``size`` items in key order, so the sample is deterministic."""
    output_columns = ["pk", "sk", "holiday_date", "holiday_name", "country"]
    sample = top_n_per_group(
        store.select("calendar_id", *output_columns),
        ["calendar_id"],
        ["pk", "sk"],
        size,
        "sample_no",
    )
    item_counts = store.groupBy("calendar_id").agg(count("*").alias("total_items"))
    return sample.join(item_counts, "calendar_id").select(
        "calendar_id", "sample_no", *output_columns, "total_items"
    )


def verify_load(
    store: DataFrame, country: str, first_year: int, last_year: int
) -> DataFrame:
    """Count each calendar's national and state holidays in the given year partitions, and list the years and states covered."""
    in_scope = in_year_partitions(country, first_year, last_year)
    is_state_holiday = in_scope & ~is_nationwide("regions")
    is_first_exploded_row = coalesce("_place", lit(0)) == 0
    return (
        store.select(
            "*",
            posexplode_outer(when(is_state_holiday, col("regions"))).alias(
                "_place", "_state"
            ),
        )
        .groupBy("calendar_id")
        .agg(
            count_if(in_scope & is_first_exploded_row).alias("total_records"),
            count_if(in_scope & ~is_state_holiday).alias("national_holidays"),
            count_if(is_state_holiday & is_first_exploded_row).alias("state_holidays"),
            join_with_commas(
                sort_array(collect_set(when(in_scope, col("holiday_year"))))
            ).alias("years_covered"),
            join_with_commas(sort_array(collect_set("_state"))).alias("states_covered"),
        )
        .withColumn(
            "consolidation_rate", when(col("national_holidays") > 0, 100).otherwise(0)
        )
    )


def compute_region_distribution(store: DataFrame) -> DataFrame:
    """Count each partition's nationwide and per-region holidays and list them in date order.

    Duplicates are pre-aggregated, so ``collect_list`` receives only one entry per date and name.
    """
    group_keys = ["calendar_id", "pk", "region_code"]
    region_codes = when(is_nationwide("regions"), nationwide_regions()).otherwise(
        array_distinct("regions")
    )
    entries = sort_array(collect_list(struct("holiday_date", "holiday_name", "count")))

    def format_entry(entry):
        text = concat(
            format_iso_date(entry["holiday_date"]), lit("="), entry["holiday_name"]
        )
        return array_repeat(text, entry["count"].cast("int"))

    return (
        store.filter(is_holiday())
        .withColumn("region_code", explode(region_codes))
        .filter(col("region_code").isNotNull())
        .groupBy(*group_keys, "holiday_date", "holiday_name")
        .count()
        .groupBy(group_keys)
        .agg(
            F.sum("count").alias("holiday_count"),
            F.min("holiday_date").alias("first_date"),
            F.max("holiday_date").alias("last_date"),
            array_join(flatten(transform(entries, format_entry)), ";").alias(
                "holidays"
            ),
        )
    )


def build_year_index(store: DataFrame) -> DataFrame:
    """Number the dated items of each calendar and year in date order, across all countries."""
    output_columns = ["holiday_date", "country", "holiday_name", "pk", "sk"]
    index_year = coalesce("holiday_year", year("holiday_date")).alias("index_year")
    dated_items = store.filter(col("holiday_date").isNotNull()).select(
        "calendar_id", index_year, *output_columns
    )
    group_keys = ["calendar_id", "index_year"]
    order_by = ["holiday_date", asc_nulls_last("country"), "pk", "sk"]
    return with_group_row_number(
        dated_items, group_keys, order_by, "seq_no", size="_items"
    ).select(*group_keys, "seq_no", *output_columns)
