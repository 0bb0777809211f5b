"""Compare holidays year over year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dayofmonth,
    explode,
    explode_outer,
    isnotnull,
    lit,
    month,
    sort_array,
    when,
    year,
)

from daymark.functions.columns import first_match, alias_columns
from daymark.functions.places import nationwide_regions
from daymark.functions.text import join_with_commas
from daymark.operators.holidays.items import is_holiday
from daymark.operators.joins import lookup_join

_YEAR_KEY = ["calendar_id", "country", "check_year"]


def compare_with_previous_years(store: DataFrame) -> DataFrame:
    """Classify each holiday name as ``added``, ``dropped`` or ``kept`` for every pair of consecutive years with data.

    Each item is emitted for its own year and as the baseline for the next, so a single aggregation pairs the years.
    """
    exploded_items = (
        store.filter(is_holiday() & isnotnull("country"))
        .select(
            "calendar_id",
            "country",
            "holiday_name",
            "holiday_date",
            explode_outer(coalesce("regions", nationwide_regions())).alias("region"),
            explode(lit([0, 1])).alias("age"),
        )
        .withColumn("check_year", year("holiday_date") + col("age"))
    )
    comparable_years = (
        exploded_items.groupBy(_YEAR_KEY)
        .agg((F.min("age") < F.max("age")).alias("has_both"))
        .filter("has_both")
    )

    def build_year_aggregates(
        year_offset: int, date_alias: str, regions_alias: str
    ) -> list:
        earliest_date = F.min(when(col("age") == year_offset, col("holiday_date")))
        region_list = join_with_commas(
            sort_array(collect_set(when(col("age") == year_offset, col("region"))))
        )
        return alias_columns(
            {
                date_alias: earliest_date,
                regions_alias: when(earliest_date.isNotNull(), region_list),
            }
        )

    year_pairs = exploded_items.groupBy(*_YEAR_KEY, "holiday_name").agg(
        *build_year_aggregates(0, "holiday_date", "regions"),
        *build_year_aggregates(1, "previous_date", "previous_regions"),
    )
    holiday_date = col("holiday_date")
    previous_date = col("previous_date")
    return lookup_join(year_pairs, comparable_years, _YEAR_KEY, "left_semi").select(
        *_YEAR_KEY,
        "holiday_name",
        first_match(
            [(previous_date.isNull(), "added"), (holiday_date.isNull(), "dropped")],
            "kept",
        ).alias("finding"),
        holiday_date,
        previous_date,
        "regions",
        "previous_regions",
        (
            (month(holiday_date) != month(previous_date))
            | (dayofmonth(holiday_date) != dayofmonth(previous_date))
        ).alias("date_moved"),
        (col("regions") != col("previous_regions")).alias("regions_changed"),
    )
