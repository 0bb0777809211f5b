"""Per-partition counts for the holiday table, maintained incrementally from its change feed without reading the table.

Each change subtracts its ``old`` image and adds its ``new`` one. Additive counts are sums of those deltas. Distinct
counts are not additive, so each holiday's number of ``copies`` is also tracked; they change when it crosses 0 or 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from daymark.functions.columns import null_to_zero
from daymark.functions.places import is_nationwide
from daymark.operators.holidays.deduplication import DEDUP_KEY
from daymark.operators.holidays.items import PARTITION_KEY, is_holiday
from daymark.operators.ordering import cumulative_window
from daymark.operators.tallies import sum_by_key

IMAGE_COLUMNS = ["holiday_date", "holiday_name", "regions", "data_source"]
COUNT_COLUMNS = [
    "items",
    "national_items",
    "unsourced_items",
    "holidays",
    "duplicated_holidays",
]


def net_effects(changes: DataFrame) -> DataFrame:
    """Compute the net deltas of the additive counts per ``version``, date and name, dropping all-zero rows."""
    sign = col("sign")
    signed_image = explode(create_map(lit(-1), col("old"), lit(1), col("new"))).alias(
        "sign", "image"
    )
    images = changes.select("version", *PARTITION_KEY, signed_image).filter(
        isnotnull("image")
    )
    measures = {
        "items": sign,
        "national_items": when(is_nationwide("regions"), sign),
        "unsourced_items": when(isnull("data_source"), sign),
    }
    deltas = sum_by_key(
        ["version", *DEDUP_KEY],
        (images.select("version", *PARTITION_KEY, sign, "image.*"), measures),
    )
    return deltas.filter(" or ".join(f"{name} != 0" for name in measures))


def compute_copy_deltas(deltas: DataFrame) -> DataFrame:
    """Return the net change in each holiday's number of ``copies``, where it is non-zero."""
    return (
        deltas.filter(is_holiday())
        .groupBy(DEDUP_KEY)
        .agg(F.sum("items").alias("copies"))
        .filter("copies != 0")
    )


def compute_counts_by_version(
    deltas: DataFrame, copies: DataFrame, summary: DataFrame
) -> DataFrame:
    """Compute a partition's counts after each version that affects it, from the prior ``copies`` and ``summary``.

    The windows process one row per version, regardless of how many items a holiday or partition has. Both state
    tables grow with the holiday table even when their files are small, so neither is broadcast.
    """
    copies_after = col("copies_after")

    def crossing_delta(threshold: int) -> Column:
        return when(
            is_holiday(),
            (copies_after > threshold).cast("int")
            - (copies_after - col("items") > threshold).cast("int"),
        )

    running_copies = null_to_zero("copies") + F.sum("items").over(
        cumulative_window(DEDUP_KEY, "version")
    )
    deltas_with_copies = deltas.join(
        copies.hint("merge"), DEDUP_KEY, "left"
    ).withColumn("copies_after", running_copies)
    measures = {name: col(name) for name in COUNT_COLUMNS} | {
        "holidays": crossing_delta(0),
        "duplicated_holidays": crossing_delta(1),
    }
    prior_counts = summary.select(
        *PARTITION_KEY, struct(*COUNT_COLUMNS).alias("before")
    )
    totals = {
        name: null_to_zero(f"before.{name}")
        + F.sum(name).over(cumulative_window(PARTITION_KEY, "version"))
        for name in COUNT_COLUMNS
    }
    partition_deltas = sum_by_key(
        [*PARTITION_KEY, "version"], (deltas_with_copies, measures)
    )
    return (
        partition_deltas.join(prior_counts.hint("merge"), PARTITION_KEY, "left")
        .withColumns(totals)
        .drop("before")
    )
