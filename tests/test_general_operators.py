"""Skew-resistant operators match the equivalent window or join and distribute hot keys across partitions."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from daymark.operators import joins, keyed, ordering
from daymark.operators.pages import PageBoundaries
from daymark.operators.percentiles import compute_exact_statistics
from daymark.operators.tallies import sum_by_key
from tests.support import assert_rows, collect_dicts, collect_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which every third row has key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50)
    return spark.range(-1500, 1500, numPartitions=6).withColumns(
        {"key": key, "value": pmod(F.hash("id"), lit(97))}
    )


def test_running_counts_match_window_function(skewed):
    is_even = col("value") % 2 == 0
    window = Window.partitionBy("key")
    actual_df = ordering.with_running_counts(
        skewed, ["key"], floor(col("id") / 70), ["id"], {"evens": is_even}
    )
    expected_df = skewed.select("*", count_if(is_even).over(window.orderBy("id")))
    assert_rows(actual_df, collect_tuples(expected_df))


def test_preceding_max_matches_window_function(skewed):
    actual_df = ordering.with_preceding_max(
        skewed, ["key"], floor(col("id") / 70), ["id"], col("value"), "peak"
    )
    assert_rows(
        actual_df,
        collect_tuples(
            skewed.select(
                "*", F.max("value").over(ordering.preceding_window(["key"], "id"))
            )
        ),
    )


def test_trailing_sum_spans_block_boundaries(skewed):
    expected_sum = F.sum("value").over(
        Window.partitionBy("key").orderBy("id").rangeBetween(-6, 0)
    )
    actual_df = ordering.with_trailing_sum(
        skewed, ["key"], "id", 7, col("value"), "sum"
    )
    assert_rows(actual_df, collect_tuples(skewed.select("*", expected_sum)))


def test_global_row_number_is_consecutive_across_partitions(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = [desc("value"), "id"]
    expected_df = skewed.select("*", row_number().over(Window.orderBy(*order_by)))
    assert_rows(
        ordering.with_global_row_number(skewed, order_by, "rank"),
        collect_tuples(expected_df),
    )
    assert ordering.with_global_row_number(skewed.limit(0), order_by, "rank").isEmpty()


def test_exclusive_prefix_sum_accumulates_across_partitions(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected_df = skewed.select(
        "*", F.sum("value").over(Window.orderBy("key", "id")) - col("value")
    )
    assert_rows(
        ordering.with_exclusive_prefix_sum(skewed, ["key", "id"], "value", "total"),
        collect_tuples(expected_df),
    )


def test_group_row_number_is_consecutive_across_partitions(skewed, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    window = Window.partitionBy("key")
    order_by = [desc("value"), "id"]
    expected_df = skewed.select(
        "*", row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert_rows(
        ordering.with_group_row_number(skewed, ["key"], order_by, "number", "size"),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize(("per_salt", "n_fences"), [(100, 10), (2_000, 0)])
def test_paged_row_numbers_match_window_function_and_split_only_hot_key(
    skewed, settings, per_salt, n_fences
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    text = concat(lit(["", "é", "\uffee", "\U0001f642"])[col("value") % 4], "id")
    df = skewed.select(
        "key",
        pmod("id", lit(2)).alias("half"),
        when(col("value") > 2, text).alias("text"),
    )
    boundaries = PageBoundaries.of(
        joins.SkewedKeys.of(df, df, ["key"], per_salt), df, "text"
    )
    assert len(boundaries.fences) == n_fences

    numbered_df = boundaries.number(df, ["key", "half"], "number", "size")
    window = Window.partitionBy("key", "half")
    expected_df = df.select(
        "*", F.count("text").over(window.orderBy("text")), F.count("text").over(window)
    )
    actual_rows = collect_tuples(numbered_df.withColumn("task", spark_partition_id()))
    assert [row[:-1] for row in actual_rows] == collect_tuples(expected_df)
    partition_counts = Counter(
        group for group, _partition_id in {(row[:2], row[-1]) for row in actual_rows}
    )
    assert {key for (key, _half), count in partition_counts.items() if count > 1} == (
        {0} if n_fences else set()
    )


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark, settings):
    settings(
        {
            **NO_BROADCAST,
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(90_000, numPartitions=8).withColumn("key", key)
    lookup_df = (
        spark.range(50)
        .groupBy(col("id").cast("int").cast("bigint").alias("key"))
        .count()
    )
    totals_df = (
        joins.lookup_join(df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum("count"), F.max("id"))
    )
    assert (0, 30_000, 89_997) in [tuple(row) for row in totals_df.collect()]
    assert re.search(
        r"Join\(skew=true\)", totals_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("row_count", "partner_count", "per_salt"),
    [(3000, 21, 50), (6, 3000, 50), (30, 21, 1)],
)
def test_salted_join_matches_left_join_and_distributes_hot_key(
    skewed, settings, row_count, partner_count, per_salt
):
    settings({**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    left_df = skewed.filter(col("id") < row_count - 1500)
    right_df = skewed.filter(col("id") < partner_count - 1500).select(
        "key", col("id").alias("partner")
    )
    joined_df = joins.salted_join(left_df, right_df, ["key"], "id", "partner", per_salt)
    assert_rows(joined_df, collect_tuples(left_df.join(right_df, "key", "left")))
    key_partitions = collect_dicts(
        joined_df.select("key", spark_partition_id().alias("task"))
    )
    assert len({row["task"] for row in key_partitions if row["key"] == 0}) > 1


def test_upsert_delete_key_filter_and_change_feed(spark):
    old_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "c")], "key int, text string"
    )
    updates_df = spark.createDataFrame([(2, "b"), (4, None)], old_df.schema)
    new_df = keyed.delete_keys(
        keyed.upsert(old_df, updates_df, ["key"]), old_df.filter("key = 3"), ["key"]
    )
    assert_rows(new_df, [(1, "a"), (2, "b"), (4, None)])
    assert_rows(keyed.build_key_filter(updates_df, ["key"])(old_df), [(2, None)])
    changes_df = keyed.compute_change_feed(
        old_df, new_df, ["key"], {"text": col("text")}
    )
    assert_rows(
        changes_df,
        [(2, "update", None, "b"), (3, "delete", "c", None), (4, "insert", None, None)],
    )


def test_exact_percentiles_are_not_interpolated(spark):
    df = spark.range(1, 101).withColumn("key", lit("k"))
    assert_rows(
        compute_exact_statistics(df, ["key"], "id", [50, 90, 99]),
        [("k", 100, 1, 100, 50.5, 51, 91, 100)],
    )


def test_sum_by_key_includes_all_keys_and_defaults_to_zero(spark):
    totals_df = sum_by_key(
        ["id"],
        (spark.range(2), {"seen": True}),
        (spark.range(1, 3), {"tens": col("id") * 10}),
    )
    assert_rows(totals_df, [(0, 1, 0), (1, 1, 10), (2, 0, 20)])
