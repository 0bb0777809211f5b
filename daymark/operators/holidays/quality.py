"""Data quality scores for each calendar's items, and the approval decisions based on them.

Decisions use integer arithmetic, so floating-point error never changes the outcome for a score
exactly on a threshold.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sort_array,
    transform,
    when,
)

from daymark.functions.columns import null_to_zero, percentage, divide_half_up
from daymark.functions.places import is_nationwide, count_non_uppercase
from daymark.functions.text import is_non_empty
from daymark.operators.ordering import top_n_per_group

# Percentage weight of each quality dimension, and fixed scores for the dimensions that are not measured.
DIMENSION_WEIGHTS = {
    "completeness": 30,
    "uniqueness": 20,
    "consistency": 20,
    "timeliness": 10,
    "accuracy": 20,
}
ASSUMED_SCORES = {"consistency": 100, "timeliness": 100, "accuracy": 95}

# Percentage weights for the unified score, and the holidays it checks for consolidation.
UNIFIED_WEIGHTS = {"completeness": 60, "consolidation": 40}
SCORED_NATIONAL_HOLIDAYS = (
    "Christmas Day",
    "New Year's Day",
    "Australia Day",
    "Good Friday",
    "Anzac Day",
)

# Minimum scores for approving the weekly and monthly refreshes without review.
WEEKLY_THRESHOLD = 98
MONTHLY_THRESHOLD = 95

APPROVE, REVIEW = "APPROVE", "REVIEW"
SAMPLES_PER_ISSUE = 5


def recommendation(is_approved: Column) -> Column:
    """Return APPROVE where the condition is true, otherwise REVIEW."""
    return when(is_approved, APPROVE).otherwise(REVIEW)


def _is_complete() -> Column:
    has_required_fields = (
        is_non_empty("holiday_name")
        & is_non_empty("country")
        & is_non_empty("holiday_type")
    )
    return col("holiday_date").isNotNull() & has_required_fields


def weighted_score(
    scaled_scores: Mapping[str, Column],
    records: Column,
    weights: Mapping[str, int] = DIMENSION_WEIGHTS,
) -> Column:
    """Return the weighted mean of the non-null dimension scores, rounded half up.

    ``scaled_scores`` holds each dimension's percentage multiplied by ``records``, giving an integer.
    """
    weighted_sum = sum(
        null_to_zero(scaled_scores[name]) * weights[name] for name in scaled_scores
    )
    total_weight = sum(
        scaled_scores[name].isNotNull().cast("int") * weights[name]
        for name in scaled_scores
    )
    return null_to_zero(divide_half_up(weighted_sum, total_weight * records)).cast(
        "int"
    )


def score_dimensions(
    store_df: DataFrame, threshold: int = WEEKLY_THRESHOLD
) -> DataFrame:
    """Score each calendar on the five quality dimensions. Items with the same country and date are duplicates."""
    record_count = col("total_records")
    scaled_scores = {
        "completeness": col("_complete") * 100,
        "uniqueness": col("_distinct") * 100,
        **{name: record_count * score for name, score in ASSUMED_SCORES.items()},
    }
    return (
        store_df.groupBy("calendar_id", "country", "holiday_date")
        .agg(count("*").alias("_items"), count_if(_is_complete()).alias("_complete"))
        .groupBy("calendar_id")
        .agg(
            F.sum("_items").alias("total_records"),
            F.sum("_complete").alias("_complete"),
            count("*").alias("_distinct"),
        )
        .select(
            "calendar_id",
            record_count,
            *(
                (scaled_score / record_count).alias(name)
                for name, scaled_score in scaled_scores.items()
            ),
            weighted_score(scaled_scores, record_count).alias("quality_score"),
        )
        .withColumn("recommendation", recommendation(col("quality_score") >= threshold))
    )


def score_consolidation(
    store_df: DataFrame, threshold: int = MONTHLY_THRESHOLD
) -> DataFrame:
    """Score each calendar on completeness and on the share of national holiday items marked nationwide."""
    is_national = col("holiday_name").isin(*SCORED_NATIONAL_HOLIDAYS)
    counts_df = store_df.groupBy("calendar_id").agg(
        count("*").alias("total_records"),
        count_if(_is_complete() & col("regions").isNotNull()).alias("_complete"),
        # Keep the denominator at least 1, so a calendar without national items scores as fully consolidated.
        greatest(count_if(is_national), lit(1)).alias("_national"),
        count_if(is_national & ~is_nationwide("regions")).alias("_scattered"),
    )
    record_count, complete_count, national_count, unconsolidated_count = (
        col(name).cast("decimal(15, 0)")
        for name in ("total_records", "_complete", "_national", "_scattered")
    )
    weighted_sum = (
        complete_count * national_count * UNIFIED_WEIGHTS["completeness"]
        + (national_count - unconsolidated_count)
        * record_count
        * UNIFIED_WEIGHTS["consolidation"]
    )
    return counts_df.select(
        "calendar_id",
        "total_records",
        percentage(complete_count, record_count).alias("completeness"),
        percentage(national_count - unconsolidated_count, national_count).alias(
            "consolidation"
        ),
        (weighted_sum.cast("double") / (record_count * national_count)).alias(
            "quality_score"
        ),
        recommendation(weighted_sum >= record_count * national_count * threshold).alias(
            "recommendation"
        ),
    )


def validate_items(
    store_df: DataFrame, max_samples: int = SAMPLES_PER_ISSUE
) -> DataFrame:
    """Count non-uppercase regions and missing data sources per calendar, sampling the first keys of each issue type."""
    sample_columns = {
        "case_issues": "case_samples",
        "missing_metadata": "metadata_samples",
    }
    items_df = store_df.select(
        "calendar_id",
        "pk",
        "sk",
        count_non_uppercase("regions").alias("case_issues"),
        col("data_source").isNull().cast("int").alias("missing_metadata"),
    )
    issue_types = concat(
        *(
            array_repeat(lit(issue_type), col(issue_type))
            for issue_type in sample_columns
        )
    )
    issues_df = items_df.select(
        "calendar_id", "pk", "sk", explode(issue_types).alias("kind")
    )

    def aggregate_sample_keys(issue_type: str) -> Column:
        keys = sort_array(
            collect_list(when(col("kind") == issue_type, array("pk", "sk")))
        )
        return array_join(transform(keys, lambda key: array_join(key, "|")), ";").alias(
            sample_columns[issue_type]
        )

    samples_df = top_n_per_group(
        issues_df, ["calendar_id", "kind"], ["pk", "sk"], max_samples, "_place"
    )
    issue_count = col("case_issues") + col("missing_metadata")
    return (
        items_df.groupBy("calendar_id")
        .agg(
            count("*").alias("total_items"),
            *(F.sum(issue_type).alias(issue_type) for issue_type in sample_columns),
        )
        .withColumns(
            {
                "issues_found": issue_count,
                "passed": issue_count == 0,
                "score": 100 - percentage(issue_count, "total_items"),
            }
        )
        .join(
            samples_df.groupBy("calendar_id").agg(
                *map(aggregate_sample_keys, sample_columns)
            ),
            "calendar_id",
            "left",
        )
        .fillna("", list(sample_columns.values()))
    )
