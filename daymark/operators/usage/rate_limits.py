"""Audits of request rate and concurrency limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from daymark.functions.columns import null_to_zero
from daymark.functions.instants import (
    FIVE_MINUTES,
    MINUTE,
    period_number,
    start_of_period,
    to_utc_date,
)
from daymark.operators.ordering import (
    preceding_window,
    cumulative_window,
    with_trailing_sum,
)
from daymark.operators.usage.calls import deduplicate_calls, enforced_tier, tier_limit

# Maximum calls per source IP in any trailing window.
SOURCE_LIMIT = 2_000
SOURCE_WINDOW_SECONDS = FIVE_MINUTES


def find_rate_limit_breaches(events: DataFrame) -> DataFrame:
    """Find the seconds in which a user's calls under a tier exceeded its rate limit."""
    return (
        deduplicate_calls(
            events,
            "user_id",
            tier=enforced_tier(),
            second_start=timestamp_seconds(unix_seconds("ts")),
        )
        .groupBy("user_id", "tier", "second_start")
        .agg(count("*").alias("calls"))
        .withColumn("rate_limit", tier_limit("per_second"))
        .withColumn("excess", col("calls") - col("rate_limit"))
        .filter(col("excess") > 0)
    )


def compute_peak_source_loads(
    events: DataFrame,
    limit: int = SOURCE_LIMIT,
    window_seconds: int = SOURCE_WINDOW_SECONDS,
) -> DataFrame:
    """Compute each source IP's peak call count over a trailing window, and when it exceeded the limit."""
    calls_per_second = (
        deduplicate_calls(
            events.filter(col("source_ip").isNotNull()),
            "source_ip",
            second=unix_seconds("ts"),
        )
        .groupBy("source_ip", "second")
        .count()
    )
    second = col("second")
    exceeds_limit = col("load") > limit
    return (
        with_trailing_sum(
            calls_per_second,
            ["source_ip"],
            "second",
            window_seconds,
            col("count"),
            "load",
        )
        .groupBy("source_ip")
        .agg(
            F.sum("count").alias("calls"),
            F.max("load").alias("peak_load"),
            timestamp_seconds(max_by(second, struct("load", -second))).alias(
                "peak_second"
            ),
            count_if(exceeds_limit).alias("seconds_over"),
            timestamp_seconds(F.min(when(exceeds_limit, second))).alias("first_over"),
        )
    )


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute peak concurrent calls per user, tier and call start date.

    A sweep line (+1 at each start, -1 at each end) avoids pairwise comparisons. Each one-minute
    slice is swept independently to get its net change and local peak. The running total over
    preceding slices then gives the number of calls already in flight.
    """
    user_keys = ["user_id", "tier"]
    slice_keys = ["user_id", "tier", "slice"]
    end_micros = unix_micros("ts")
    start_micros = end_micros - col("response_ms").cast("bigint") * 1_000
    sweep_events = array(
        struct(start_micros.alias("at"), lit(1).alias("change")),
        struct(end_micros.alias("at"), lit(-1).alias("change")),
    )
    slices = (
        deduplicate_calls(
            events.filter(col("response_ms") > 0),
            "user_id",
            "ts",
            "response_ms",
            tier=enforced_tier(),
        )
        .select(*user_keys, inline(sweep_events))
        .withColumn("slice", period_number(timestamp_micros("at"), MINUTE))
        # Ends sort before starts at the same timestamp, so back-to-back calls do not count as overlapping.
        .withColumn(
            "level", F.sum("change").over(cumulative_window(slice_keys, "at", "change"))
        )
        .groupBy(slice_keys)
        .agg(
            F.sum("change").alias("change"),
            F.max(when(col("change") > 0, col("level"))).alias("highest"),
        )
    )
    return (
        slices.withColumn(
            "peak",
            col("highest")
            + null_to_zero(F.sum("change").over(preceding_window(user_keys, "slice"))),
        )
        .filter(col("peak").isNotNull())
        .groupBy(
            *user_keys,
            to_utc_date(start_of_period(col("slice"), MINUTE)).alias("usage_day"),
        )
        .agg(F.max("peak").alias("peak_concurrent"))
        .withColumn("concurrent_limit", tier_limit("concurrent"))
        .withColumn("exceeded", col("peak_concurrent") > col("concurrent_limit"))
    )
