"""Usage tracking and enforcement for daily and monthly quotas."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    trunc,
    unix_micros,
    when,
)

from daymark.functions.columns import null_to_false, null_to_zero, percentage
from daymark.functions.instants import MINUTE, period_number, to_utc_date
from daymark.operators.joins import lookup_join
from daymark.operators.keyed import get_latest_per_key
from daymark.operators.ordering import (
    preceding_window,
    with_running_counts,
    cumulative_window,
)
from daymark.operators.usage.calls import deduplicate_calls, enforced_tier, tier_limit
from daymark.session import materialize, ship_package
from daymark.vocabulary import TIERS, UNLIMITED

# Maximum calls per API key per day under the usage plan.
KEY_DAILY_LIMIT = 10_000

_LIMITED_TIERS = [name for name, tier in TIERS.items() if tier.daily != UNLIMITED]
_OWNER_MONTH_KEY = ["owner_id", "month"]
_OWNER_DAY_KEY = ["owner_id", "day"]


def compute_quota_status(events: DataFrame) -> DataFrame:
    """Compute daily and month-to-date usage per user and day, and whether the tier allows another call."""
    calls = deduplicate_calls(events, "user_id", "ts", tier=enforced_tier()).withColumn(
        "usage_day", to_utc_date("ts")
    )
    month_to_date = cumulative_window(
        ["user_id", trunc("usage_day", "month")], "usage_day"
    )

    def has_remaining_quota(period: str) -> Column:
        return (col(f"{period}_limit") == UNLIMITED) | (
            col(f"{period}_used") < col(f"{period}_limit")
        )

    return (
        get_latest_per_key(
            calls, ["user_id", "usage_day"], ["ts", "event_id"], daily_used=count("*")
        )
        .drop("ts", "event_id")
        .withColumn("monthly_used", F.sum("daily_used").over(month_to_date))
        .withColumns(
            {
                f"{period}_limit": tier_limit(period).cast("bigint")
                for period in ("daily", "monthly")
            }
        )
        .withColumn(
            "allowed", has_remaining_quota("daily") & has_remaining_quota("monthly")
        )
    )


def compute_key_quota_usage(
    events: DataFrame, limit: int = KEY_DAILY_LIMIT
) -> DataFrame:
    """Compute calls, percentage of quota used and overage per API key and day, including unknown keys."""
    return (
        deduplicate_calls(
            events.where(col("api_key").isNotNull()),
            "api_key",
            usage_day=to_utc_date("ts"),
        )
        .groupBy("api_key", "usage_day")
        .agg(count("*").alias("calls"))
        .withColumn("percent_used", percentage("calls", lit(limit)))
        .withColumn("calls_over", greatest(col("calls") - limit, lit(0)))
    )


def _find_at_risk_days(calls: DataFrame) -> DataFrame:
    """Find each owner's days with quota-limited calls, from the first day in the month when a quota could be exceeded.

    ``settled`` counts the calls on earlier days of the month that are guaranteed to have been allowed.
    """
    is_limited = col("tier").isin(_LIMITED_TIERS)
    month_to_date = cumulative_window(_OWNER_MONTH_KEY, "day")
    may_exceed_quota = (col("calls") > col("daily")) | (
        F.sum("calls").over(month_to_date) > col("monthly")
    )
    min_allowed_calls = when(col("contested"), col("unlimited")).otherwise(col("calls"))
    return (
        calls.groupBy(*_OWNER_DAY_KEY)
        .agg(
            count("*").alias("calls"),
            count_if(~is_limited).alias("unlimited"),
            *(
                F.min(when(is_limited, tier_limit(period))).alias(period)
                for period in ("daily", "monthly")
            ),
        )
        .withColumn("month", trunc("day", "month"))
        .withColumn("in_reach", null_to_false(may_exceed_quota))
        .withColumn("contested", bool_or("in_reach").over(month_to_date))
        .withColumn(
            "settled",
            null_to_zero(
                F.sum(min_allowed_calls).over(preceding_window(_OWNER_MONTH_KEY, "day"))
            ),
        )
        .where(col("contested") & col("daily").isNotNull())
        .select(*_OWNER_DAY_KEY, "month", "settled")
    )


def _select_candidate_calls(calls: DataFrame) -> DataFrame:
    """Select the quota-limited calls that could be allowed or be the first rejection, with their available quota.

    Unlimited-tier calls are always allowed, so they are subtracted from the limits here. A tier's calls beyond
    its daily limit plus one are always rejected. This bounds the candidates per owner and day by
    the sum of the daily limits, regardless of call volume.
    """
    tier = col("tier")
    counters = {
        "unlimited_today": ~tier.isin(_LIMITED_TIERS),
        **{name: tier == name for name in _LIMITED_TIERS},
    }
    calls_with_counts = with_running_counts(
        lookup_join(
            calls,
            materialize(_find_at_risk_days(calls), "contested-days"),
            _OWNER_DAY_KEY,
            "inner",
        ),
        _OWNER_DAY_KEY,
        period_number("ts", MINUTE),
        ["ts", "event_id"],
        counters,
    )
    rank_in_tier = coalesce(*(when(tier == name, col(name)) for name in _LIMITED_TIERS))
    return calls_with_counts.where(rank_in_tier <= tier_limit("daily") + 1).select(
        *_OWNER_MONTH_KEY,
        "day",
        tier,
        unix_micros("ts").alias("micros"),
        "event_id",
        (tier_limit("daily") - col("unlimited_today")).alias("daily_room"),
        (tier_limit("monthly") - col("unlimited_today") - col("settled")).alias(
            "monthly_room"
        ),
    )


def _find_first_rejections(contenders: pd.DataFrame) -> pd.DataFrame:
    """Find the first rejected call per tier and day for one owner and month.

    All later calls in that tier are rejected for the rest of the day.
    """
    calls = contenders.sort_values(["micros", "event_id"], ignore_index=True)
    cutoff_indices, prior_days_usage = [], 0
    for _, day_calls in calls.groupby("day"):
        quota = np.minimum(
            day_calls["daily_room"].to_numpy(),
            day_calls["monthly_room"].to_numpy() - prior_days_usage,
        )
        tiers = day_calls["tier"].to_numpy()
        allowed = np.ones(len(day_calls), dtype=bool)
        while (over_quota := np.flatnonzero(allowed & (allowed.cumsum() > quota))).size:
            cutoff = over_quota[0]
            cutoff_indices.append(day_calls.index[cutoff])
            allowed[cutoff:] &= tiers[cutoff:] != tiers[cutoff]
        prior_days_usage += allowed.sum()
    return calls.loc[cutoff_indices, ["owner_id", "day", "tier", "micros", "event_id"]]


def enforce_quotas(identified_calls: DataFrame) -> DataFrame:
    """Assign a ``decision`` to each call from ``identify_callers``. Only allowed calls consume quota.

    Each decision therefore depends on all earlier ones for that owner and month. However, once a call is
    rejected, so are the tier's remaining calls that day. It is enough to find these cutoffs among a small set of
    candidates and compare each call with its cutoff. At-risk days and cutoffs are materialized before
    the joins so that Spark has accurate size statistics and can avoid shuffling the calls.
    """
    ship_package(identified_calls.sparkSession)
    calls = materialize(
        identified_calls.withColumn("day", to_utc_date("ts")), "callers"
    )
    sort_key = struct(unix_micros("ts").alias("micros"), "event_id")
    cutoffs = (
        _select_candidate_calls(calls.where(col("refusal").isNull()))
        .groupBy(_OWNER_MONTH_KEY)
        .applyInPandas(
            _find_first_rejections,
            "owner_id bigint, day date, tier string, micros bigint, event_id bigint",
        )
        .select(*_OWNER_DAY_KEY, "tier", struct("micros", "event_id").alias("cutoff"))
    )
    decision = coalesce(
        "refusal",
        when(sort_key >= col("cutoff"), "quota_exceeded").otherwise("allowed"),
    )
    calls_with_cutoffs = lookup_join(
        calls, materialize(cutoffs, "quota-cutoffs"), [*_OWNER_DAY_KEY, "tier"]
    )
    return calls_with_cutoffs.select(
        "event_id", "owner_id", "tier", decision.alias("decision")
    )
