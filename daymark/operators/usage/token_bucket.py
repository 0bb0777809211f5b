"""Token-bucket throttling of API calls, in event-time or arrival order.

Each decision depends on earlier ones for the same key, but calls are not replayed sequentially: ``token_slots``
evaluates them all with window functions over short time slots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, unix_micros

from daymark.functions.columns import truncating_divide
from daymark.functions.instants import MINUTE, period_number
from daymark.operators.joins import lookup_join
from daymark.operators.ordering import with_preceding_max
from daymark.operators.usage.calls import deduplicate_calls
from daymark.operators.usage.token_slots import throttle_by_slots
from daymark.operators.usage.usage_plan import STANDARD_PLAN, UNITS_PER_TOKEN, UsagePlan

ARRIVAL_ORDER = ["received_at", "event_id"]


def whole_tokens(level: Column) -> Column:
    """Convert a bucket level to whole tokens, truncating any fraction."""
    return truncating_divide(level, UNITS_PER_TOKEN).cast("int")


def throttle_recorded_calls(
    events: DataFrame, plan: UsagePlan = STANDARD_PLAN
) -> DataFrame:
    """Throttle each API key's calls in event-time order. Calls without a key are excluded."""
    calls = deduplicate_calls(
        events.filter(col("api_key").isNotNull()), "api_key", clock=unix_micros("ts")
    )
    decisions = throttle_by_slots(calls, ["clock", "event_id"], plan)
    return decisions.select(
        "event_id",
        "api_key",
        "allowed",
        whole_tokens(col("level")).alias("tokens_left"),
    )


def throttle_arrivals(
    calls: DataFrame, bucket_state: DataFrame | None, plan: UsagePlan = STANDARD_PLAN
) -> DataFrame:
    """Throttle deduplicated calls with API keys in arrival order, adding each call's ``level`` and ``clock``.

    A key's clock is its running maximum event time, so late-arriving calls do not refill the bucket. ``bucket_state``
    contains the last level (``held``) and clock (``held_at``) of each previously seen key.
    """
    arrivals = calls.select(
        "api_key", *ARRIVAL_ORDER, unix_micros("ts").alias("made_at")
    )
    minute = period_number("received_at", MINUTE)
    clock = greatest("clock", "made_at")
    calls_with_clock = with_preceding_max(
        arrivals, ["api_key"], minute, ARRIVAL_ORDER, col("made_at"), "clock"
    )
    if bucket_state is not None:
        calls_with_clock = lookup_join(calls_with_clock, bucket_state, ["api_key"])
        clock = greatest(clock, "held_at")
    calls_with_clock = calls_with_clock.withColumns({"clock": clock, "minute": minute})
    decisions = throttle_by_slots(calls_with_clock, ARRIVAL_ORDER, plan, ["minute"])
    return decisions.select("api_key", *ARRIVAL_ORDER, "allowed", "level", "clock")
