"""Exact token-bucket throttling without replaying each key's calls sequentially.

Time is divided into *slots* slightly shorter than an empty bucket takes to refill. Within a slot, the bucket can
overflow and then empty, but not the reverse, so every decision can be derived from the slot's opening
*balance* and the running minimum and maximum of

    demand = cumulative tokens requested in the slot - cumulative tokens refilled in the slot

Overflow caps the balance based on the minimum demand. Each rejection refunds one token, which raises the
balance to the maximum demand. Both are computed with window functions over the slot.

Propagating balances between slots is sequential, but reads only one small row per slot, and blocks of slots
run in parallel: once even an empty bucket would have overflowed, the balance is independent of earlier state.
A final pass per key resolves the slots before that point. Apart from a few per block, these are overloaded
slots, so there is at most about one per ``burst`` calls, and their number is also bounded by the time range.
Python workers never process individual calls, or slots with an idle gap on both sides.

Calls are scanned once and shuffled by slot once. That shuffle is reused for balance propagation and the decisions.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    when,
)

from daymark.functions.columns import floor_to_multiple, null_to_false, alias_columns
from daymark.operators.ordering import preceding_window, cumulative_window
from daymark.operators.usage.usage_plan import UNITS_PER_TOKEN, UsagePlan
from daymark.session import ship_package

SLOTS_PER_BLOCK = 2_048

_CHAIN_COLUMNS = (
    "_starts_chain",
    "_known",
    "_opening",
    "_ceiling",
    "_highest",
    "_net_gain",
)


def _propagate_balances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate balances through sorted chains of slots and flag the opening balances that are known exactly.

    Each slot caps the balance at its ceiling, raises it to its maximum demand and adds the net gain up to the
    next slot. A chain with an unknown initial balance tracks a lower bound, which becomes exact once it overflows.
    """
    balance, is_exact = 0, False
    for batch in batches:
        opening_balances, known_flags = [], []
        for starts_chain, is_known, opening, ceiling, max_demand, net_gain in zip(
            *(batch[c].to_pylist() for c in _CHAIN_COLUMNS)
        ):
            if starts_chain:
                balance, is_exact = (opening, True) if is_known else (-math.inf, False)
            opening_balances.append(balance if is_exact else opening)
            known_flags.append(is_exact)
            is_exact = is_exact or balance >= ceiling
            balance = min(balance, ceiling)
            # Rejections refund whole tokens, so preserve the fractional part when raising the balance.
            fraction = (balance - max_demand) % UNITS_PER_TOKEN if is_exact else 0
            balance = max(balance, max_demand + fraction) + net_gain
        columns = dict(zip(batch.column_names, batch.columns)) | {
            "_opening": opening_balances,
            "_known": known_flags,
        }
        yield pa.record_batch(columns, schema=batch.schema)


def _ceiling(min_demand: Column, plan: UsagePlan) -> Column:
    return min_demand + (plan.capacity - UNITS_PER_TOKEN)


def _raise_to_demand(balance: Column, max_demand: Column) -> Column:
    return greatest(
        balance, max_demand + pmod(balance - max_demand, lit(UNITS_PER_TOKEN))
    )


def _propagate_by_partition(
    slots: DataFrame,
    slot_keys: Sequence[str],
    plan: UsagePlan,
    partition: Column,
    before: Column,
    after: Column,
) -> DataFrame:
    """Propagate balances within each key and ``partition``, dropping isolated slots.

    Each partition must assume that neighbouring slots start at ``before`` and ``after``, unless those are null.
    """
    key, *order_by = slot_keys
    slot = col("_slot")
    window = Window.partitionBy(key, "_lane").orderBy(*order_by)
    previous_slot = lag(slot).over(window)
    next_slot = lead(slot).over(window)
    refill_gap = plan.slot_micros + plan.refill_micros
    is_refilled = ~null_to_false(slot - coalesce(previous_slot, before) < refill_gap)
    link_columns = {
        "_is_carried": when(col("_known"), col("_is_carried")).otherwise(~is_refilled),
        "_known": col("_known") | is_refilled,
        "_starts_chain": col("_known") | is_refilled | previous_slot.isNull(),
        "_ends_lane": next_slot.isNull(),
        "_until_next": least(coalesce(next_slot, after) - slot, lit(refill_gap)),
    }
    linked_slots = (
        slots.withColumn("_lane", partition)
        .withColumns(link_columns)
        .filter(col("_is_carried") | (col("_until_next") < refill_gap))
        .withColumn(
            "_net_gain",
            col("_until_next") * plan.rate - col("_calls") * UNITS_PER_TOKEN,
        )
        .sortWithinPartitions(key, "_lane", *order_by)
    )
    ship_package(slots.sparkSession)
    return linked_slots.mapInArrow(_propagate_balances, linked_slots.schema)


def _compute_opening_balances(
    calls: DataFrame, slot_keys: Sequence[str], plan: UsagePlan
) -> DataFrame:
    """Compute the opening balance of each slot that follows another too closely to guarantee a full refill."""
    slots = calls.groupBy(*slot_keys).agg(
        count("*").alias("_calls"),
        F.min("_opening").alias("_opening"),
        _ceiling(F.min("_demand"), plan).alias("_ceiling"),
        F.max("_demand").alias("_highest"),
        *alias_columns(dict.fromkeys(("_known", "_is_carried"), lit(False))),
    )
    block_micros = plan.slot_micros * SLOTS_PER_BLOCK
    null_bound = lit(None).cast("bigint")
    block = floor_to_multiple("_slot", block_micros)
    within_blocks = _propagate_by_partition(
        slots, slot_keys, plan, block, block - plan.slot_micros, block + block_micros
    )
    # Resolved slots stay partitioned by block. Unresolved slots and each block's last slot share one partition per key.
    partition = when(col("_known") & ~col("_ends_lane"), block)
    across_blocks = _propagate_by_partition(
        within_blocks, slot_keys, plan, partition, null_bound, null_bound
    )
    return across_blocks.filter("_is_carried").select(
        *slot_keys, col("_opening").alias("_carried")
    )


def throttle_by_slots(
    calls: DataFrame,
    order_by: Sequence[str],
    plan: UsagePlan,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Add an ``allowed`` flag and the resulting bucket ``level`` to each call.

    Calls must have an ``api_key`` and a ``clock`` in microseconds that is non-decreasing in ``order_by`` order.
    Buckets start full unless the calls include their key's prior state: level ``held`` at clock ``held_at``.
    ``split_by`` names additional columns, also non-decreasing in that order, that subdivide slots when
    the clock may not advance.
    """
    slot_keys = ["api_key", "_slot", *split_by]
    offset = pmod("clock", lit(plan.slot_micros))
    opening = lit(plan.capacity).cast("bigint")
    if "held" in calls.columns:
        elapsed_micros = least(col("_slot") - col("held_at"), lit(plan.refill_micros))
        opening = least(opening, col("held") + elapsed_micros * plan.rate)
    running_window = cumulative_window(slot_keys, *order_by)
    prior_window = preceding_window(slot_keys, *order_by)
    slotted_calls = (
        calls.withColumn("_slot", col("clock") - offset)
        .repartition(*slot_keys)
        .withColumns(
            {
                "_opening": opening,
                "_demand": count("*").over(running_window) * UNITS_PER_TOKEN
                - offset * plan.rate,
            }
        )
    )
    demand = col("_demand")
    running_bounds = {
        "_ceiling": _ceiling(F.min(demand).over(running_window), plan),
        "_highest_before": F.max(demand).over(prior_window),
    }
    balance = least(coalesce("_carried", "_opening"), "_ceiling")
    prior_max_demand = col("_highest_before")
    return (
        slotted_calls.withColumns(running_bounds)
        .join(
            _compute_opening_balances(slotted_calls, slot_keys, plan).hint("merge"),
            slot_keys,
            "left",
        )
        .select(
            *calls.columns,
            (_raise_to_demand(balance, prior_max_demand) >= demand).alias("allowed"),
            (
                _raise_to_demand(balance, greatest(prior_max_demand, demand)) - demand
            ).alias("level"),
        )
    )
