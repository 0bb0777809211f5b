"""Monthly invoices: a plan's base fee plus per-call overage charges."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct, trunc, when

from daymark.functions.columns import translate
from daymark.functions.instants import to_utc_date
from daymark.operators.usage.calls import deduplicate_calls
from daymark.vocabulary import DEFAULT_TIER


class Price(NamedTuple):
    """Pricing for a tier, in dollars. All fields are None for tiers with custom pricing."""

    base_fee: float | None = None
    included_calls: int | None = None
    per_further_call: float | None = None


# Default pricing by tier.
PRICES = {
    "free": Price(0, 1_000, 0),
    "starter": Price(29, 50_000, 0.001),
    "growth": Price(149, 500_000, 0.0005),
    "scale": Price(499, 2_000_000, 0.0002),
    "enterprise": Price(),
}


def invoices(events: DataFrame, prices: Mapping[str, Price] = PRICES) -> DataFrame:
    """Build one invoice per user and UTC month.

    The whole month is billed at the tier of its latest call, or at the default tier if that one is not in ``prices``.
    """
    base_fee, included_calls, overage_rate = (
        translate("tier", dict(zip(prices, values))).cast(data_type)
        for values, data_type in zip(
            zip(*(Price(*price) for price in prices.values())),
            ("double", "bigint", "double"),
        )
    )
    latest_tier = max_by("tier", struct("ts", "event_id"))
    billed_tier = when(latest_tier.isin(*prices), latest_tier).otherwise(DEFAULT_TIER)
    excess_calls = col("calls") - included_calls
    overage_calls = when(excess_calls < 0, 0).otherwise(excess_calls)
    invoice_columns = {
        "included_calls": included_calls,
        "overage_calls": overage_calls,
        "base_fee": base_fee,
        "overage_fee": overage_calls * overage_rate,
        "amount_due": base_fee + overage_calls * overage_rate,
    }
    return (
        deduplicate_calls(events, "user_id", "ts", "tier")
        .groupBy("user_id", trunc(to_utc_date("ts"), "month").alias("month_start"))
        .agg(billed_tier.alias("tier"), count("*").alias("calls"))
        .withColumns(invoice_columns)
    )
