"""API key authentication, usage tracking and revocation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from daymark.functions.columns import (
    first_failed_check,
    null_to_false,
    alias_columns,
    null_to_zero,
)
from daymark.functions.text import join_with_commas
from daymark.operators.joins import lookup_join
from daymark.operators.keyed import get_latest_per_key
from daymark.operators.requests import filter_by_kind
from daymark.operators.usage.calls import deduplicate_calls, enforced_tier

_USER_KEY_COLUMNS = ["user_id", "key_id"]


def is_expired(as_of: Column) -> Column:
    """Return whether the key expired before ``as_of``. Keys with a null ``expires_at`` never expire."""
    return null_to_false(col("expires_at") < as_of)


def is_usable(as_of: Column) -> Column:
    """Return whether the key is active and unexpired at ``as_of``."""
    return col("is_active") & ~is_expired(as_of)


def _deduplicate_api_keys(api_keys: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Deduplicate on non-null ``api_key``, keeping the row with the lowest ``key_id``."""
    issued = api_keys.filter(col("api_key").isNotNull()).select(
        "api_key", "key_id", "is_active", "expires_at", *extra_cols
    )
    return get_latest_per_key(issued, ["api_key"], [bitwise_not("key_id")])


def identify_callers(events: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Resolve each call to an ``owner_id`` and enforced ``tier``, or to a ``refusal`` reason if its key is rejected.

    Calls with an API key use the key's owner and tier. Calls without one are attributed to the signed-in user.
    """
    is_signed_in = col("api_key").isNull()
    is_accepted = col("refusal").isNull()
    checks = {
        "unknown_key": col("key_id").isNotNull(),
        "inactive_key": col("is_active"),
        "expired_key": ~is_expired(col("ts")),
    }
    caller = struct(col("user_id").alias("owner_id"), enforced_tier().alias("tier"))
    identity = when(is_accepted, when(is_signed_in, caller).otherwise(col("_holder")))
    calls = deduplicate_calls(events, "ts", "user_id", "tier", "api_key")
    return (
        lookup_join(
            calls, _deduplicate_api_keys(api_keys, caller.alias("_holder")), ["api_key"]
        )
        .withColumn("refusal", when(~is_signed_in, first_failed_check(checks)))
        .select(
            "event_id",
            "ts",
            *alias_columns({name: identity[name] for name in ("owner_id", "tier")}),
            "refusal"
        )
    )


def key_uses(api_keys: DataFrame, events: DataFrame) -> DataFrame:
    """Return events whose API key was usable at event time, with the matching ``key_id``."""
    matched_events = lookup_join(
        events, _deduplicate_api_keys(api_keys), ["api_key"], "inner"
    )
    return matched_events.filter(is_usable(col("ts"))).select(
        "event_id", "key_id", "ts", "received_at"
    )


def add_key_usage(api_keys: DataFrame, usage_events: DataFrame) -> DataFrame:
    """Update each key's usage from deduplicated ``key_uses`` rows, reporting the increment as ``new_calls``."""
    totals = usage_events.groupBy("key_id").agg(
        count("*").alias("_calls"), F.max("ts").alias("_last_call")
    )
    updates = {
        "new_calls": null_to_zero("_calls"),
        "usage_count": null_to_zero("usage_count") + null_to_zero("_calls"),
        "last_used_at": greatest("last_used_at", "_last_call"),
    }
    return (
        api_keys.join(totals, "key_id", "left")
        .withColumns(updates)
        .drop("_calls", "_last_call")
    )


def select_revocations(requests: DataFrame) -> DataFrame:
    """Select the key revocation commands from the requests."""
    return filter_by_kind(requests, "revoke_key").select(
        "request_id", "ts", *_USER_KEY_COLUMNS
    )


def revoke_keys(api_keys: DataFrame, revocations: DataFrame) -> DataFrame:
    """Apply revocation commands to the API key table. Users can only revoke their own keys."""
    totals = revocations.groupBy(_USER_KEY_COLUMNS).agg(
        count("*").alias("commands"), F.min("ts").alias("first_command_at")
    )
    is_revoked = col("commands").isNotNull()
    is_active = col("is_active")
    updates = {
        "is_active": is_active & ~is_revoked,
        "changed": is_active & is_revoked,
        "commands": null_to_zero("commands"),
    }
    return api_keys.join(totals, _USER_KEY_COLUMNS, "left").withColumns(updates)


def stray_commands(api_keys: DataFrame, revocations: DataFrame) -> DataFrame:
    """Return revocation commands that match no key owned by the requesting user."""
    return revocations.join(api_keys, _USER_KEY_COLUMNS, "left_anti")


def build_key_inventory(api_keys: DataFrame, as_of: datetime) -> DataFrame:
    """Count each user's usable, revoked and expired keys, and list the usable key IDs."""
    as_of_ts = lit(as_of)
    return api_keys.groupBy("user_id").agg(
        count("*").alias("total_keys"),
        count_if(is_usable(as_of_ts)).alias("usable_keys"),
        count_if(~col("is_active")).alias("revoked_keys"),
        count_if(col("is_active") & is_expired(as_of_ts)).alias("expired_keys"),
        null_to_zero(F.sum("usage_count")).alias("total_usage"),
        join_with_commas(
            sort_array(collect_list(when(is_usable(as_of_ts), col("key_id"))))
        ).alias("usable_key_ids"),
    )
