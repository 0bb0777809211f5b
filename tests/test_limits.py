"""Compare quota and token bucket results with a sequential replay of every call. All API keys are synthetic."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from random import Random

import pytest

from daymark.operators.usage import token_slots
from daymark.operators.usage.usage_plan import UsagePlan
from daymark.plans.usage.limits import call_authorization, token_bucket_throttle
from daymark.streaming.usage import stream_token_bucket
from daymark.vocabulary import TIERS
from tests.support import assert_rows, at, read_input_rows, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)


def _calls(source, *sort_columns):
    calls = {
        event["event_id"]: event for event in read_input_rows(source, "usage_events")
    }
    return sorted(
        calls.values(), key=lambda call: [call[column] for column in sort_columns]
    )


def _replay_token_buckets(calls, plan):
    """Yield (call, allowed, remaining whole tokens) for each call that has an API key."""
    buckets = {}
    for call in calls:
        if call["api_key"] is not None:
            tokens, last_refill = buckets.get(call["api_key"], (plan.burst, call["ts"]))
            now = max(last_refill, call["ts"])
            tokens = min(
                plan.burst,
                tokens
                + Fraction(
                    (now - last_refill) // ONE_MICROSECOND * plan.rate, 1_000_000
                ),
            )
            allowed = tokens >= 1
            buckets[call["api_key"]] = tokens - allowed, now
            yield call, allowed, int(tokens - allowed)


def _replay_quotas(source):
    keys = {
        key["api_key"]: key
        for key in sorted(
            read_input_rows(source, "api_keys"), key=lambda key: -key["key_id"]
        )
    }
    usage = Counter()
    for call in _calls(source, "ts", "event_id"):
        signed_in_user = {**call, "is_active": True, "expires_at": None}
        principal = (
            signed_in_user if call["api_key"] is None else keys.get(call["api_key"])
        )
        if principal is None:
            yield call["event_id"], None, None, "unknown_key"
        elif not principal["is_active"]:
            yield call["event_id"], None, None, "inactive_key"
        elif principal["expires_at"] and principal["expires_at"] < call["ts"]:
            yield call["event_id"], None, None, "expired_key"
        else:
            user_id = principal["user_id"]
            tier = principal["tier"] if principal["tier"] in TIERS else "free"
            day = (user_id, f"{call['ts']:%F}")
            month = (user_id, f"{call['ts']:%Y-%m}")
            allowed = tier == "enterprise" or (
                usage[day] < TIERS[tier].daily and usage[month] < TIERS[tier].monthly
            )
            usage.update([day, month] if allowed else [])
            yield call["event_id"], user_id, tier, (
                "allowed" if allowed else "quota_exceeded"
            )


@pytest.fixture
def throttle_by(settings, monkeypatch):
    """Return a function that sets the slot block size. Arrow batches are kept small so that blocks span them."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})

    def set_block_size(method):
        if method == "slots in short blocks":
            monkeypatch.setattr(token_slots, "SLOTS_PER_BLOCK", 7)

    return set_block_size


@pytest.fixture(scope="module")
def bursts(tmp_path_factory):
    """Generate bursts of calls that drain the token buckets, with pauses close to the refill time."""
    rng, calls = Random(2), []
    for key in ("made-up-a", "made-up-b", "made-up-c"):
        now = at("1969-12-31 23:59:30")
        for _ in range(60):
            now += (
                rng.choice(
                    [0, 700_000, 1_985_000, 1_990_000, 1_995_000, 2_000_000, 3_990_000]
                )
                * ONE_MICROSECOND
            )
            max_gap_us = rng.choice([0, 300, 9_000, 20_000])
            for _ in range(rng.choice([1, 2, 150, 260])):
                now += rng.randint(0, max_gap_us) * ONE_MICROSECOND
                received_at = now.replace(microsecond=0) + timedelta(
                    seconds=rng.choice([1] * 30 + [-3, 70])
                )
                calls.append(
                    {
                        "event_id": rng.getrandbits(60),
                        "api_key": key,
                        "ts": now,
                        "received_at": received_at,
                    }
                )
    return write_tables(
        tmp_path_factory.mktemp("bursts"), usage_events=calls + calls[::7]
    )


@pytest.fixture(scope="module")
def heavy_use(tmp_path_factory):
    """Generate calls from users with mixed tiers who hit daily and monthly quotas across a month boundary."""
    rng, calls = Random(3), []
    usage_profiles = {
        1: (["free"] * 8 + ["starter", "enterprise"], [1_300] * 14),
        2: (
            ["free"] + ["starter"] * 8 + ["growth", "enterprise"],
            [900, 13_000, 1_500],
        ),
        3: (["free"], [1_000, 1_001, 999] * 4),
    }
    for user_id, (tiers, daily_calls) in usage_profiles.items():
        for day, count in enumerate(daily_calls):
            for _ in range(count):
                ts = at("2025-03-20") + timedelta(day, minutes=rng.randrange(24 * 60))
                calls.append(
                    {
                        "event_id": len(calls),
                        "user_id": user_id,
                        "tier": rng.choice(tiers),
                        "ts": ts,
                    }
                )
    return write_tables(tmp_path_factory.mktemp("heavy-use"), usage_events=calls)


@pytest.mark.parametrize("tables", ["sample", "awkward", "heavy_use"])
def test_authorization_matches_sequential_replay(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert_rows(call_authorization(spark, source), _replay_quotas(source))


@pytest.mark.parametrize("method", ["slots", "slots in short blocks"])
@pytest.mark.parametrize(
    ("tables", "plan"),
    [
        ("sample", UsagePlan()),
        ("awkward", UsagePlan(3, 2)),
        ("bursts", UsagePlan()),
        ("bursts", UsagePlan(7, 14)),
        ("bursts", UsagePlan(150, 1)),
    ],
)
def test_throttling_matches_sequential_replay(
    spark, request, throttle_by, tables, plan, method
):
    throttle_by(method)
    source = request.getfixturevalue(tables)
    replayed = _replay_token_buckets(_calls(source, "ts", "event_id"), plan)
    expected = [
        (call["event_id"], call["api_key"], allowed, tokens_left)
        for call, allowed, tokens_left in replayed
    ]
    assert {allowed for _, _, allowed, _ in expected} == {True, False}
    assert_rows(token_bucket_throttle(spark, source, plan.rate, plan.burst), expected)


@pytest.mark.parametrize(
    ("tables", "batches", "method"),
    [
        ("sample", 2, "slots"),
        ("awkward", 3, "slots"),
        ("bursts", 5, "slots"),
        ("bursts", 5, "slots in short blocks"),
    ],
)
def test_streaming_throttling_matches_replay_in_arrival_order(
    spark, request, throttle_by, tables, batches, method
):
    throttle_by(method)
    source = request.getfixturevalue(tables)
    decisions_by_key = defaultdict(list)
    for call, allowed, tokens_left in _replay_token_buckets(
        _calls(source, "received_at", "event_id"), UsagePlan()
    ):
        decisions_by_key[call["api_key"]].append(
            (call["event_id"], allowed, tokens_left)
        )
    expected = []
    for key, decisions in decisions_by_key.items():
        throttled = [event_id for event_id, allowed, _ in decisions if not allowed]
        expected.append(
            (
                key,
                len(decisions) - len(throttled),
                len(throttled),
                next(iter(throttled), None),
                decisions[-1][2],
            )
        )
    assert_rows(stream_token_bucket(spark, source, batches=batches), expected)
