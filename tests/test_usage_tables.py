"""Tests for the usage, invoice and API key tables across successive runs. All keys are synthetic."""

from datetime import date

import pytest

from daymark.operators.usage.billing import Price
from daymark.plans.usage.accounts import (
    key_revocation,
    key_usage_update,
    monthly_billing,
)
from daymark.plans.usage.items import (
    USAGE_ITEMS,
    usage_history_lookup,
    get_usage_table,
    usage_table_run,
)
from daymark.sources.periods import PeriodTable
from tests.support import (
    Stopped,
    assert_rows,
    at,
    stopping_at,
    collect_tuples,
    write_tables,
)

JUNE_1, JUNE_2, JUNE_3 = (date(2025, 6, day) for day in (1, 2, 3))


def _make_call(event_id, ts, received=None, **overrides):
    timestamps = {"ts": at(f"2025-{ts}"), "received_at": at(f"2025-{received or ts}")}
    return {
        "event_id": event_id,
        "user_id": 1,
        "bytes_sent": event_id * 10,
        **timestamps,
        **overrides,
    }


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes tables to the same source directory on every call."""
    return lambda **tables: write_tables(tmp_path / "in", **tables)


def test_maintenance_rewrites_only_partitions_with_new_calls_or_expired_items(
    spark, deliver, output
):
    calls = [
        _make_call(1, "06-01"),
        _make_call(2, "06-02"),
        _make_call(3, "06-03"),
        _make_call(4, "06-03", received="06-04"),
    ]
    source = deliver(usage_events=calls)
    table = get_usage_table(spark, output)
    usage_table_run(spark, source, output, at("2025-06-04"), retention_days=4)
    folders_before = table.folders()
    report_df = usage_table_run(
        spark, source, output, at("2025-06-05"), retention_days=4
    )
    expected = [
        (JUNE_1, 0, 1, 0, 0, 1, 0, 0),
        (JUNE_2, 0, 1, 0, 0, 0, 1, 20),
        (JUNE_3, 1, 1, 0, 1, 0, 1, 40),
    ]
    assert_rows(report_df.drop("run_at"), expected)
    assert_rows(table.read().select("event_id"), [(2,), (4,)])
    assert {
        day: folder == folders_before[day] for day, folder in table.folders().items()
    } == {JUNE_2: True, JUNE_3: False}


def test_rerun_loads_new_calls_and_calls_from_failed_run(spark, deliver, output):
    with stopping_at(USAGE_ITEMS), pytest.raises(Stopped):
        usage_table_run(spark, deliver(usage_events=[_make_call(1, "06-01")]), output)
    assert get_usage_table(spark, output).read().isEmpty()
    report_df = usage_table_run(
        spark,
        deliver(usage_events=[_make_call(1, "06-01"), _make_call(2, "06-02")]),
        output,
    )
    assert collect_tuples(report_df, "usage_day", "inserted", "items_after") == [
        (JUNE_1, 1, 1),
        (JUNE_2, 1, 1),
    ]


def test_history_lookup_returns_daily_and_monthly_usage(spark, deliver):
    calls = [
        _make_call(1, "06-30 23:59:59"),
        _make_call(2, "06-01", tier="odd"),
        _make_call(3, "07-01"),
        _make_call(4, "06-02", user_id=2),
    ]
    requests = [
        {"request_id": request_id, "user_id": 1, "ts": at("2025-06-02 12:00")}
        for request_id in (1, 2)
    ]
    result_df = usage_history_lookup(
        spark, deliver(usage_events=calls, api_requests=requests)
    )
    month_rows = [("month", JUNE_1, 1, 2, 2, "odd"), ("month", JUNE_1, 2, 2, 1, "free")]
    expected = [("day", JUNE_2, 0, 0, None, None), *month_rows]
    assert (
        collect_tuples(
            result_df,
            "period_kind",
            "period_start",
            "seq_no",
            "match_count",
            "event_id",
            "tier",
        )
        == expected
    )


def test_billing_uses_latest_tier_and_rerun_overwrites_month(spark, deliver, output):
    prices = {
        "free": Price(0, 9, 0),
        "starter": Price(29, 1, 0.5),
        "enterprise": Price(),
    }
    may = date(2025, 5, 1)
    monthly_billing(
        spark,
        deliver(
            usage_events=[
                _make_call(1, "05-31", tier="enterprise"),
                _make_call(2, "06-01"),
            ]
        ),
        output,
    )
    june_calls = [
        _make_call(2, "06-01"),
        _make_call(3, "06-09", tier="gold"),
        *[_make_call(4, "06-09", tier="starter")] * 2,
    ]
    invoices_df = monthly_billing(
        spark, deliver(usage_events=june_calls), output, prices=prices
    )
    expected = [
        (1, may, "enterprise", 1, *[None] * 5),
        (1, JUNE_1, "starter", 3, 1, 2, 29.0, 1.0, 30.0),
    ]
    assert_rows(invoices_df, expected[1:])
    assert_rows(
        PeriodTable(
            spark, f"{output}/invoices", "month_start", invoices_df.schema
        ).read(),
        expected,
    )


@pytest.mark.parametrize(
    ("same_folder", "first_new_call"), [(True, 0), (False, 0), (False, 5)]
)
def test_key_usage_count_increments_only_for_new_calls(
    spark, deliver, same_folder, first_new_call
):
    key = {
        "key_id": 1,
        "user_id": 1,
        "api_key": "made-up",
        "is_active": True,
        "usage_count": 100,
    }
    calls = [_make_call(event_id, "06-01", api_key="made-up") for event_id in range(7)]
    source = deliver(api_keys=[key], usage_events=calls[:5])
    assert collect_tuples(
        key_usage_update(spark, source, source), "new_calls", "usage_count"
    ) == [(5, 105)]
    key_revocation(spark, source, source)
    deliver(api_keys=[key], usage_events=calls[first_new_call:])
    updated_df = key_usage_update(spark, source, source if same_folder else None)
    assert collect_tuples(updated_df, "new_calls", "usage_count") == [(2, 107)]
