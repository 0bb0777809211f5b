"""API key maintenance, usage aggregation by user and tier, and billing."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from daymark.operators.usage import api_keys, billing, metering
from daymark.operators.usage.calls import arrival_minute, drop_duplicate_rows
from daymark.plans.runs import REPORTING_TIME, Run
from daymark.session import run_in_parallel, materialize
from daymark.sources.outputs import OutputTable
from daymark.sources.periods import PeriodTable, collect_distinct_periods
from daymark.sources.tables import read_table

# Retention runs in the morning, after the nightly loads.
RETENTION_TIME = REPORTING_TIME.replace(hour=6)


def usage_retention(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RETENTION_TIME,
    retention_days: int = metering.RETENTION_DAYS,
) -> DataFrame:
    """Write calls within the retention period to ``retained_calls``; returns retained and expired counts per day."""
    run = Run.start(
        spark,
        "usage_retention",
        source,
        output,
        run_time,
        retention_days,
        reads=["usage_events"],
    )
    events = run.read("usage_events")
    is_retained = metering.is_retained(run.time, retention_days)
    retained_calls = run.write(
        "retained_calls", drop_duplicate_rows(events.filter(is_retained))
    )
    return metering.build_retention_report(retained_calls, events.filter(~is_retained))


def monthly_usage(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate calls, data transfer and active days per user and month."""
    return metering.compute_monthly_totals(read_table(spark, source, "usage_events"))


def monthly_billing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
    prices: Mapping[str, billing.Price] = billing.PRICES,
) -> DataFrame:
    """Generate and return invoices for every month with calls in the source.

    Overwrites those months' partitions in ``invoices`` and leaves other months unchanged.
    """
    tables = ["usage_events", "invoices"]
    run = Run.start(
        spark, "monthly_billing", source, output, run_time, dict(prices), reads=tables
    )
    invoices = materialize(
        billing.invoices(run.read("usage_events"), prices), "invoices"
    )
    table = PeriodTable(
        spark,
        f"{run.output}/invoices",
        "month_start",
        invoices.schema,
        run.knows("invoices"),
    )
    months = collect_distinct_periods(invoices, "month_start")
    table.replace(invoices, months, run.id)
    return table.read(months, after=run.id)


def tier_daily_usage(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate calls, data transfer, endpoints and users per tier and day."""
    return metering.compute_tier_totals(read_table(spark, source, "usage_events"))


def active_users_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily and trailing 30-day active users per tier."""
    return metering.estimate_active_users(read_table(spark, source, "usage_events"))


def _record_pending_key_uses(run: Run, keys: DataFrame) -> DataFrame:
    """Append new source calls to ``key_uses``, and return all logged calls not yet counted in ``keys``."""
    log = run.table("key_uses")
    arrival = arrival_minute()
    key_uses = api_keys.key_uses(keys, run.read("usage_events"))
    high_water_mark = keys.agg(F.max("metered_through")).first()[0]
    # If the keys were metered in the source folder, copy their already counted calls to the new output folder's log.
    source_writes, _ = OutputTable(run.spark, f"{run.source}/key_uses").split_at(
        high_water_mark
    )
    if source_writes and not log.split_at(high_water_mark)[0]:
        log.append_unseen(
            log.read(source_writes, key_uses.schema),
            high_water_mark,
            "event_id",
            arrival,
        )
    log.append_unseen(key_uses, run.id, "event_id", arrival)
    _, pending_writes = log.split_at(high_water_mark)
    return log.read(pending_writes, key_uses.schema)


def key_usage_update(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Update each key's usage count and last-used time from the source calls, in a new version of ``api_keys``.

    Calls are logged in ``key_uses``, and each version of the keys stores a high-water mark into that log.
    This prevents double counting, even after an interrupted run, and avoids reaggregating the whole log.
    """
    run = Run.start(
        spark,
        "key_usage_update",
        source,
        output,
        run_time,
        reads=["usage_events", "api_keys"],
    )
    keys = run.current("api_keys")
    metered_keys = api_keys.add_key_usage(
        keys, _record_pending_key_uses(run, keys)
    ).withColumn("metered_through", lit(run.id))
    updated_keys = run.write("api_keys", metered_keys)
    return updated_keys.select(
        "key_id", "user_id", "new_calls", "usage_count", "last_used_at"
    )


def key_revocation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Apply revocation commands to ``api_keys``, and record unmatched commands in ``stray_commands``."""
    run = Run.start(
        spark,
        "key_revocation",
        source,
        output,
        run_time,
        reads=["api_requests", "api_keys"],
    )
    keys = run.current("api_keys")
    commands = api_keys.select_revocations(run.read("api_requests"))
    updated_keys, _ = run_in_parallel(
        lambda: run.write("api_keys", api_keys.revoke_keys(keys, commands)),
        lambda: run.record("stray_commands", api_keys.stray_commands(keys, commands)),
    )
    return updated_keys.select(
        "key_id", "user_id", "is_active", "changed", "commands", "first_command_at"
    )


def user_key_inventory(
    spark: SparkSession, source: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Summarise each user's API keys as usable, revoked or expired."""
    return api_keys.build_key_inventory(read_table(spark, source, "api_keys"), as_of)
