"""Load, maintain and query the keyed usage table."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from daymark.operators.joins import broadcast_if_small
from daymark.operators.tallies import union_all
from daymark.operators.usage import history, metering
from daymark.operators.usage.calls import arrival_minute
from daymark.plans.runs import REPORTING_TIME, Run
from daymark.session import materialize
from daymark.sources.arrivals import bounding_span
from daymark.sources.periods import PeriodTable, collect_distinct_periods
from daymark.sources.tables import get_schema_ddl

USAGE_ITEMS = "usage_items"

# Maintenance runs in the morning. The first run closes May; the others close June on its last day and the day after.
MAINTENANCE_TIMES = tuple(
    datetime(2025, month, day, 6, tzinfo=UTC)
    for month, day in ((6, 1), (6, 30), (7, 1))
)

# Ad hoc lookups load calls into a separate table, so they don't reinsert items that maintenance has removed.
_LOOKUP_ITEMS = "lookup_usage_items"

_ITEM_KEY = ["pk", "sk"]
_TABLES = ["usage_events", USAGE_ITEMS]


def get_usage_table(
    spark: SparkSession, output: str, name: str = USAGE_ITEMS
) -> PeriodTable:
    """Return the usage table in ``output``, partitioned by day."""
    schema = metering.usage_items(
        spark.read.schema(get_schema_ddl("usage_events")).parquet()
    ).schema
    return PeriodTable(spark, f"{output}/{name}", "usage_day", schema)


def get_usage_table_for_run(run: Run, name: str = USAGE_ITEMS) -> PeriodTable:
    """Return the run's snapshot of the usage table. Writes fail if another job has modified the table concurrently."""
    return replace(
        get_usage_table(run.spark, run.output, name), is_visible=run.knows(name)
    )


def _load_usage_items(run: Run, name: str = USAGE_ITEMS) -> DataFrame:
    table = get_usage_table_for_run(run, name)
    items = materialize(metering.usage_items(run.read("usage_events")), "usage-items")
    days = collect_distinct_periods(items, "usage_day")
    merged, _inserted = table.plan_upsert(items, _ITEM_KEY, days, run.id)
    table.replace(merged, days, run.id, is_gathered=True)
    return table.read(after=run.id)


def usage_metering_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Upsert recorded calls into ``usage_items``, rewriting only the affected day partitions, and return the table."""
    items = _load_usage_items(
        Run.start(spark, "usage_metering_load", source, output, run_time, reads=_TABLES)
    )
    detail_columns = [
        "event_id",
        "endpoint",
        "status_code",
        "response_ms",
        "bytes_sent",
    ]
    return items.select(
        *_ITEM_KEY, *detail_columns, "date_pk", "tier_pk", "expires_epoch", "calls"
    )


def usage_history_lookup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """List each user's items, including expired ones, for every day and month in which they made a request.

    Loads the source calls into ``lookup_usage_items`` and leaves ``usage_items`` unchanged. To query ``usage_items``
    without loading anything, use ``look_up_usage``.
    """
    tables = ["usage_events", "api_requests", _LOOKUP_ITEMS]
    run = Run.start(
        spark, "usage_history_lookup", source, output, run_time, reads=tables
    )
    return history.find_usage(
        history.build_usage_queries(run.read("api_requests")),
        _load_usage_items(run, _LOOKUP_ITEMS),
    )


def _record_pending_calls(run: Run, events: DataFrame) -> DataFrame:
    """Log new event IDs in ``loaded_calls``, and return the calls not yet committed to any table version.

    Only calls within the pending IDs' arrival time range are joined against them. The initial load skips the join.
    """
    log = run.table("loaded_calls")
    event_ids = events.select("event_id", arrival_minute().alias("arrival"))
    log.append_unseen(event_ids, run.id, "event_id", col("arrival"))
    # Also pick up calls from any run that was interrupted between logging them and writing the table.
    committed_labels = {
        version.label for version in get_usage_table_for_run(run).storage.versions()
    } - {run.id}
    log_writes, _later_writes = log.split_at(run.id)
    committed_count = max(
        (
            index + 1
            for index, write in enumerate(log_writes)
            if write.label in committed_labels
        ),
        default=0,
    )
    if not committed_count:
        return events.filter(isnotnull("event_id"))
    pending_ids = log.read(log_writes[committed_count:], event_ids.schema)
    arrival_range = bounding_span(map(log.span_of, log_writes[committed_count:]))
    candidates = events.filter(
        isnull("received_at")
        | (arrival_minute().between(*arrival_range) if arrival_range else lit(False))
    )
    return candidates.join(
        broadcast_if_small(pending_ids, pending_ids.count()), "event_id", "left_semi"
    )


def _run_maintenance(run: Run, retention_days: int, load_all: bool) -> DataFrame:
    # Reuse a completed run's report, since the versions it compared may have been erased.
    if (report := run.recorded("upkeep_reports")) is not None:
        return report
    table = get_usage_table_for_run(run)
    events = run.read("usage_events")
    pending_calls = _record_pending_calls(
        run, events if load_all else events.filter(col("received_at") < lit(run.time))
    )
    incoming_items = materialize(
        metering.usage_items(pending_calls, retention_days), "usage-items"
    )
    existing_items = table.read(before=run.id)
    is_expired = metering.has_expired(run.time)
    days = collect_distinct_periods(
        incoming_items.union(existing_items.filter(is_expired)), "usage_day"
    )
    merged, inserted = table.plan_upsert(incoming_items, _ITEM_KEY, days, run.id)
    table.replace(merged.filter(~is_expired), days, run.id, is_gathered=True)
    report = metering.build_maintenance_report(
        existing_items, incoming_items, inserted, table.read(after=run.id)
    )
    return run.record(
        "upkeep_reports", report.select(lit(run.time).alias("run_at"), "*")
    )


def run_maintenance_at(
    workflow_run: Run, run_times: Sequence[datetime], retention_days: int
) -> DataFrame:
    """Load and expire items at each ascending run time, the last loading all remaining calls; returns the reports."""
    runs = [
        replace(workflow_run.step(f"run_{run_number}"), time=run_time)
        for run_number, run_time in enumerate(run_times, 1)
    ]
    return union_all(
        *(
            _run_maintenance(run, retention_days, load_all=run is runs[-1])
            for run in runs
        )
    )


def usage_table_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = MAINTENANCE_TIMES[-1],
    retention_days: int = metering.RETENTION_DAYS,
) -> DataFrame:
    """Upsert newly received calls into ``usage_items`` and remove expired items.

    Calls received at or after the run time are deferred to a later run. Only day partitions with a new call or an
    expired item are rewritten. Returns a per-day report, which is also appended to ``upkeep_reports``.
    """
    run = Run.start(
        spark,
        "usage_table_run",
        source,
        output,
        run_time,
        retention_days,
        reads=_TABLES,
    )
    return _run_maintenance(run, retention_days, load_all=False)


def usage_table_upkeep(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_times: Sequence[datetime] = MAINTENANCE_TIMES,
    retention_days: int = metering.RETENTION_DAYS,
) -> DataFrame:
    """Perform a ``usage_table_run`` per run time and return the reports. The last run loads all remaining calls."""
    sorted_times = sorted(set(run_times))
    workflow_run = Run.start(
        spark,
        "usage_table_upkeep",
        source,
        output,
        sorted_times[-1],
        sorted_times,
        retention_days,
        reads=_TABLES,
    )
    return run_maintenance_at(workflow_run, sorted_times, retention_days)
