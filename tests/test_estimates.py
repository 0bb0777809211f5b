"""Approximate aggregates stay within their error bounds, and anomaly detection flags injected anomalies."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from random import Random

from pyspark.sql.functions import col, lit

from daymark.operators.usage import latency, metering
from daymark.plans.monitoring.health import etl_run_anomaly_detection
from daymark.plans.usage.accounts import active_users_approx
from daymark.plans.usage.service import latency_percentiles_approx
from tests.support import at, collect_dicts, read_input_rows


def test_approx_percentiles_are_within_rank_error(spark, source):
    latencies_by_group = defaultdict(list)
    for call in {
        event["event_id"]: event for event in read_input_rows(source, "usage_events")
    }.values():
        if call["response_ms"] is not None:
            latencies_by_group[call["endpoint"], call["ts"].date()].append(
                call["response_ms"]
            )
    rows = collect_dicts(latency_percentiles_approx(spark, source))
    assert len(rows) == len(latencies_by_group)
    for row in rows:
        values = sorted(latencies_by_group[row["endpoint"], row["usage_day"]])
        assert row["samples"] == len(values)
        for percent in latency.PERCENTILES:
            estimate = row[f"p{percent}_ms"]
            rank = len(values) * percent // 100
            tolerance = len(values) / 1000 + 1
            assert estimate in values
            assert (
                bisect_left(values, estimate) - tolerance
                <= rank
                <= bisect_right(values, estimate) - 1 + tolerance
            )


def test_approx_active_users_are_close_to_exact_counts(spark, source):
    users = defaultdict(set)
    for event in read_input_rows(source, "usage_events"):
        users[
            "free" if event["tier"] is None else event["tier"], event["ts"].date()
        ].add(event["user_id"])
    rows = collect_dicts(active_users_approx(spark, source))
    assert sorted((row["tier"], row["usage_day"]) for row in rows) == sorted(users)
    for row in rows:
        daily_users = [
            users.get((row["tier"], row["usage_day"] - timedelta(offset)), set())
            for offset in range(30)
        ]
        for estimate, exact in (
            (row["daily_users"], len(daily_users[0])),
            (row["users_30d"], len(set().union(*daily_users))),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sketches_stay_within_error_bounds_for_large_groups(spark):
    row_count = 300_000
    columns = {
        "endpoint": lit("/holidays"),
        "tier": lit("free"),
        "ts": lit(at("2025-03-01")),
    }
    columns |= dict.fromkeys(("event_id", "user_id", "response_ms"), col("id"))
    events_df = spark.range(row_count).withColumns(columns)
    (percentiles,) = collect_dicts(latency.estimate_percentiles(events_df))
    (user_counts,) = collect_dicts(metering.estimate_active_users(events_df))
    assert all(
        abs(percentiles[f"p{p}_ms"] - row_count * p / 100) <= row_count / 1000
        for p in latency.PERCENTILES
    )
    assert abs(user_counts["daily_users"] - row_count) <= 0.03 * row_count


def test_anomaly_detection_flags_only_injected_anomalies(spark, make_source):
    rng, runs, injected_anomalies = Random(4), [], {}
    for calendar_id in range(40):
        baseline_count = rng.choice([50, 2_000, 1_000_000])
        for week in range(15):
            metrics = {
                "extracted": baseline_count * rng.uniform(0.9, 1.1),
                "duration_seconds": rng.uniform(200, 400),
            }
            metrics["errors"] = 0
            run_id = f"{calendar_id}-{week}"
            start_time = at("2025-03-03") + timedelta(weeks=week)
            if rng.random() < 0.05:
                injected_anomalies[run_id] = measure = rng.choice(list(metrics))
                metrics[measure] = metrics[measure] * rng.choice([0.1, 8]) or 40
            runs.append(
                {
                    "run_id": run_id,
                    "calendar_id": calendar_id,
                    "run_type": "holiday_etl",
                    "run_status": "completed",
                    "start_time": start_time,
                    "end_time": start_time
                    + timedelta(seconds=metrics.pop("duration_seconds")),
                    "counters": {name: int(value) for name, value in metrics.items()},
                }
            )
    flagged_rows = collect_dicts(
        etl_run_anomaly_detection(spark, make_source(etl_runs=runs)).filter(
            "is_anomaly"
        )
    )
    assert {row["run_id"]: row["measure"] for row in flagged_rows} == injected_anomalies


def test_anomaly_detection_classifies_each_run_once_despite_missing_values(
    spark, source
):
    rows = collect_dicts(etl_run_anomaly_detection(spark, source))
    assert sorted(row["run_id"] for row in rows) == sorted(
        run["run_id"] for run in read_input_rows(source, "etl_runs")
    )
    assert {row["is_anomaly"] for row in rows} == {True, False}
