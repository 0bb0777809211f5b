"""Tests for weekly holiday announcement deduplication, state eviction and exactly-once handling of late records."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from daymark.plans.statements import load_statement
from daymark.streaming.announcements import (
    announce_holidays,
    announcement_counts,
    first_records,
    stream_holiday_announcements,
)
from daymark.streaming.progress import read_stream_progress
from daymark.streaming.sinks import BatchLog
from tests.support import (
    assert_rows,
    assert_table,
    at,
    run_sql,
    stopping_at,
    collect_tuples,
)


def _record(record_id, name, published_at, **overrides):
    holiday = {
        "calendar_id": 1,
        "country": "AU",
        "date_text": "2025-12-25",
        "holiday_name": name,
    }
    return {
        "record_id": record_id,
        "published_at": published_at,
        **holiday,
        **overrides,
    }


def test_late_records_are_counted_logged_and_reconciled_across_restarts(
    spark, output, feed, make_table
):
    monday = at("2025-03-03")
    sunday = at("2025-03-09 23:59:59.999999")
    far_future = at("2099-01-05")
    invalid = _record(3, "A", monday, date_text="2025-02-30")
    batches = (
        [
            _record(1, "A", monday, regions=["WA", "NT"]),
            _record(2, "A", far_future),
            invalid,
            invalid,
        ],
        [
            _record(4, "A", sunday, regions=["NT", "WA"]),
            _record(5, "B", sunday),
            _record(6, "B", monday),
            invalid,
        ],
        [
            _record(7, "B", monday),
            _record(8, "B", at("2025-03-10")),
            _record(9, "A", far_future),
        ],
    )
    for rows in batches:
        feed("holiday_feed", announce_holidays, make_table("holiday_feed", rows))
    expected_records = [
        (1, None, False),
        (2, None, False),
        (3, "bad_date", False),
        (5, None, True),
        (8, None, True),
    ]
    assert_rows(
        first_records(spark, output).log().select("record_id", "problem", "is_late"),
        expected_records,
    )
    assert_rows(
        BatchLog(spark, f"{output}/stragglers").log().select("record_id"),
        zip(range(3, 9)),
    )
    expected_counts = [
        (date(2025, 3, 3), 8, 2, 1, 5, 1),
        (date(2025, 3, 10), 1, 1, 0, 1, 1),
        (date(2099, 1, 5), 2, 1, 0, 0, 0),
    ]
    assert_rows(announcement_counts(spark, output).read(), expected_counts)


def test_state_is_bounded_and_restart_does_not_duplicate_announcements(
    spark, make_source, output
):
    # Publish one record per day for 40 weeks, cycling through three holidays.
    records = [
        _record(day, f"Day {day % 3}", at("2025-03-03") + timedelta(day))
        for day in range(280)
    ]
    source = make_source(holiday_feed=records + records[::5])
    with stopping_at(
        "first_records", label="batch-1", after_writing=True
    ), pytest.raises(StreamingQueryException):
        stream_holiday_announcements(spark, source, output, batches=4)
    expected = run_sql(source, load_statement("stream_holiday_announcements"))
    assert expected.num_rows == 3 * 40
    assert_table(
        stream_holiday_announcements(spark, source, output, batches=4), expected
    )
    progress_df = read_stream_progress(spark, output).filter("run_status = 'completed'")
    _batch_ids, written, evicted = zip(
        *collect_tuples(
            progress_df, "batch_id", "state_rows_written", "state_rows_evicted"
        )
    )
    # Each batch after the first retains exactly four weeks of earlier state keys in addition to its own.
    retained_counts = [
        sum(written[:batch]) - sum(evicted[: batch + 1])
        for batch in range(1, len(written))
    ]
    assert len(retained_counts) >= 3 and set(retained_counts) == {3 * 4}
