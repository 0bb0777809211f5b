"""Announce each holiday once per publication week, using watermark-bounded deduplication.

Subscribers need a notification when a holiday is published or confirmed, but not for every redelivery or republication.
Unbounded deduplication would keep a state key for every holiday ever seen. Here the key is a holiday and a week,
and the watermark evicts it a few weeks later, so state does not grow over the lifetime of the stream.

Publishers also send records months late, after their state has expired. These are counted, written to a side output,
and deduplicated against the batches in the job's own log that cover their weeks. Announcements are therefore
independent of batch boundaries, and unaffected if a bad date advances the watermark too far.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    sha2,
    struct,
    timestamp_seconds,
    to_json,
    trunc,
    unix_date,
    when,
)

from daymark.functions.instants import DAY, to_utc_date
from daymark.operators.keyed import delete_keys, get_latest_per_key
from daymark.operators.tallies import sum_by_key, union_all
from daymark.streaming.holidays import HOLIDAY_DEDUP_KEY, normalize_holidays
from daymark.streaming.intake import deduplicate_stream
from daymark.streaming.jobs import StreamingJob
from daymark.streaming.replay import DEFAULT_NUM_BATCHES, replay
from daymark.streaming.sinks import BatchLog, LiveTotals, batch_label

# Deduplication state covers the latest week and the one before it.
PUBLICATION_HORIZON = timedelta(weeks=2)

_COLUMNS = [
    "record_id",
    "calendar_id",
    "published_at",
    "date_text",
    "holiday_name",
    "country",
    "regions",
]
_COUNTER_NAMES = (
    "rows_delivered",
    "announced",
    "invalid_records",
    "stragglers",
    "announced_late",
)


def _add_dedup_key(feed: DataFrame) -> DataFrame:
    """Add the Monday of the publication week and ``identity``, a fixed-width hash used as the deduplication key.

    Invalid records do not identify a holiday, so they share a key only with their own redeliveries.
    """
    epoch_day = unix_date("published_week").cast("bigint")
    invalid_id = when(col("problem").isNotNull(), col("record_id"))
    key_json = to_json(
        struct(
            *HOLIDAY_DEDUP_KEY, epoch_day.alias("week"), invalid_id.alias("invalid_id")
        )
    )
    return (
        normalize_holidays(feed)
        .withColumn("published_week", trunc(to_utc_date("published_at"), "week"))
        .select(
            *HOLIDAY_DEDUP_KEY, "published_week", "record_id", "date_text", "problem"
        )
        .withColumns(
            {
                "identity": sha2(key_json, 256),
                "arrival": epoch_day,
                "week_start": timestamp_seconds(epoch_day * DAY),
            }
        )
    )


def first_records(spark: SparkSession, output: str) -> BatchLog:
    """Return the log written by ``announce_holidays``. Rows with a null ``problem`` are announcements."""
    return BatchLog(spark, f"{output}/first_records")


def announcement_counts(spark: SparkSession, output: str) -> LiveTotals:
    """Return the table of delivered row counts and outcomes per publication week."""
    aggregates = dict.fromkeys(_COUNTER_NAMES, F.sum)
    return LiveTotals(
        spark,
        f"{output}/announcement_counts",
        ["published_week"],
        aggregates=aggregates,
    )


def _get_unlogged_late_records(
    late_records: DataFrame, log: BatchLog, label: str
) -> DataFrame:
    """Return the first late record for each ``identity`` that no earlier batch has logged."""
    candidates = get_latest_per_key(
        late_records, ["identity"], [bitwise_not("record_id")]
    )
    if overlapping_writes := log.arrived(late_records.select("arrival"), before=label):
        return delete_keys(
            candidates, log.read(overlapping_writes, "identity string"), ["identity"]
        )
    return candidates


def announce_holidays(
    feed: DataFrame, output: str, horizon: timedelta = PUBLICATION_HORIZON
) -> StreamingJob:
    """Append each holiday to ``first_records`` once per publication week, and each invalid record once.

    Records older than ``horizon`` also go to ``stragglers``, and are logged with ``is_late`` set if they are new.
    ``announcement_counts`` accounts for every delivered row.
    """
    log = first_records(feed.sparkSession, output)
    counts = announcement_counts(feed.sparkSession, output)
    is_valid = col("problem").isNull()

    def process_batch(
        new_records: DataFrame,
        late_records: DataFrame,
        delivered: DataFrame,
        batch_id: int,
    ) -> None:
        label = batch_label(batch_id)
        new_late_records = _get_unlogged_late_records(
            late_records, log, label
        ).withColumn("is_late", lit(True))
        logged = log.append_arrivals(
            union_all(new_records.withColumn("is_late", lit(False)), new_late_records),
            label,
        )
        counter_inputs = (
            (
                delivered.withColumn("published_week", to_utc_date("week_start")),
                {"rows_delivered": True},
            ),
            (
                logged,
                {
                    "announced": is_valid,
                    "invalid_records": ~is_valid,
                    "announced_late": is_valid & col("is_late"),
                },
            ),
            (late_records, {"stragglers": True}),
        )
        counts.update(
            sum_by_key(counts.keys, *counter_inputs).select(
                *counts.keys, *_COUNTER_NAMES
            ),
            batch_id,
        )

    return deduplicate_stream(
        "holiday_announcements",
        _add_dedup_key(feed),
        "identity",
        "week_start",
        output,
        horizon,
        process_batch,
    )


def stream_holiday_announcements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the feed through ``announce_holidays`` and return one row per holiday and publication week."""
    output = replay(
        spark,
        source,
        "holiday_feed",
        col("record_id"),
        announce_holidays,
        output,
        batches,
        _COLUMNS,
    )
    return (
        first_records(spark, output)
        .log()
        .filter(col("problem").isNull())
        .select(*HOLIDAY_DEDUP_KEY, "published_week")
    )
