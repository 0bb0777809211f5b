"""Streaming jobs that deduplicate and merge the publishers' holiday feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, shiftright, when

from daymark.functions.places import sorted_or_nationwide
from daymark.functions.text import join_with_commas
from daymark.operators.holidays import revisions
from daymark.operators.holidays.feed import check_records, with_item_keys
from daymark.operators.holidays.items import ITEM_KEY, PARTITION_KEY, STORE
from daymark.operators.keyed import build_key_filter
from daymark.session import run_in_parallel
from daymark.sources.tables import SCHEMAS, read_table, get_schema_ddl
from daymark.streaming.jobs import StreamingJob
from daymark.streaming.replay import DEFAULT_NUM_BATCHES, replay
from daymark.streaming.sinks import BatchLog, LiveTable, batch_label, computed_once

HOLIDAY_DEDUP_KEY = [
    "calendar_id",
    "country",
    "holiday_date",
    "holiday_name",
    "regions",
]

# Prune the note column: it is large and unused by these jobs.
_COLUMNS = [name for name in SCHEMAS["holiday_feed"] if name != "note"]

# Records share an arrival bucket if their ids differ only in this many low bits.
_ARRIVAL_BITS = 10


def _filter_valid(records: DataFrame) -> DataFrame:
    return records.filter(col("problem").isNull()).drop("problem", "date_text")


def _filter_invalid(records: DataFrame) -> DataFrame:
    return records.filter(col("problem").isNotNull())


def normalize_holidays(feed: DataFrame) -> DataFrame:
    """Validate records and normalize ``regions`` to the canonical form used in ``HOLIDAY_DEDUP_KEY``."""
    return check_records(feed).withColumn(
        "regions", join_with_commas(array_distinct(sorted_or_nationwide("regions")))
    )


def pass_on_new_holidays(feed: DataFrame, output: str) -> StreamingJob:
    """Append each distinct holiday to ``distinct_holidays`` in the batch where it first appears.

    Invalid records go to ``invalid_records``. State holds one key per distinct holiday.
    """
    distinct_log = BatchLog(feed.sparkSession, f"{output}/distinct_holidays")
    invalid_log = BatchLog(feed.sparkSession, f"{output}/invalid_records")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        with computed_once(batch) as records:
            run_in_parallel(
                lambda: distinct_log.write(_filter_valid(records), label),
                lambda: invalid_log.write(_filter_invalid(records), label),
            )

    deduplicated = (
        normalize_holidays(feed)
        .select(*HOLIDAY_DEDUP_KEY, "record_id", "date_text", "problem")
        # Invalid records do not identify a holiday, so only their redeliveries are dropped.
        .withColumn("_invalid_id", when(col("problem").isNotNull(), col("record_id")))
        .dropDuplicates([*HOLIDAY_DEDUP_KEY, "_invalid_id"])
        .drop("_invalid_id")
    )
    return StreamingJob("holiday_dedup", deduplicated, process_batch)


def stream_holiday_dedup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the feed as a stream and return the deduplicated holidays."""
    output = replay(
        spark,
        source,
        "holiday_feed",
        col("record_id"),
        pass_on_new_holidays,
        output,
        batches,
        _COLUMNS,
    )
    return BatchLog(spark, f"{output}/distinct_holidays").log()


def get_live_store(spark: SparkSession, output: str) -> LiveTable:
    """Return the copy of the holiday table maintained by ``merge_into_store``."""
    return LiveTable(
        spark, f"{output}/live_holiday_store", ITEM_KEY, get_schema_ddl(STORE)
    )


def merge_into_store(feed: DataFrame, output: str, store: DataFrame) -> StreamingJob:
    """Upsert records into a copy of ``store``. Records must arrive in id order.

    Merge outcomes are logged to ``merge_effects``, and rejected records to ``invalid_records``.
    """
    table = get_live_store(feed.sparkSession, output)
    log_names = ("received_records", "invalid_records", "merge_effects")
    received_log, invalid_log, outcome_log = (
        BatchLog(feed.sparkSession, f"{output}/{name}") for name in log_names
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        records = received_log.append_unseen(
            batch, label, "record_id", shiftright("record_id", _ARRIVAL_BITS)
        )
        partition_filter = build_key_filter(
            with_item_keys(_filter_valid(records)), PARTITION_KEY
        )
        existing_items = (
            table.read(batch_id, partition_filter)
            if batch_id
            else partition_filter(store)
        )
        outcomes, _ = run_in_parallel(
            lambda: outcome_log.write(
                revisions.apply_revisions(_filter_valid(records), existing_items), label
            ),
            lambda: invalid_log.write(_filter_invalid(records), label),
        )
        table.update(
            revisions.build_revised_items(outcomes, existing_items),
            batch_id,
            initial=store,
        )

    return StreamingJob(
        "holiday_merge", check_records(feed.select(_COLUMNS)), process_batch
    )


def stream_holiday_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the feed as a stream and return every item that received a record, with its merge outcome counts."""

    def build_merge_job(feed: DataFrame, folder: str) -> StreamingJob:
        return merge_into_store(feed, folder, read_table(spark, source, STORE))

    output = replay(
        spark,
        source,
        "holiday_feed",
        col("record_id"),
        build_merge_job,
        output,
        batches,
        _COLUMNS,
    )
    outcomes = BatchLog(spark, f"{output}/merge_effects").log()
    totals = outcomes.groupBy(ITEM_KEY).agg(
        *(F.sum(name).alias(name) for name in revisions.OUTCOME_COLUMNS)
    )
    items = get_live_store(spark, output).read()
    return items.select(*ITEM_KEY, *revisions.UPDATABLE_COLUMNS, "item_version").join(
        totals, ITEM_KEY
    )
