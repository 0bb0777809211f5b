"""Exactly-once micro-batch sinks whose write cost does not grow with the number of batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from daymark.operators.keyed import get_latest_per_key, upsert
from daymark.operators.tallies import union_all
from daymark.session import default_settings
from daymark.sources import filesystem
from daymark.sources.outputs import OutputTable, Schema, Write

RowFilter = Callable[[DataFrame], DataFrame]

_BATCH_LABEL_PREFIX = "batch-"

# A batch is cached only briefly, and compressing it takes about as long as writing it to its sinks.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def batch_label(batch_id: int) -> str:
    """Return the write label for a micro-batch."""
    return f"{_BATCH_LABEL_PREFIX}{batch_id}"


class BatchLog(OutputTable):
    """An output table with one write per micro-batch, identified by its ``batch_label``.

    Write paths are derived from the batch ID, so a batch never has to list earlier writes.
    """

    def locate(self, label: str) -> tuple[Write, bool]:
        """Return the batch's committed write or the location for its next attempt, and whether it is committed."""
        write_number = int(label.removeprefix(_BATCH_LABEL_PREFIX)) + 1
        for attempt in count():
            write = Write(
                write_number, label, f"{self.path}/{write_number:09d}.{label}.{attempt}"
            )
            is_committed = filesystem.exists(self.spark, f"{write.folder}/_SUCCESS")
            if is_committed or not filesystem.exists(self.spark, write.folder):
                return write, is_committed

    def writes(self, before: str | None = None) -> Sequence[Write]:
        """Return all committed writes, or a lazy sequence of those preceding the batch labeled ``before``."""
        return (
            super().writes()
            if before is None
            else _EarlierWrites(
                self, range(int(before.removeprefix(_BATCH_LABEL_PREFIX)))
            )
        )


@dataclass(frozen=True)
class _EarlierWrites(Sequence):
    log: BatchLog
    batches: range

    def __len__(self) -> int:
        return len(self.batches)

    def __getitem__(self, index: int | slice) -> Write | Sequence[Write]:
        if isinstance(index, slice):
            return _EarlierWrites(self.log, self.batches[index])
        write, is_committed = self.log.locate(batch_label(self.batches[index]))
        if not is_committed:
            raise FileNotFoundError(
                f"{self.log.path} lacks {write.label}. Does the checkpoint belong to it?"
            )
        return write


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Fully materialize a stateful stream's micro-batch and cache it while it is being written.

    Stateful operators commit their state only when the batch is computed, which must happen even if a
    replayed batch finds all of its writes already committed.
    """
    with default_settings(batch.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS):
        batch.persist().write.format("noop").mode("append").save()
    try:
        yield batch
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class LiveTable:
    """A keyed merge-on-read table that stays current without a full rewrite on every batch.

    Each batch writes its changed rows as a delta, and readers merge the deltas into the latest snapshot.
    The first batch and every ``rewrite_every``-th batch after it write a full snapshot. Rows that no longer
    satisfy ``is_live`` are hidden from readers immediately and dropped from the next snapshot.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: Schema = None
    rewrite_every: int = 16
    is_live: str = "true"

    def _merged(self, snapshot: DataFrame, deltas: Sequence[DataFrame]) -> DataFrame:
        # Use a sort-merge join instead of broadcasting the deltas, since a batch may have changed every key.
        snapshot = snapshot.hint("merge")
        if len(deltas) == 1:
            return upsert(snapshot, deltas[0], self.keys)
        changes = union_all(
            *(
                delta.withColumn("_order", lit(index))
                for index, delta in enumerate(deltas)
            )
        )
        return upsert(
            snapshot,
            get_latest_per_key(changes, self.keys, ["_order"]).drop("_order"),
            self.keys,
        )

    def read(
        self, before_batch: int | None = None, key_filter: RowFilter = lambda df: df
    ) -> DataFrame | None:
        """Read the current table, or its state prior to ``before_batch``. Return None before the first write.

        ``key_filter`` can select a subset of keys and is applied before the deltas are merged into the snapshot.
        """
        log = BatchLog(self.spark, self.path)
        writes = log.writes(None if before_batch is None else batch_label(before_batch))
        if not writes:
            return None
        snapshot_write, *delta_writes = writes[
            (len(writes) - 1) // self.rewrite_every * self.rewrite_every :
        ]
        snapshot = key_filter(log.read([snapshot_write], self.schema))
        deltas = [
            key_filter(log.read([write], snapshot.schema)) for write in delta_writes
        ]
        return (
            self._merged(snapshot, deltas).filter(self.is_live) if deltas else snapshot
        )

    def read_or_empty(
        self, before_batch: int | None = None, key_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with the declared schema before the first write."""
        df = self.read(before_batch, key_filter)
        return self.spark.read.schema(self.schema).parquet() if df is None else df

    def update(
        self, changes: DataFrame, batch_id: int, initial: DataFrame | None = None
    ) -> None:
        """Apply a batch's changes, one row per key. ``initial`` seeds the table before the first batch."""
        if batch_id % self.rewrite_every == 0:
            existing = self.read(batch_id) if batch_id else initial
            changes = (
                changes if existing is None else self._merged(existing, [changes])
            ).filter(self.is_live)
        BatchLog(self.spark, self.path).store(changes, batch_label(batch_id))


@dataclass(frozen=True)
class LiveTotals(LiveTable):
    """A live table whose changes add to the rows instead of replacing them, by the aggregate of each column."""

    aggregates: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def _merged(self, snapshot: DataFrame, deltas: Sequence[DataFrame]) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.aggregates.items()
        )
        return union_all(snapshot, *deltas).groupBy(*self.keys).agg(*agg_exprs)
