"""Output tables with atomic writes, so an interrupted job never exposes partial data.

Each write goes to a new subfolder and is committed only once Spark creates its ``_SUCCESS`` marker.
Overwritten tables are read from their latest write, append-only logs from all writes. No data is moved
or deleted, so this also works on object stores, and a job can read the table it is replacing.

Writes are idempotent by label, such as a run ID or a batch number. Repeating a committed write is a
no-op, which lets jobs resume.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, when
from pyspark.sql.types import StructType

from daymark.functions.columns import alias_columns
from daymark.sources import filesystem
from daymark.sources.arrivals import (
    ArrivalIndex,
    Span,
    bounding_span,
    iter_segment_ends,
)

Schema = StructType | str | None
Counters = Mapping[str, Column]

# Sidecar files that store a write's observed metrics and its arrival spans.
_COUNTERS = "_COUNTERS"
_ARRIVALS = "_ARRIVALS"


class Write(NamedTuple):
    """A committed write, stored in a folder named ``<number>.<label>.<attempt>``."""

    number: int
    label: str
    folder: str


def _arrival_span_metric() -> Counters:
    return {
        "span": when(
            count("arrival") > 0, array(F.min("arrival"), F.max("arrival"))
        ).otherwise(array())
    }


@dataclass(frozen=True)
class OutputTable:
    """An output table stored at ``path``. ``options`` are passed to both the reader and the writer."""

    spark: SparkSession
    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def writes(self, before: str | None = None) -> list[Write]:
        """List the committed writes, oldest first, up to but excluding the one labelled ``before``."""
        committed = []
        for marker in filesystem.find(self.spark, f"{self.path}/*/_SUCCESS"):
            folder = marker.removesuffix("/_SUCCESS")
            number, _, suffix = folder.rpartition("/")[2].partition(".")
            label = suffix.rpartition(".")[0]
            if label == before:
                break
            committed.append(Write(int(number), label, folder))
        return committed

    def split_at(self, label: str | None) -> tuple[list[Write], list[Write]]:
        """Split the writes into those up to and including ``label`` (empty if it is not found) and the rest."""
        committed = self.writes()
        split_index = next(
            (i + 1 for i, write in enumerate(committed) if write.label == label), 0
        )
        return committed[:split_index], committed[split_index:]

    def locate(self, label: str) -> tuple[Write, bool]:
        """Return the write for ``label`` and whether it is committed, allocating a new output path if it is not."""
        committed = self.writes()
        if existing := next(
            (write for write in committed if write.label == label), None
        ):
            return existing, True
        number = committed[-1].number + 1 if committed else 1
        return (
            Write(
                number,
                label,
                filesystem.new_owned_folder(
                    self.spark, f"{self.path}/{number:09d}.{label}"
                ),
            ),
            False,
        )

    def store(
        self,
        df: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        counters: Counters | None = None,
    ) -> Write:
        """Write ``df`` unless ``label`` is already committed. Any ``counters`` are aggregated in the same pass."""
        write, is_committed = self.locate(label)
        if not is_committed:
            observation = Observation()
            observed_df = (
                df.observe(observation, *alias_columns(counters)) if counters else df
            )
            writer = observed_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.format(self.format).options(**self.options).partitionBy(
                *partition_by
            ).save(write.folder)
            if counters:
                self.note(write, _COUNTERS, lambda: observation.get)
        return write

    def write(
        self,
        df: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        counters: Counters | None = None,
    ) -> DataFrame:
        """Write ``df`` with ``store`` and read back the rows committed under ``label``."""
        return self.read(
            [self.store(df, label, partition_by, counters)], df.schema
        ).select(df.columns)

    def note(self, write: Write, name: str, compute: Callable[[], Any]) -> Any:
        """Return metadata for a committed write, computing it once and caching it in a sidecar file."""
        path = f"{write.folder}/{name}"
        if not filesystem.exists(self.spark, path):
            filesystem.write_json(self.spark, path, compute())
        return filesystem.read_json(self.spark, path)

    def counted(
        self, write: Write, counters: Counters, schema: Schema
    ) -> dict[str, Any]:
        """Return a write's saved ``counters``. Its rows are scanned only if the job stopped before saving them."""
        return self.note(
            write,
            _COUNTERS,
            lambda: self.read([write], schema)
            .agg(*alias_columns(counters))
            .first()
            .asDict(),
        )

    def append_arrivals(self, df: DataFrame, label: str) -> DataFrame:
        """Append and return the rows, recording their ``arrival`` span so that ``arrived`` can find them."""
        return self.write(df, label, counters=_arrival_span_metric())

    def append_unseen(
        self, df: DataFrame, label: str, id_col: str, arrival: Column
    ) -> DataFrame:
        """Deduplicate ``df``, then append and return the rows that are not already in the log.

        The log itself is the deduplication state, so duplicates can arrive arbitrarily late without keeping
        every ID in streaming state forever. ``arrival`` is a coarse, mostly increasing integer, such as a
        minute, that duplicates share. Only writes whose span covers an incoming arrival are scanned, and
        only for their IDs, so a late duplicate requires reading just the write that contains the original.
        """
        new_df = df.distinct().withColumn("arrival", arrival)
        if overlapping := self.arrived(
            df.select(arrival.alias("arrival")), before=label
        ):
            new_df = new_df.join(
                self.read(overlapping, new_df.schema).select(id_col),
                id_col,
                "left_anti",
            )
        return self.append_arrivals(new_df, label).select(df.columns)

    def span_of(self, write: Write) -> Span:
        """Return the min and max ``arrival`` in a write."""
        return self.counted(write, _arrival_span_metric(), "arrival bigint")["span"]

    def arrived(self, arrivals: DataFrame | Span, before: str) -> list[Write]:
        """Return the writes preceding label ``before`` that may contain ``arrivals``, a span or a DataFrame of them."""
        writes = self.writes(before)

        def compute_spans(pos: int) -> tuple[Span, Span]:
            span = self.span_of(writes[pos - 1])
            return span, bounding_span(
                [
                    span,
                    *(
                        get_spans(end)[1]
                        for end in iter_segment_ends(pos - 1, pos & (pos - 1))
                    ),
                ]
            )

        @cache
        def get_spans(pos: int) -> Sequence[Span]:
            return self.note(writes[pos - 1], _ARRIVALS, lambda: compute_spans(pos))

        index = ArrivalIndex(len(writes), get_spans)
        query_spans = (
            index.ranges_of(arrivals) if isinstance(arrivals, DataFrame) else [arrivals]
        )
        return [writes[pos - 1] for pos in index.overlapping(query_spans)]

    def read(self, writes: Sequence[Write], schema: Schema = None) -> DataFrame | None:
        """Read the given writes, or return None if there are none."""
        if not writes:
            return None
        return self.spark.read.load(
            [write.folder for write in writes], self.format, schema, **self.options
        )

    def latest(
        self, schema: Schema = None, before: str | None = None
    ) -> DataFrame | None:
        """Read the latest committed write."""
        return self.read(self.writes(before)[-1:], schema)

    def log(self, schema: Schema = None) -> DataFrame | None:
        """Read all committed writes as one DataFrame."""
        return self.read(self.writes(), schema)
