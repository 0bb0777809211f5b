"""A data-skipping index for finding the writes in a log that may contain given arrivals.

An *arrival* is a coarse integer, such as a minute, that mostly increases from write to write. Each write stores its own
min and max arrival, plus those of a *segment* of writes ending with it. As in a Fenwick tree, the length of the n-th
segment is the largest power of two that divides n. A search skips segments that overlap no query range, so the number
of metadata reads is logarithmic in the length of the log.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

# An inclusive [min, max] arrival range, or empty if there are no arrivals.
Span = Sequence[int]

# Lookups bin arrivals by age on a log scale, with this many ranges per doubling of age (at most 4,096 in total).
_RANGES_PER_DOUBLING = 64


def bounding_span(spans: Iterable[Span]) -> Span:
    """Return the smallest span that covers all ``spans``."""
    bounds = [bound for span in spans for bound in span]
    return [min(bounds), max(bounds)] if bounds else []


def iter_segment_ends(end: int, start: int = 0) -> Iterator[int]:
    """Yield the end positions of the segments that cover the writes in ``(start, end]``."""
    while end > start:
        yield end
        end &= end - 1


@dataclass(frozen=True)
class ArrivalIndex:
    """Index over the first ``length`` writes of a log. ``spans`` maps a position to its write and segment spans."""

    length: int
    spans: Callable[[int], Sequence[Span]]

    def ranges_of(self, arrivals_df: DataFrame) -> list[Span]:
        """Return a bounded number of spans covering every ``arrival`` that falls within the log's overall span."""
        if not (
            log_span := bounding_span(
                self.spans(position)[1] for position in iter_segment_ends(self.length)
            )
        ):
            return []
        arrival = col("arrival")
        age_bin = floor(log2(log_span[1] + 1 - arrival) * _RANGES_PER_DOUBLING)
        ranges_df = (
            arrivals_df.filter(arrival.between(*log_span))
            .groupBy(age_bin)
            .agg(F.min(arrival), F.max(arrival))
        )
        return [span for _age_bin, *span in ranges_df.collect()]

    def overlapping(self, query_spans: Sequence[Span]) -> list[int]:
        """Return the 1-based positions, in ascending order, of the writes that overlap any query span."""

        def overlaps_query(span: Span) -> bool:
            return bool(span) and any(
                start <= span[1] and span[0] <= end for start, end in query_spans
            )

        matches = []
        position = self.length if query_spans else 0
        while position:
            write_overlaps, segment_overlaps = map(overlaps_query, self.spans(position))
            if write_overlaps:
                matches.append(position)
            position = position - 1 if segment_overlaps else position & (position - 1)
        return matches[::-1]
