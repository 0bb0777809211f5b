"""Assign per-group row numbers in one shuffle by splitting skewed groups into ordered ranges called *pages*.

A range sort resamples its boundaries on every evaluation, so its result must be materialized before it can be
counted. Here the boundaries (``fences``) are literals in the query plan. Page assignment is therefore deterministic,
even on recomputation after executor loss, and nothing is materialized.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    lpad,
    sort_array,
    xxhash64,
)

from daymark.functions.columns import (
    count_at_most,
    pushdown_barrier,
    alias_columns,
    null_to_zero,
)
from daymark.operators.joins import SALTED_PARTS, SkewedKeys
from daymark.operators.ordering import preceding_window, cumulative_window


def _place(skewed_keys: SkewedKeys, order_col: str) -> Column:
    """Build a string sort key that orders rows by key hash, then by the string column ``order_col``."""
    return concat_ws("", lpad(F.hex(xxhash64(*skewed_keys.keys)), 16, "0"), order_col)


class PageBoundaries(NamedTuple):
    """Split points for skewed keys (``crowds``) along the string column ``order``. Other keys each stay on one page."""

    crowds: SkewedKeys
    order: str
    fences: Sequence[str]

    @classmethod
    def of(cls, skewed_keys: SkewedKeys, df: DataFrame, order_col: str) -> Self:
        """Sample one boundary per salt bucket from the rows with skewed keys, collecting at most ``SALTED_PARTS``."""
        n_boundaries = min(skewed_keys.n_partners // skewed_keys.per_salt, SALTED_PARTS)
        if not n_boundaries:
            return cls(skewed_keys, order_col, [])
        sort_keys = skewed_keys.within(df).select(
            _place(skewed_keys, order_col).alias("place")
        )
        return cls(
            skewed_keys,
            order_col,
            [key for (key,) in sort_keys.orderBy(xxhash64("place")).take(n_boundaries)],
        )

    def number(
        self, df: DataFrame, keys: Sequence[str], output_col: str, size: str
    ) -> DataFrame:
        """Add a 1-based row number within each group, and the group's row count in column ``size``.

        ``keys`` must include the skewed key columns and be non-null. Rows with a null ``order`` value are numbered 0
        and not counted. Each page is sorted independently; the group's other pages each contribute a single count.
        """
        if not self.fences:
            return self._counted(df, keys, output_col, size)
        boundaries = sort_array(
            from_json(lit(json.dumps(self.fences)), "array<string>")
        )
        page_id = count_at_most(
            boundaries, col("_page"), lambda boundary, _rank: boundary
        )
        page_keys = [*keys, "_page"]
        count = col("_count")
        paged = df.withColumn("_page", _place(self.crowds, self.order)).withColumn(
            "_page", pushdown_barrier(page_id)
        )
        other_page_counts = {
            "_before": F.sum(count).over(preceding_window(keys, "_page")),
            "_elsewhere": F.sum(count).over(Window.partitionBy(*keys)) - count,
        }
        counts = (
            self.crowds.within(paged)
            .groupBy(page_keys)
            .agg(F.count(self.order).alias("_count"))
        )
        joined = paged.join(
            counts.select(*page_keys, *alias_columns(other_page_counts)).hint("merge"),
            page_keys,
            "left",
        )
        totals = {
            output_col: (col(output_col) + null_to_zero("_before")).cast("int"),
            size: col(size) + null_to_zero("_elsewhere"),
        }
        return self._counted(joined, page_keys, output_col, size).select(
            *df.columns, *alias_columns(totals)
        )

    def _counted(
        self, df: DataFrame, page_keys: Sequence[str], output_col: str, size: str
    ) -> DataFrame:
        running_window = cumulative_window(page_keys, self.order)
        count = F.count(self.order)
        page_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                output_col: count.over(running_window).cast("int"),
                size: count.over(page_window),
            }
        )
