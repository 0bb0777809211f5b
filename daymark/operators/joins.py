"""Joins that handle skewed keys."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from daymark.functions.columns import (
    count_at_most,
    pushdown_barrier,
    null_to_zero,
    unique_column_name,
)
from daymark.operators.tallies import sum_by_key
from daymark.session import materialize

# Narrow tables up to this many rows take tens of megabytes and are safe to broadcast.
BROADCAST_ROWS = 500_000

# Salting aims to limit each task to 1 / SALTED_PARTS of the work. This caps both the salts per key
# and the number of salted keys, since any further key is too rare to cause skew.
SALTED_PARTS = 10_000
ROWS_PER_SALT = 2_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if its known row count allows, otherwise a sort-merge join.

    Intended for generated tables, whose size Spark would underestimate from their few source rows.
    """
    return broadcast(df) if row_count <= BROADCAST_ROWS else df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, so that skewed keys can be split.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions, but only when both sides come straight from a shuffle and no later step relies on
    their partitioning. A table that was just grouped by the keys would prevent that. Adding the
    keys' hash to the join keys forces a dedicated shuffle on each side.
    """
    key_hash = {unique_column_name(df, "_key_hash"): xxhash64(*keys)}
    return (
        df.withColumns(key_hash)
        .join(lookup_df.withColumns(key_hash), [*key_hash, *keys], how)
        .drop(*key_hash)
    )


def as_of_join(
    df: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    start_col: str,
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col``, holding the key's latest timeline row with ``start_col <= as_of_col``, or null.

    A key may have any number of rows in ``df``, but its timeline must fit in one array, which is binary searched.
    So ``df`` is neither fanned out nor sorted by time, and is not shuffled if the timelines are small.
    """
    entry = struct(
        start_col,
        *(column for column in timeline.columns if column not in (*keys, start_col)),
    )
    timeline_arrays = materialize(
        timeline.groupBy(*keys).agg(sort_array(collect_list(entry)).alias(output_col)),
        "timelines",
    )
    entry_count = timeline_arrays.agg(null_to_zero(F.sum(size(output_col)))).first()[0]
    insertion_point = count_at_most(
        output_col, col(as_of_col), lambda element, _rank: element[start_col]
    )
    joined = lookup_join(df, broadcast_if_small(timeline_arrays, entry_count), keys)
    return joined.withColumn(
        output_col, pushdown_barrier(get(output_col, insertion_point - 1))
    )


class SaltPlan(NamedTuple):
    """A salting plan for joins whose ``keys`` may be skewed on the left side, the right side, or both.

    Adaptive query execution detects skew from input bytes, so it misses keys whose output explodes. Here each
    side of a skewed key is spread over a number of salts proportional to its size and replicated across the other
    side's salts. Both salt counts are collected and broadcast for at most ``SALTED_PARTS`` keys.
    """

    keys: Sequence[str]
    crowded: DataFrame | None

    @classmethod
    def of(
        cls,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        per_salt: int = ROWS_PER_SALT,
    ) -> Self:
        """Build a plan from one count of both sides, so each salt pair joins about ``per_salt`` rows per side."""
        salt_counts = {
            side: least(ceil(col(side) / per_salt), lit(SALTED_PARTS))
            for side in ("_left", "_right")
        }
        pair_count = col("_left") * col("_right")
        skewed_keys = (
            sum_by_key(keys, (left, {"_left": True}), (right, {"_right": True}))
            .withColumns(salt_counts)
            .filter(pair_count > 1)
            .orderBy(pair_count.desc(), *keys)
            .limit(SALTED_PARTS)
            .toArrow()
        )
        return cls(
            keys,
            (
                broadcast(left.sparkSession.createDataFrame(skewed_keys))
                if skewed_keys.num_rows
                else None
            ),
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        left_id: str,
        right_id: str,
        how: str,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Run an inner or left join on the plan's keys plus those in ``also``, salting each side by a hash of its id."""
        if self.crowded is None:
            return left.join(right, [*self.keys, *also], how)

        def with_salts(
            df: DataFrame, id_col: str, count_col: str, other_count_col: str
        ) -> DataFrame:
            return (
                df.join(self.crowded, list(self.keys), "left")
                .fillna(1, [count_col, other_count_col])
                .withColumn(f"{count_col}_salt", pmod(xxhash64(id_col), count_col))
                .withColumn(
                    f"{other_count_col}_salt",
                    explode(sequence(lit(0), col(other_count_col) - 1)),
                )
            )

        salt_columns = ["_left_salt", "_right_salt"]
        salted_left = with_salts(left, left_id, "_left", "_right")
        salted_right = with_salts(right, right_id, "_right", "_left").drop(
            "_left", "_right"
        )
        joined = salted_left.join(
            salted_right.withColumn("_matched", lit(True)),
            [*self.keys, *also, *salt_columns],
            how,
        )
        # A key with several right-side salts has right-side rows, so drop the unmatched copies from empty salt buckets.
        return joined.filter(col("_matched") | (col("_right") == 1)).drop(
            *salt_columns, "_left", "_right", "_matched"
        )


class SkewedKeys(NamedTuple):
    """The coarse ``keys`` whose join output exceeds ``per_salt**2`` rows, and their right-side row count ``n_partners``.

    A single cheap count detects them. Any further counting or sampling needed to split a key reads only their rows.
    """

    keys: Sequence[str]
    listed: DataFrame | None
    n_partners: int
    per_salt: int

    @classmethod
    def of(
        cls,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        per_salt: int = ROWS_PER_SALT,
    ) -> Self:
        """Count both sides once, and collect at most ``SALTED_PARTS`` skewed keys."""
        pair_count = col("_left").cast("double") * col("_right")
        row_counts = sum_by_key(
            keys, (left, {"_left": True}), (right, {"_right": True})
        )
        skewed_counts = (
            row_counts.filter(pair_count > per_salt**2)
            .orderBy(pair_count.desc(), *keys)
            .limit(SALTED_PARTS)
            .toArrow()
        )
        skewed_keys = (
            broadcast(left.sparkSession.createDataFrame(skewed_counts.select(keys)))
            if skewed_counts.num_rows
            else None
        )
        return cls(
            keys, skewed_keys, sum(skewed_counts["_right"].to_pylist()), per_salt
        )

    def within(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows with skewed keys."""
        return (
            df.limit(0)
            if self.listed is None
            else df.join(self.listed, list(self.keys), "left_semi")
        )

    def salts(
        self, left: DataFrame, right: DataFrame, join_keys: Sequence[str]
    ) -> SaltPlan:
        """Build the salting plan for a join on ``join_keys``, a superset of the coarse keys."""
        if self.listed is None:
            return SaltPlan(join_keys, None)
        return SaltPlan.of(
            self.within(left), self.within(right), join_keys, self.per_salt
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left join two DataFrames using a ``SaltPlan`` computed from both sides."""
    return SaltPlan.of(left, right, keys, per_salt).join(
        left, right, left_id, right_id, "left"
    )
