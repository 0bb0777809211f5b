"""Upserts, deletes and change feeds for tables with one row per key.

The target table is only ever filtered by the changed keys. When there are few, Spark broadcasts them
and the table is not shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, max_by, struct

from daymark.functions.columns import (
    ColumnOrName,
    first_match,
    null_to_false,
    alias_columns,
)
from daymark.operators.joins import BROADCAST_ROWS

# Scan filters use an IN list for up to this many values, and a min/max range beyond that.
_MAX_IN_LIST_VALUES = 64

# String keys take a few hundred bytes each in a hash table, so their broadcast limit is lower than for narrow rows.
BROADCAST_KEYS = 100_000


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return each key's latest row by ``order_by``, plus any ``aggregates`` over all of its rows.

    This uses an aggregation rather than a window, so a skewed key is reduced to one row per task before
    the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_last")
    return (
        df.groupBy(*keys)
        .agg(latest, *alias_columns(aggregates))
        .select(*keys, "_last.*", *aggregates)
    )


def select_join_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None
) -> DataFrame:
    """Select the key columns, with a broadcast hint if the row count is known to be small and a merge hint otherwise.

    Spark would estimate from file size, but millions of similar keys compress to a few megabytes.
    """
    can_broadcast = row_count is not None and row_count <= BROADCAST_KEYS
    return df.select(*keys).hint("broadcast" if can_broadcast else "merge")


def delete_keys(table: DataFrame, deletes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table without the rows whose key appears in ``deletes``."""
    return table.join(deletes.select(*keys), list(keys), "left_anti").select(
        table.columns
    )


def upsert(
    table: DataFrame | None, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert the incoming rows, fully replacing any existing rows with the same key.

    Pass None for a table that does not exist yet. Columns missing from either side are filled with nulls.
    """
    if table is None:
        return incoming
    return delete_keys(table, incoming, keys).unionByName(
        incoming, allowMissingColumns=True
    )


class Edits(NamedTuple):
    """A batch of upserts (``puts``, one per key) and deletes for a keyed table. Puts take precedence over deletes.

    ``deletes`` is either a DataFrame of distinct keys or a predicate on the table's rows.
    """

    puts: DataFrame | None = None
    deletes: DataFrame | Column | None = None

    def whole_puts(self, table: DataFrame) -> DataFrame:
        """Return the puts with exactly the table's columns, filling missing ones with nulls."""
        empty = table.limit(0)
        return (
            empty
            if self.puts is None
            else empty.unionByName(self.puts, allowMissingColumns=True).select(
                empty.columns
            )
        )

    def applied_to(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the full table with the edits applied. The edit count is unknown, so their keys are not broadcast."""
        puts = self.whole_puts(table)
        keys_to_remove = puts.select(*keys)
        if isinstance(self.deletes, Column):
            table = table.filter(~null_to_false(self.deletes))
        elif self.deletes is not None:
            keys_to_remove = keys_to_remove.union(self.deletes.select(*keys))
        return delete_keys(table, keys_to_remove.hint("merge"), keys).union(puts)


def build_key_filter(
    df: DataFrame, keys: Sequence[str], max_keys: int = BROADCAST_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters a table to the keys in ``df``, pushing the key values down to the scan.

    Downstream joins and sorts then scale with ``df`` rather than with the table. If there are more than
    ``max_keys`` keys to broadcast, the function returns the table unfiltered.
    """
    distinct_keys = df.select(*keys).dropna().distinct().limit(max_keys + 1).toArrow()

    def filter_by_keys(table: DataFrame) -> DataFrame:
        if distinct_keys.num_rows > max_keys:
            return table
        for name in keys:
            values = sorted(distinct_keys[name].unique().to_pylist())
            column = col(name)
            use_in_list = len(values) <= _MAX_IN_LIST_VALUES
            table = table.filter(
                column.isin(values)
                if use_in_list
                else column.between(values[0], values[-1])
            )
        return table.join(
            broadcast(df.sparkSession.createDataFrame(distinct_keys)),
            list(keys),
            "left_semi",
        )

    return filter_by_keys


def change_type() -> Column:
    """Classify a change as an insert, delete or update from its ``old`` and ``new`` images."""
    return first_match(
        [(col("old").isNull(), "insert"), (col("new").isNull(), "delete")], "update"
    )


def compute_change_feed(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    tracked_columns: Mapping[str, Column],
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of a table.

    ``tracked_columns`` names the values to compare. Each is returned as ``old_<name>`` and ``new_<name>``.
    """
    before = old.select(*keys, struct(*alias_columns(tracked_columns)).alias("old"))
    after = new.select(*keys, struct(*alias_columns(tracked_columns)).alias("new"))
    image_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in tracked_columns
    ]
    return (
        before.join(after, list(keys), "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*keys, change_type().alias("change_type"), *image_columns)
    )
