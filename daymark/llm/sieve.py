"""A Bloom filter stored as a bounded-size table, used to pre-filter rows before joining to a table of any size."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    struct,
)

from daymark.functions.columns import null_to_false, unique_column_name
from daymark.operators.joins import BROADCAST_ROWS
from daymark.session import materialize

_BITS_PER_KEY = 3


def _slot(key: Column) -> Column:
    return pmod(key, lit(BROADCAST_ROWS))


def _bits(key: Column) -> Column:
    mask = lit(0)
    for hash_index in range(_BITS_PER_KEY):
        mask = mask.bitwiseOR(
            call_function(
                "shiftleft", lit(1).cast("bigint"), F.hash(key, lit(hash_index))
            )
        )
    return mask


@dataclass(frozen=True)
class BloomFilter:
    """A filter over 64-bit hashes with no false negatives, and few false positives below tens of millions of keys.

    The backing table has two numeric columns and never exceeds the broadcast row limit.
    """

    slots: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> Self:
        """Build a Bloom filter from the keys in ``df``."""
        return cls(
            materialize(
                df.groupBy(_slot(key).alias("slot")).agg(
                    bit_or(_bits(key)).alias("bits")
                ),
                "sieve",
            )
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df``, without a shuffle, into rows whose key may be in the set and rows whose key is definitely not."""
        slot_col = unique_column_name(df, "_sieve")
        slots = broadcast(self.slots.select(struct("*").alias(slot_col)))
        entry = col(slot_col)
        joined = df.join(slots, _slot(key) == entry.slot, "left")
        might_contain = null_to_false(entry.bits.bitwiseAND(_bits(key)) == _bits(key))
        return joined.filter(might_contain).drop(slot_col), joined.filter(
            ~might_contain
        ).drop(slot_col)
