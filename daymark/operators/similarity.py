"""An exact set-similarity self-join using prefix filtering (based on Xiao, Wang, Lin and Yu, 2008).

Under a global token ordering, two sets with sufficient overlap must share a token in their prefixes. Tokens are sorted
by ascending frequency, so sets are joined only on their rarest tokens, which avoids candidates from common ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from daymark.operators.joins import lookup_join, salted_join
from daymark.session import materialize

# Tolerance applied to the bounds, so floating-point rounding can add a candidate but never drop one.
_EPSILON = 1e-9


def _sort_tokens_by_frequency(
    sets: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    tokens = sets.select(*blocking_keys, "set_id", explode("pieces").alias("piece"))
    token_counts = lookup_join(
        tokens,
        tokens.groupBy(*blocking_keys, "piece").count(),
        [*blocking_keys, "piece"],
        "inner",
    )
    sorted_tokens = sort_array(collect_list(struct("count", "piece")))["piece"]
    return materialize(
        token_counts.groupBy(*blocking_keys, "set_id").agg(
            sorted_tokens.alias("pieces")
        ),
        "ordered-sets",
    )


def _bitmap(tokens_col: str) -> Column:
    """Build a 64-bit XOR bitmap. The Hamming distance of two bitmaps is at most the number of differing tokens."""

    def toggle_bit(acc: Column, token: Column) -> Column:
        return acc.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.hash(token))
        )

    return aggregate(tokens_col, lit(0).cast("bigint"), toggle_bit)


def _explode_prefixes(
    sets: DataFrame, blocking_keys: Sequence[str], overlap_ratio: float, side: str
) -> DataFrame:
    """Explode each set's prefix for the required ``overlap_ratio``. ``rest`` counts a token and those after it."""
    size = col("size")
    prefix = F.slice(
        "pieces", 1, (size - ceil(size * overlap_ratio - _EPSILON) + 1).cast("int")
    )
    fields = {
        "id": col("set_id"),
        "size": size,
        "rest": size - col("place"),
        "bitmap": col("bitmap"),
    }
    return (
        sets.withColumns({"size": F.size("pieces"), "bitmap": _bitmap("pieces")})
        .select("*", posexplode(prefix).alias("place", "piece"))
        .select(
            *blocking_keys,
            "piece",
            *(value.alias(f"{side}_{name}") for name, value in fields.items()),
        )
    )


def find_candidate_pairs(
    sorted_sets: DataFrame, blocking_keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return pairs that pass the prefix, positional and bitmap filters. Sets must use the same token ordering.

    The left set is the smaller one, so it requires a higher overlap ratio and a shorter prefix. The join is
    salted to spread prefix tokens that are frequent within a block across several tasks.
    """
    left = _explode_prefixes(
        sorted_sets, blocking_keys, 2 * threshold / (1 + threshold), "left"
    )
    right = _explode_prefixes(sorted_sets, blocking_keys, threshold, "right")
    total_size = col("left_size") + col("right_size")
    hamming_distance = bit_count(col("left_bitmap").bitwiseXOR(col("right_bitmap")))
    max_overlap = least("left_rest", "right_rest", (total_size - hamming_distance) / 2)
    return (
        salted_join(left, right, [*blocking_keys, "piece"], "left_id", "right_id")
        .filter(struct("left_size", "left_id") < struct("right_size", "right_id"))
        .filter(max_overlap >= total_size * threshold / (1 + threshold) - _EPSILON)
        .select("left_id", "right_id")
        .distinct()
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets: intersection size divided by union size."""
    overlap = F.size(array_intersect(left, right))
    return overlap / (F.size(left) + F.size(right) - overlap)


def find_similar_pairs(
    sets: DataFrame, blocking_keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return the unique pairs of sets with equal ``blocking_keys`` and Jaccard ``similarity`` of at least ``threshold``.

    Each input row has a unique ``set_id`` and an array of distinct tokens in ``pieces``. Pairs are identified by
    ``left_id`` and ``right_id``. Empty sets and sets with a null blocking key never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    sorted_sets = _sort_tokens_by_frequency(sets, blocking_keys)
    pairs = find_candidate_pairs(sorted_sets, blocking_keys, threshold)
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs,
            sorted_sets.select("set_id", "pieces").toDF(f"{side}_id", side),
            [f"{side}_id"],
            "inner",
        )
    scored = pairs.select(
        "left_id", "right_id", jaccard(col("left"), col("right")).alias("similarity")
    )
    return scored.filter(col("similarity") >= threshold)
