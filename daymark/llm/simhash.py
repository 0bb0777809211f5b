"""SimHash near-duplicate detection using a segment-popcount embedding.

A fingerprint is split into segments and mapped to the point whose coordinates are the segments' popcounts.
Flipping a bit moves the point by one step, so the Manhattan distance between two points never exceeds the Hamming
distance between their fingerprints. Candidate pairs are found by a range join on the grid: each point is
replicated to the cells up to half the maximum distance away, so any two points within range share a cell.
Candidates are then verified by exact Hamming distance.
"""

from functools import partial, reduce
from itertools import islice, repeat
from operator import add

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    call_function,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    shiftleft,
    struct,
    xxhash64,
)

from daymark.functions.columns import unique_column_name
from daymark.llm.components import connected_components
from daymark.llm.rows import apply_row_udf, text_or_empty
from daymark.operators.joins import lookup_join
from daymark.operators.ordering import top_n_per_group
from daymark.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Two unrelated fingerprints share a cell with probability 2e-11 at two bits per segment, and 3e-7 at four. So the
# cost stays linear in corpus size up to about 1e11 distinct fingerprints, rather than 1e7.
SEGMENT_BITS = 2

# Fingerprints in a cell larger than this are not compared there, but re-bucketed on a grid with shorter segments.
CELL_CAPACITY = 128

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half the XXH64 hashes of the text's shingles.

    Only A to Z are lowercased, and words are split only on ASCII whitespace. A text with too few words is treated
    as one shingle, and a text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, n, None) for n in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def _extract_segment(value: Column, shift: Column | int, width: int) -> Column:
    return call_function("shiftrightunsigned", value, lit(shift)).bitwiseAND(
        (1 << width) - 1
    )


def _embed_fingerprint(bits: Column, width: int) -> Column:
    """Map a fingerprint to its grid point, packed as one integer with each segment replaced by its popcount."""
    popcounts = (
        shiftleft(bit_count(_extract_segment(bits, shift, width)).cast("bigint"), shift)
        for shift in range(0, _BITS, width)
    )
    return reduce(lambda point, popcount: point.bitwiseOR(popcount), popcounts)


def _manhattan_distance(left: Column, right: Column, width: int) -> Column:
    return reduce(
        add,
        (
            F.abs(
                _extract_segment(left, shift, width)
                - _extract_segment(right, shift, width)
            )
            for shift in range(0, _BITS, width)
        ),
    )


def _expand_to_adjacent_cells(assignments: DataFrame, width: int) -> DataFrame:
    """Replicate each fingerprint's cell assignment to every adjacent cell, keeping the original."""
    moves = [(0, 0)] + [
        (shift, delta) for shift in range(0, _BITS, width) for delta in (-1, 1)
    ]
    shifts, deltas = (
        lit(list(values)).alias(name)
        for name, values in zip(("shift", "change"), zip(*moves))
    )
    popcount = _extract_segment(col("cell"), col("shift"), width)
    new_popcount = popcount + col("change")
    cell = col("cell").bitwiseXOR(
        call_function("shiftleft", popcount.bitwiseXOR(new_popcount), col("shift"))
    )
    return (
        assignments.select("*", inline(arrays_zip(shifts, deltas)))
        .filter(new_popcount.between(0, width))
        .select("fingerprint", cell.alias("cell"))
    )


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct ``fingerprint`` values that differ in at most ``max_distance`` bits.

    A pair may appear more than once. Oversized cells are refined recursively down to one-bit segments; a cell's size
    is then bounded by the number of fingerprints within the search radius, which is 65 for a distance of two.
    """
    if segment_bits not in (1, 2, 4, 8, 16):
        raise ValueError("A segment must have 1, 2, 4, 8 or 16 bits.")
    assignments = fingerprints.select(
        "fingerprint",
        _embed_fingerprint(col("fingerprint"), segment_bits).alias("cell"),
    )
    for step in range((max_distance + 1) // 2):
        assignments = (
            _expand_to_adjacent_cells(assignments, segment_bits).distinct()
            if step
            else _expand_to_adjacent_cells(assignments, segment_bits)
        )

    # Nearly every cell holds one fingerprint. Shared cells are few, so the full assignment rows are rarely shuffled.
    shared_cells = materialize(
        assignments.groupBy("cell").count().filter("count > 1"), "shared-cells"
    )
    point = _embed_fingerprint(col("fingerprint"), segment_bits)
    candidates = materialize(
        lookup_join(assignments, shared_cells, ["cell"], "inner").withColumn(
            "point", point
        ),
        "meetings",
    )
    is_oversized = (col("count") > cell_capacity) & lit(segment_bits > 1)

    within_capacity = candidates.filter(~is_oversized).select(
        "cell", "fingerprint", "point"
    )
    pairs = (
        within_capacity.toDF("cell", "a", "a_point")
        .join(within_capacity.toDF("cell", "b", "b_point"), "cell")
        .filter(col("a") < col("b"))
        .filter(
            _manhattan_distance(col("a_point"), col("b_point"), segment_bits)
            <= max_distance
        )
        .filter(bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance)
        .select("a", "b")
    )
    if shared_cells.filter(is_oversized).isEmpty():
        return pairs
    overflow = candidates.filter(is_oversized).select("fingerprint").distinct()
    return pairs.union(
        find_similar_pairs(overflow, max_distance, segment_bits // 2, cell_capacity)
    )


def _identity() -> Column:
    """Return a document key that sorts by id, nulls last, and distinguishes different texts with the same id."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64(text_or_empty()).alias("content"),
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``identity`` and ``fingerprint`` per row, and the ``first`` identity and ``component`` per fingerprint."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative.")
    simhash = apply_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint", col("text")
    )
    doc_fingerprints = materialize(
        docs.select(_identity().alias("identity"), simhash.alias("fingerprint")),
        "fingerprints",
    )
    # Exact duplicates collapse to one fingerprint before the shuffle, and only fingerprints are ever paired.
    groups = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first")),
        "classes",
    )
    components = connected_components(find_similar_pairs(groups, max_distance)).toDF(
        "fingerprint", "component"
    )
    component = coalesce("component", "fingerprint")
    return doc_fingerprints, groups.join(components, "fingerprint", "left").withColumn(
        "component", component
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are never truncated. Null, empty and blank texts have fingerprint zero and are matched like any other.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null. Only
    ``doc_id`` and ``text`` are read, and empty input gives empty output.
    """
    doc_fingerprints, groups = _cluster_documents(docs, shingle_words, max_distance)
    groups = materialize(groups, "components")
    component_ids = groups.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labels = lookup_join(groups.drop("first"), component_ids, ["component"])
    return lookup_join(doc_fingerprints, labels, ["fingerprint"]).select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``find_near_duplicates``.

    The row with the smallest id is kept. Ties are broken by a hash of the text, and arbitrarily among
    rows with the same id and text.
    """
    _doc_fingerprints, groups = _cluster_documents(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "_identity")
    rank_col = unique_column_name(docs, "_place")
    # Use string join keys: as structs, the two sides would differ in nullability, forcing another shuffle of the texts.
    min_keys = groups.groupBy("component").agg(
        F.min("first").cast("string").alias(key_col)
    )
    canonical_keys = materialize(min_keys.select(key_col), "keepers")
    keyed_docs = docs.withColumn(key_col, _identity().cast("string"))
    deduplicated = top_n_per_group(keyed_docs, [key_col], [isnull("text")], 1, rank_col)
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(
        key_col, rank_col
    )
