"""Distributed BPE encoding by tree merging, and BPE decoding.

Long texts are recursively split in half, ignoring word boundaries, and the leaves are encoded in separate
tasks. Adjacent chunks are then merged pairwise up the tree. Splitting changes the tokens near a boundary, so
an expanding window around each boundary is re-encoded until its tokens align exactly with both chunks.

Alignment is sufficient because a BPE encoding is correct if and only if every pair of adjacent tokens is the
encoding of its own text. When the window and a chunk share an overlapping token sequence, every adjacent pair
in the result comes from one of the two.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    length,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
)

from daymark.functions.columns import unique_column_name
from daymark.llm.rows import (
    apply_batch_udf,
    apply_row_udf,
    text_or_empty,
    with_struct_fields,
)
from daymark.llm.tokenizer import ID_TYPE, Tokenizer
from daymark.operators.joins import lookup_join
from daymark.session import materialize

LEAF_CHARS = 32_768

_INITIAL_WINDOW_CHARS = 256

# Minimum tokens per window half for a reliable alignment. This keeps the overlap farther from the chunk
# boundary and the window edge than the pre-tokenizer's lookaround or the length of a special token.
_OVERLAP_TOKENS = 64


class EncodedChunk(NamedTuple):
    """A text chunk and its token IDs when encoded independently."""

    text: str
    ids: np.ndarray


def halve(text: str, leaf_chars: int) -> list[str]:
    """Recursively split the text in half and return the leaves in order, each at most ``leaf_chars`` long."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return halve(text[:middle], leaf_chars) + halve(text[middle:], leaf_chars)


def _find_token_alignment(
    chunk_ids: np.ndarray, half_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return how many left chunk tokens to keep and window tokens to skip, or None if they do not align.

    ``half_ids`` is the window's left half encoded independently. It must share a prefix with ``window_ids``
    and a suffix with ``chunk_ids``, and that prefix and suffix must overlap.
    """
    prefix_len = len(half_ids) // 2
    suffix = half_ids[prefix_len // 2 :]
    is_aligned = np.array_equal(
        window_ids[:prefix_len], half_ids[:prefix_len]
    ) and np.array_equal(chunk_ids[-len(suffix) :], suffix)
    return (
        (len(chunk_ids) - len(half_ids) + prefix_len, prefix_len)
        if is_aligned and len(half_ids) >= _OVERLAP_TOKENS
        else None
    )


def join(
    left: EncodedChunk, right: EncodedChunk, encode_text: Callable[[str], np.ndarray]
) -> EncodedChunk:
    """Merge two adjacent encoded chunks. In the worst case, the window expands to re-encode both in full."""
    radius = _INITIAL_WINDOW_CHARS
    while True:
        left_half = left.text[-radius:]
        right_half = right.text[:radius]
        window_ids = encode_text(left_half + right_half)
        head = (
            (0, 0)
            if left_half == left.text
            else _find_token_alignment(left.ids, encode_text(left_half), window_ids)
        )
        tail = (
            (0, 0)
            if right_half == right.text
            else _find_token_alignment(
                right.ids[::-1], encode_text(right_half)[::-1], window_ids[::-1]
            )
        )
        if head and tail and head[1] + tail[1] <= len(window_ids):
            parts = (
                left.ids[: head[0]],
                window_ids[head[1] : len(window_ids) - tail[1]],
                right.ids[len(right.ids) - tail[0] :],
            )
            return EncodedChunk(left.text + right.text, np.concatenate(parts))
        radius *= 2


def merge_encoded_leaves(
    leaves: Sequence[EncodedChunk], encode_text: Callable[[str], np.ndarray]
) -> EncodedChunk:
    """Recursively merge encoded leaves pairwise into a single chunk."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return join(
        merge_encoded_leaves(leaves[:middle], encode_text),
        merge_encoded_leaves(leaves[middle:], encode_text),
        encode_text,
    )


def _encode_leaves(
    texts_df: DataFrame, tokenizer: Tokenizer, leaf_chars: int
) -> DataFrame:
    """Return one row per ``digest`` with its encoded ``leaves`` in order. Duplicates are dropped before the shuffle."""
    leaf_texts = apply_row_udf(
        partial(halve, leaf_chars=leaf_chars), "array<string>", col("text")
    )
    leaves_df = texts_df.select(
        "digest", posexplode(leaf_texts).alias("place", "text")
    ).distinct()
    ids = apply_batch_udf(
        lambda texts: map(np.ndarray.tobytes, tokenizer.codec.encode(texts)),
        "binary",
        col("text"),
    )
    sorted_leaves = sort_array(collect_list(struct("place", "text", "ids")))
    return (
        leaves_df.withColumn("ids", ids)
        .groupBy("digest")
        .agg(sorted_leaves.alias("leaves"))
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    leaf_chars: int = LEAF_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Add each text's ``ids``, the same as the tokenizer gives for the whole text without special tokens.

    With ``round_trip``, the tasks also decode the ids into ``decoded``. Texts of up to ``leaf_chars``
    characters are a single leaf and are never shuffled. A null or empty text has no ids, and every row is
    returned, repeated ones and those without an id too. No rows give no rows, and the results replace columns of
    the same names.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf must hold at least one character.")
    return_type = (
        "struct<ids: array<int>, decoded: string>"
        if round_trip
        else "struct<ids: array<int>>"
    )

    def build_result(ids: np.ndarray) -> tuple:
        return (ids, tokenizer.codec.decode(ids)) if round_trip else (ids,)

    def encode_batch(texts: list[str]) -> list[tuple]:
        return [build_result(ids) for ids in tokenizer.codec.encode(texts)]

    def merge_leaves(text: str, leaf_ids: list[bytes]) -> tuple:
        leaves = [
            EncodedChunk(leaf, np.frombuffer(ids, ID_TYPE))
            for leaf, ids in zip(halve(text, leaf_chars), leaf_ids)
        ]
        return build_result(
            merge_encoded_leaves(
                leaves, lambda window: tokenizer.codec.encode([window])[0]
            ).ids
        )

    is_long = length(text_or_empty()) > leaf_chars
    short_docs = with_struct_fields(
        docs.filter(~is_long), apply_batch_udf(encode_batch, return_type, col("text"))
    )

    digest_col = unique_column_name(docs, "_digest")
    result_col = unique_column_name(docs, "_joined")
    long_docs = materialize(
        docs.filter(is_long).withColumn(digest_col, sha2("text", 256)), "long-texts"
    )
    leaves_df = _encode_leaves(
        long_docs.select(col(digest_col).alias("digest"), "text"), tokenizer, leaf_chars
    )
    merged_df = leaves_df.select(
        col("digest").alias(digest_col),
        apply_row_udf(
            merge_leaves, return_type, array_join("leaves.text", ""), col("leaves.ids")
        ).alias(result_col),
    )
    long_docs = with_struct_fields(
        lookup_join(long_docs, merged_df, [digest_col]), col(result_col)
    ).drop(digest_col, result_col)
    return short_docs.unionByName(long_docs)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids`` with special tokens spelled out.

    Null lists, null ids and unknown ids give no text. Bytes that do not form a character become U+FFFD. No rows
    give no rows, and the result replaces a column of its name.
    """

    def decode_ids(_unused: str, ids: list[int] | None) -> str:
        return tokenizer.codec.decode(np.array(ids or [], np.int64))

    return df.withColumn(
        "decoded", apply_row_udf(decode_ids, "string", lit(""), array_compact("ids"))
    )
