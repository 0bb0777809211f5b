"""Pack documents into training sequences along a space-filling curve.

Each document is converted to a hashed bag-of-tokens vector, projected to a few dimensions and assigned a Hilbert
curve key. Documents are concatenated in key order and the token stream is split into fixed-length sequences.
This groups similar documents into the same sequence, and only the final sequence needs padding.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from daymark.functions.columns import truncating_divide
from daymark.llm.hilbert import hilbert_key
from daymark.llm.rows import apply_batch_udf
from daymark.llm.tokenizer import ID_TYPE, Tokenizer, pack_ids
from daymark.operators.ordering import with_exclusive_prefix_sum
from daymark.session import materialize

SEQUENCE_LENGTH = 2048

# With this slope the logistic function approximates the normal CDF, making the projected values roughly uniform.
_LOGISTIC_SLOPE = 1.702


@dataclass(frozen=True)
class HilbertCurveConfig:
    """Hilbert key settings: hash tokens into ``features`` buckets, then project to ``dimensions`` of ``bits`` each."""

    features: int = 1024
    dimensions: int = 6
    bits: int = 10
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.dimensions * self.bits < 64:
            raise ValueError("A curve's key must have from 1 to 63 bits.")

    @cached_property
    def _projection(self) -> np.ndarray:
        return np.random.RandomState(self.seed).standard_normal(
            (self.dimensions, self.features)
        )

    def key(self, token_ids: np.ndarray) -> int:
        """Return the Hilbert curve key for a document's token ids."""
        token_hashes = (
            token_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
        ).astype(np.int32)
        # Square roots of the relative frequencies give a unit vector and keep frequent tokens from dominating.
        vector = np.sqrt(
            np.bincount(token_hashes % self.features, minlength=self.features)
            / max(len(token_ids), 1)
        )
        point = 1 / (1 + np.exp(-_LOGISTIC_SLOPE * (self._projection @ vector)))
        grid_size = 1 << self.bits
        return hilbert_key(
            np.minimum(point * grid_size, grid_size - 1).astype(np.int64).tolist(),
            self.bits,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    curve: HilbertCurveConfig = HilbertCurveConfig(),
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into chunks at sequence boundaries.

    Each chunk has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, the document's ``curve_key``, and its binary-encoded ``ids``.

    A null or empty text produces only the end token, and a long text spans as many sequences as needed.
    Ties on the curve key are broken by document id (nulls first), then by content. Duplicate rows are each packed.
    Only ``doc_id`` and ``text`` are read, and empty input produces no chunks.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    end_bytes = pack_ids([end_id])

    def tokenize(texts: list[str]) -> list[tuple[bytes, int, int]]:
        return [
            (ids.tobytes() + end_bytes, len(ids) + 1, curve.key(ids))
            for ids in tokenizer.codec.encode(texts)
        ]

    tokens = apply_batch_udf(
        tokenize,
        "struct<ids: binary, doc_tokens: bigint, curve_key: bigint>",
        col("text"),
    )
    tokenized = materialize(
        docs.select("doc_id", tokens.alias("tokens"))
        .select("doc_id", "tokens.*")
        .withColumns(
            {"content": xxhash64("ids"), "row_key": monotonically_increasing_id()}
        ),
        "token-ids",
        compression="zstd",
    )
    # Sort only keys and token counts. The unique row key lets range partitioning split duplicates across partitions.
    sort_keys = ["curve_key", "doc_id", "content", "row_key"]
    positions = with_exclusive_prefix_sum(
        tokenized.drop("ids"), sort_keys, "doc_tokens", "first"
    ).select("row_key", "first")

    # Deriving the length from the ids column makes Spark fetch it once per document rather than once per chunk.
    doc_start = col("first")
    bytes_per_id = ID_TYPE.itemsize
    doc_end = doc_start + truncating_divide(octet_length("ids"), bytes_per_id)
    sequence_start = col("sequence_id") * sequence_length
    chunk_start = greatest(doc_start, sequence_start)
    start_in_doc = chunk_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - chunk_start
    sequence_ids = sequence(
        truncating_divide(doc_start, sequence_length),
        truncating_divide(doc_end - 1, sequence_length),
    )
    return (
        tokenized.join(positions, "row_key")
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            start_in_doc.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (chunk_start - sequence_start).alias("offset"),
            "curve_key",
            substring(
                "ids",
                (start_in_doc * bytes_per_id + 1).cast("int"),
                (length * bytes_per_id).cast("int"),
            ).alias("ids"),
        )
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Combine chunks into one row per sequence with padded ``ids``, ``n_tokens``, ``doc_ids`` and their ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids,
                sequence_length * ID_TYPE.itemsize,
                lit(pack_ids([pad_id])),
            ).alias("ids"),
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
