"""Incremental token counting backed by a cache, so that reruns tokenize only new content."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex, xxhash64

from daymark.llm.rows import apply_batch_udf, text_or_empty
from daymark.llm.tokenizer import Tokenizer
from daymark.operators.joins import lookup_join
from daymark.session import materialize
from daymark.sources.outputs import OutputTable

CACHE_SCHEMA = "tokenizer_version string, content_digest binary, n_tokens bigint"


def _content_digest() -> Column:
    # The only normalization is null to empty string: any other change could alter the token count.
    return unhex(sha2(text_or_empty(), 256)).alias("content_digest")


def _read_cached_counts(cache: OutputTable, tokenizer: Tokenizer) -> DataFrame:
    entries = cache.log(CACHE_SCHEMA)
    if entries is None:
        entries = cache.spark.createDataFrame([], CACHE_SCHEMA).limit(0)
    return entries.filter(col("tokenizer_version") == tokenizer.version).drop(
        "tokenizer_version"
    )


def _encode_cache_misses(
    docs: DataFrame, misses: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build cache entries for ``misses`` by tokenizing one representative document per content digest."""
    keyed_texts = docs.select(
        _content_digest(), xxhash64("doc_id").alias("deputy"), "text"
    )
    n_tokens = apply_batch_udf(
        lambda texts: map(len, tokenizer.codec.encode(texts)), "bigint", col("text")
    )
    return (
        keyed_texts.join(misses, ["content_digest", "deputy"], "left_semi")
        .dropDuplicates(["content_digest", "deputy"])
        .select(
            lit(tokenizer.version).alias("tokenizer_version"),
            "content_digest",
            n_tokens.alias("n_tokens"),
        )
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_folder: str) -> DataFrame:
    """Each row's ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens``, without special tokens.

    The cache holds a count for each digest of a content and of a tokenizer version. Only contents that it
    lacks are encoded, once each, and appended in a write that counts when it is complete. A folder takes one
    writer at a time and may serve any number of tokenizers.

    A null text counts as empty. Every row gets its count, repeated rows and those without an id too. No other
    column is read, and no rows give no rows.
    """
    cache = OutputTable(docs.sparkSession, cache_folder)
    n_bytes = octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    digests = materialize(
        docs.select("doc_id", _content_digest(), n_bytes), "content-digests"
    )
    # The id hash salts the join key, which spreads duplicates across tasks when the texts are fetched.
    distinct_digests = digests.groupBy("content_digest").agg(
        F.min(xxhash64("doc_id")).alias("deputy")
    )
    misses = materialize(
        distinct_digests.join(
            _read_cached_counts(cache, tokenizer), "content_digest", "left_anti"
        ),
        "misses",
    )
    if not misses.isEmpty():
        cache.write(_encode_cache_misses(docs, misses, tokenizer), uuid.uuid4().hex)
    return lookup_join(
        digests, _read_cached_counts(cache, tokenizer), ["content_digest"]
    ).select("doc_id", "n_bytes", "n_tokens")
