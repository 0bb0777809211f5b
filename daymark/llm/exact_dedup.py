"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

A document's *content* is its text with ASCII whitespace removed, and its *key* is a hash of that content. A
directory maps the leading bits of a key to a bucket; while a bucket exceeds its capacity, the directory doubles and
that bucket splits. Each task handles a range of buckets. Hash collisions are resolved by chaining and comparing
bytes, so two texts are never considered equal based on their hash alone.

Splitting a bucket cannot separate copies of the same text. A key whose data exceeds the bucket size is salted into
overflow pages on consecutive partitions, and the representative rows of those pages are compared afterwards.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    first,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    pmod,
    replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from daymark.functions.columns import unique_column_name
from daymark.functions.text import ASCII_WHITE_SPACE
from daymark.llm.rows import text_or_empty
from daymark.operators.joins import broadcast_if_small, lookup_join
from daymark.session import materialize, new_temporary_folder

KEY_BITS = 62

_BUCKETS_PER_PARTITION = 8
_MIN_BUCKET_CAPACITY = 32

# Estimated per-row overhead on top of the text, so that empty texts can also trigger overflow.
_ROW_BYTES = 100


def normalize_content(text: Column) -> Column:
    """Remove all ASCII whitespace from the text, treating null as empty."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)),
        ASCII_WHITE_SPACE,
        coalesce(text, lit("")),
    )


def _key(content: Column, key_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(content), 64 - key_bits)


@dataclass(frozen=True)
class HashDirectory:
    """A directory of ``2 ** depth`` slots. The leading ``local_depth`` bits of a ``slot`` identify its bucket."""

    slots: DataFrame
    depth: int


def build_directory(
    keys: DataFrame, n_keys: int, capacity: int, key_bits: int = KEY_BITS
) -> HashDirectory:
    """Build a directory for ``n_keys`` distinct ``key`` values, with at most ``capacity`` keys per bucket."""
    # No smaller directory could hold the keys, so the doublings up to this depth are skipped.
    depth = min(max((n_keys // capacity).bit_length() - 1, 0), key_bits)
    slots = keys.sparkSession.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    while True:
        slot_counts = keys.groupBy(
            shiftright("key", key_bits - depth).alias("slot")
        ).count()
        overfull = materialize(
            slot_counts.filter(col("count") > capacity), "overfull-buckets"
        )
        if overfull.isEmpty():
            return HashDirectory(slots, depth)
        # Both child slots keep pointing to the same bucket unless that bucket splits.
        child_slots = explode(array(col("slot") * 2, col("slot") * 2 + 1)).alias("slot")
        local_depth = (col("local_depth") + isnotnull("count").cast("int")).alias(
            "local_depth"
        )
        slots = slots.join(overfull, "slot", "left").select(child_slots, local_depth)
        depth = depth + 1


@dataclass(frozen=True)
class HashIndex:
    """A hash index written by ``build_index``.

    ``entries`` has one row per document, with its ``bucket``, ``key``, ``page`` and ``link`` (its position in the
    key's collision chain). ``is_head`` marks the top-ranked row of each link, and only that row stores ``document``.
    """

    directory: DataFrame
    entries: DataFrame
    key_bits: int

    def _overflow_heads(self) -> DataFrame:
        heads = self.entries.filter(col("is_head") & (col("pages") > 1))
        return heads.withColumn("content", normalize_content(col("document.text")))

    def _overflow_groups(self) -> DataFrame:
        """Return the total row count and the top-ranked head for each content stored in overflow pages."""
        best_head = min_by(
            struct("page", "document"), struct("precedence", "page")
        ).alias("best")
        return (
            self._overflow_heads()
            .groupBy("key", "content")
            .agg(best_head, F.sum("link_size").alias("total"))
        )

    def verdicts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and content digest ``text_sha256``."""
        overflow_lookup = lookup_join(
            self._overflow_heads(), self._overflow_groups(), ["key", "content"]
        ).select(
            "key",
            "page",
            "link",
            "total",
            struct("best.page", "best.document.doc_id").alias("best"),
        )
        has_overflow = col("pages") > 1
        return self.entries.join(
            materialize(overflow_lookup, "overflow-groups"),
            ["key", "page", "link"],
            "left",
        ).select(
            "precedence.doc_id",
            when(has_overflow, col("best.doc_id"))
            .otherwise(col("head_id"))
            .alias("keep_id"),
            coalesce("total", "link_size").alias("group_size"),
            (
                col("is_head") & (~has_overflow | (col("page") == col("best.page")))
            ).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def _kept(self) -> DataFrame:
        single_page_heads = self.entries.filter(
            col("is_head") & (col("pages") == 1)
        ).select("key", "document")
        return single_page_heads.union(
            self._overflow_groups().select("key", "best.document")
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated documents with all their columns, read directly from the index without a join."""
        return self._kept().select("document.*")

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose content is not in the index."""
        key_col = unique_column_name(docs, "_key")
        content_col = unique_column_name(docs, "_content")
        probes = docs.withColumn(content_col, normalize_content(col("text")))
        probes = probes.withColumn(key_col, _key(col(content_col), self.key_bits))
        candidates = self._kept().join(
            probes.select(col(key_col).alias("key")).distinct(), "key", "left_semi"
        )
        indexed_content = candidates.select(
            col("key").alias(key_col),
            normalize_content(col("document.text")).alias(content_col),
        )
        return probes.join(indexed_content, [key_col, content_col], "left_anti").drop(
            key_col, content_col
        )


def _partition_documents(
    docs: DataFrame,
    directory: HashDirectory,
    overflow_keys: DataFrame,
    n_partitions: int,
    key_bits: int,
) -> DataFrame:
    """Shuffle each ``document`` to its ``owner`` partition, determined by its ``bucket`` and overflow ``page``.

    A duplicate can go to any page, so the salt includes the input partition id to spread rows with the same id.
    """
    unused_bits = lit(directory.depth) - col("local_depth")
    first_slot = call_function(
        "shiftleft", call_function("shiftright", col("slot"), unused_bits), unused_bits
    )
    buckets = directory.slots.select("slot", first_slot.alias("bucket"))
    base_partition = shiftright(col("bucket") * n_partitions, directory.depth)
    return (
        docs.select(
            struct("*").alias("document"),
            _key(normalize_content(col("text")), key_bits).alias("key"),
        )
        .join(broadcast_if_small(overflow_keys, overflow_keys.count()), "key", "left")
        .fillna(1, ["pages"])
        .withColumn("slot", shiftright("key", key_bits - directory.depth))
        .join(broadcast_if_small(buckets, 1 << directory.depth), "slot", "left")
        .withColumn(
            "page", pmod(xxhash64("document.doc_id", spark_partition_id()), "pages")
        )
        .withColumn(
            "owner", ((base_partition + col("page")) % n_partitions).cast("int")
        )
        .repartitionById(n_partitions, "owner")
    )


def _build_collision_chains(partitioned_docs: DataFrame) -> DataFrame:
    """Sort each partition's pages by key and content, number each key's distinct contents, and mark their heads."""
    text = col("document.text")
    doc_id = col("document.doc_id")
    negated_length = -coalesce(length(text), lit(0))
    precedence = struct(
        negated_length.alias("shortness"), isnull(doc_id).alias("lacks_id"), doc_id
    )
    page_keys = ["owner", "key", "page"]
    content_window = Window.partitionBy(*page_keys, "content").orderBy("precedence")
    unbounded_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned_docs.withColumns(
            {"content": normalize_content(text), "precedence": precedence}
        )
        .withColumns(
            {
                "is_head": row_number().over(content_window) == 1,
                "head_id": first(doc_id).over(unbounded_window),
                "link_size": count("*").over(unbounded_window),
            }
        )
        .withColumn(
            "link", dense_rank().over(Window.partitionBy(*page_keys).orderBy("content"))
        )
        .withColumn("digest", unhex(sha2("content", 256)))
        .withColumn("document", when(col("is_head"), col("document")))
        .drop("owner", "slot", "content")
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    bucket_capacity: int | None = None,
    key_bits: int = KEY_BITS,
) -> HashIndex:
    """Build the index in a new ``folder`` (a temporary one by default), shuffling the document text only once.

    Buckets are spread over the shuffle partitions, about eight per partition unless ``bucket_capacity`` (in keys)
    is set. Neither ``bucket_capacity`` nor ``key_bits`` affects the deduplication results.

    Among rows with equal content, the one with the longest text is kept, with ties broken by smallest id (nulls
    last). Null, empty and blank texts are equal. Identical rows are all counted, and exactly one row per group is
    kept. Other columns are preserved regardless of their names, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    folder = folder or new_temporary_folder(spark, "hash-index")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size_aggs = count("*").alias("rows"), F.sum(
        octet_length(text_or_empty()) + _ROW_BYTES
    ).alias("bytes")
    keys = materialize(
        docs.groupBy(_key(normalize_content(col("text")), key_bits).alias("key")).agg(
            *size_aggs
        ),
        "keys",
    )
    n_keys, n_rows, n_bytes = keys.agg(
        count("*"), F.sum("rows"), F.sum("bytes")
    ).first()

    capacity = bucket_capacity or max(
        math.ceil(n_keys / n_partitions / _BUCKETS_PER_PARTITION), _MIN_BUCKET_CAPACITY
    )
    unsaved_directory = build_directory(keys, n_keys, capacity, key_bits)
    directory = HashDirectory(
        _write_and_reload(unsaved_directory.slots, f"{folder}/directory"),
        unsaved_directory.depth,
    )

    page_bytes = capacity * (n_bytes / n_rows if n_rows else _ROW_BYTES)
    pages = least(ceil(col("bytes") / page_bytes), "rows").alias("pages")
    overflow_keys = keys.select("key", pages).filter("pages > 1")
    entries = _write_and_reload(
        _build_collision_chains(
            _partition_documents(docs, directory, overflow_keys, n_partitions, key_bits)
        ),
        f"{folder}/buckets",
    )
    return HashIndex(directory.slots, entries, key_bits)
