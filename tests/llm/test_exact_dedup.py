"""Exact deduplication matches a plain group-by on content, regardless of index layout or key collisions."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import input_file_name

from daymark.llm import exact_dedup
from daymark.llm.reports import exact_duplicate_groups
from daymark.plans.statements import load_statement
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import assert_rows, assert_table, collect_tuples


def _reference_dedup_results(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        ids = [doc_id for *_sort_key, doc_id in sorted(members)]
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(
                content.encode()
            ).hexdigest()


def _make_skewed_rows():
    """Return rows of which a third are duplicates of one text, differing only in whitespace."""
    return [
        (
            doc_id,
            (
                "hot" + " " * (doc_id % 7) + "text"
                if doc_id % 3 == 0
                else f"text {doc_id % 250}"
            ),
        )
        for doc_id in range(900)
    ]


def test_deduplicates_edge_case_rows_and_preserves_columns(odd_docs):
    index = exact_dedup.build_index(odd_docs)
    expected = list(_reference_dedup_results(make_edge_case_rows()))
    assert_rows(index.verdicts(), expected)
    assert index.survivors().columns == odd_docs.columns
    assert_rows(
        index.survivors().select("doc_id", "key"),
        [(row[0], "extra") for row in expected if row[3]],
    )


@pytest.mark.parametrize(("bucket_capacity", "key_bits"), [(8, 62), (2, 4), (500, 3)])
def test_key_collisions_and_overflow_pages_do_not_affect_results(
    spark, bucket_capacity, key_bits
):
    rows = _make_skewed_rows() * 2
    index = exact_dedup.build_index(
        documents(spark, rows), None, bucket_capacity, key_bits
    )
    expected = list(_reference_dedup_results(rows))
    assert_rows(index.verdicts(), expected)
    assert_rows(
        index.survivors().select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_directory_doubles_until_buckets_fit_capacity(spark):
    keys = spark.createDataFrame(
        zip([0b0000, 0b0001, 0b0010, 0b0011, 0b0100, 0b1111]), "key bigint"
    )
    directory = exact_dedup.build_directory(keys, n_keys=6, capacity=2, key_bits=4)
    assert directory.depth == 3
    assert_rows(directory.slots, enumerate([3, 3, 2, 2, 1, 1, 1, 1]))


def test_buckets_are_range_partitioned_and_hot_key_is_split(spark, output):
    exact_dedup.build_index(
        documents(spark, _make_skewed_rows()), output, bucket_capacity=8
    )
    entries = spark.read.parquet(f"{output}/buckets").withColumn(
        "file", input_file_name()
    )
    assert (
        max(
            Counter(
                bucket for bucket, _key in set(collect_tuples(entries, "bucket", "key"))
            ).values()
        )
        <= 8
    )
    files = [
        file
        for _key, file in collect_tuples(entries.filter("pages = 1"), "key", "file")
    ]
    assert files == sorted(files)
    assert (
        len(set(collect_tuples(entries.filter("pages > 1"), "file")))
        == len(set(files))
        == 4
    )


def test_unseen_filters_out_already_indexed_documents(spark):
    index = exact_dedup.build_index(
        documents(spark, [(1, prose(1)), (2, None)]), key_bits=1
    )
    new_docs = documents(
        spark,
        [
            (3, prose(1).replace(" ", "\n")),
            (4, " "),
            *((doc_id, prose(doc_id)) for doc_id in (5, 6, 7)),
        ],
    )
    assert_rows(index.unseen(new_docs).select("doc_id"), [(5,), (6,), (7,)])


def test_empty_input_returns_no_rows(no_docs):
    assert exact_dedup.build_index(no_docs).verdicts().isEmpty()


def test_report_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(
            load_statement("exact_duplicate_groups")
        ).to_arrow_table()
    actual = exact_duplicate_groups(spark, sample)
    assert_table(actual, expected)
