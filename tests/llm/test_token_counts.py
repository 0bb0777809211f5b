"""Tests that token counts match the tokenizer library and each distinct text is encoded once per tokenizer."""

import pytest
from pyspark.sql.functions import lit

from daymark.llm.reports import PACKING_TOKENIZER, token_counts
from daymark.llm.token_counts import count_tokens
from daymark.llm.tokenizer import Tokenizer
from daymark.sources.outputs import OutputTable
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import Stopped, assert_rows, stopping_at


def _count_rows_per_write(spark, cache_path):
    table = OutputTable(spark, cache_path)
    return [table.read([write]).count() for write in table.writes()]


def test_counts_match_library_for_edge_case_rows(
    spark, odd_docs, byte_tokenizer, byte_library, output
):
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = [
        (doc_id, len(text.encode()), len(byte_library.encode(text)))
        for doc_id, text in rows
    ]
    assert_rows(count_tokens(odd_docs, byte_tokenizer, output), expected)
    assert _count_rows_per_write(spark, output) == [
        len({text for _doc_id, text in rows})
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, byte_tokenizer, output
):
    first_df = documents(spark, [(1, "a b"), (2, "a b")])
    second_df = documents(spark, [(3, "a b"), (4, "c"), (5, "c")])
    count_tokens(first_df, byte_tokenizer, output)
    for _ in range(2):
        assert_rows(
            count_tokens(second_df, byte_tokenizer, output),
            [(3, 3, 2), (4, 1, 1), (5, 1, 1)],
        )
    assert _count_rows_per_write(spark, output) == [1, 1]


def test_cached_count_is_reused_only_for_same_tokenizer(spark, byte_tokenizer, output):
    docs_df = documents(spark, [(1, "a b")])
    cache_path = f"{output}/altered"
    count_tokens(docs_df, byte_tokenizer, f"{output}/true")
    OutputTable(spark, cache_path).write(
        OutputTable(spark, f"{output}/true").log().withColumn("n_tokens", lit(77)),
        "all",
    )
    assert_rows(count_tokens(docs_df, byte_tokenizer, cache_path), [(1, 3, 77)])
    assert_rows(
        count_tokens(
            docs_df, Tokenizer.from_file(spark, PACKING_TOKENIZER), cache_path
        ),
        [(1, 3, 2)],
    )


def test_retry_after_cache_write_does_not_reencode(spark, byte_tokenizer, output):
    docs_df = documents(spark, [(1, "a b")])
    cache_path = f"{output}/cache"
    with stopping_at("cache", after_writing=True), pytest.raises(Stopped):
        count_tokens(docs_df, byte_tokenizer, cache_path)
    assert_rows(count_tokens(docs_df, byte_tokenizer, cache_path), [(1, 3, 2)])
    assert _count_rows_per_write(spark, cache_path) == [1]


def test_empty_input_returns_no_rows(no_docs, byte_tokenizer, output):
    assert count_tokens(no_docs, byte_tokenizer, output).isEmpty()


def test_report_flags_documents_over_token_limit(spark, output):
    documents(spark, [(1, " a" * 512), (2, " a" * 513)]).write.parquet(
        f"{output}/documents.parquet"
    )
    assert_rows(
        token_counts(spark, output), [(1, 1_024, 512, False), (2, 1_026, 513, True)]
    )
