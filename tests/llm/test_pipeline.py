"""Each pipeline stage takes effect and handles edge-case rows. All texts and addresses are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from daymark.llm.tokenizer import ID_TYPE
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import assert_rows, collect_tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_sequences_exclude_low_quality_text_duplicates_and_pii(
    spark, output, word_library
):
    clean_texts = {doc_id: prose(doc_id, 200) for doc_id in range(10, 40)} | {
        1: prose(1, 3_000),
        2: prose(2) + "\n",
    }
    rejected_texts = {
        3: "Too short.",
        4: prose(4, 300).upper(),
        0: prose(2),
        5: prose(1, 3_000) + " More.",
        6: None,
    }
    rows = {
        **clean_texts,
        **rejected_texts,
        7: f"{prose(7)} Write to pat@mail.example.com today.",
    }
    documents(spark, rows.items()).write.parquet(f"{output}/documents.parquet")

    tokens_by_doc = {}
    for doc_id, _start, ids in collect_tuples(
        corpus_pipeline.run(spark, output), "doc_id", "start", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, ID_TYPE).tolist()
        )
    expected = clean_texts | {7: f"{prose(7)} Write to [EMAIL] today."}
    assert tokens_by_doc == {
        doc_id: [*word_library.encode(text).ids, 1] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [50, 50, 50, 51, 51, None]),
        ("exact_dedup", [2, 3, 4, 5, 6, 7, 8, 50, 51, 51, None]),
        ("simhash_near_dedup", [0, 3, 4, 5, 6, 7, 8, 50, 51, 51, None]),
        ("pii", [doc_id for doc_id, _text in make_edge_case_rows()]),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, odd_docs, output, name, kept
):
    docs = odd_docs.withColumn("n_chars", length("text").cast("bigint"))
    result = STAGES[name](spark, docs, output)
    assert result.dtypes == docs.dtypes
    length_matches = col("n_chars").eqNullSafe(length("text"))
    assert_rows(
        result.select("doc_id", "kept", length_matches),
        [(doc_id, "extra", True) for doc_id in kept],
    )


def test_packs_every_edge_case_row(spark, odd_docs, output):
    first_pieces = STAGES["packing"](spark, odd_docs, output).filter("start = 0")
    assert_rows(
        first_pieces.select("doc_id"), [row[:1] for row in make_edge_case_rows()]
    )


def test_empty_input_returns_no_sequences(spark, output):
    documents(spark, []).write.parquet(f"{output}/documents.parquet")
    assert corpus_pipeline.run(spark, output).isEmpty()
