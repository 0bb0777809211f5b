"""Test that merging encoded chunks matches encoding the full text, and that decoding restores the input."""

from hashlib import sha256
from random import Random

import numpy as np
import pytest

from daymark.llm import bpe
from daymark.llm.reports import bpe_round_trip
from tests.llm.corpus import make_edge_case_rows, prose
from tests.support import assert_rows, read_input_rows

ADVERSARIAL_TEXTS = {
    "prose": prose(1, 1_500),
    "one letter": "a" * 5_003,
    "shifted period": "b" + "ab" * 2_500,
    "digits": "1" + "0" * 6_000,
    "white space": "a" + " " * 3_000 + "\n" * 3_001 + "b",
    "rules": "x" + "-" * 9_001,
    "no spaces": "".join(Random(1).choices("etaoinshr", k=6_000)),
    "contractions": "".join(
        Random(2).choices(["'", "'ll", "'s", "l", " ", "  ", "\n"], k=4_000)
    ),
    "special tokens": "".join(
        Random(3).choices(["<|endoftext|>", "<|", " ", "a", "text|>"], k=1_500)
    ),
    "wide characters": "".join(Random(4).choices("日本語🙂é ", k=4_000)),
}


def _encode_with_tree(text, tokenizer, leaf_chars):
    """Return the token IDs from tree encoding and the lengths of the texts re-encoded while merging leaves."""
    encoded_lengths = []

    def encode_text(chunk):
        encoded_lengths.append(len(chunk))
        return np.array(tokenizer.encode(chunk, add_special_tokens=False).ids, np.int32)

    leaves = [
        bpe.EncodedChunk(leaf, encode_text(leaf))
        for leaf in bpe.halve(text, leaf_chars)
    ]
    encoded_lengths.clear()
    return bpe.merge_encoded_leaves(leaves, encode_text).ids.tolist(), encoded_lengths


@pytest.mark.parametrize("name", ADVERSARIAL_TEXTS)
def test_tree_encoding_matches_full_text_encoding(byte_library, word_library, name):
    for tokenizer in (byte_library, word_library):
        for offset, leaf_chars in enumerate((97, 700, 2_000)):
            text = ADVERSARIAL_TEXTS[name][offset:]
            assert (
                _encode_with_tree(text, tokenizer, leaf_chars)[0]
                == tokenizer.encode(text, add_special_tokens=False).ids
            )


def test_merge_windows_stay_small_unless_boundary_tokens_mismatch(byte_library):
    assert (
        max(_encode_with_tree(ADVERSARIAL_TEXTS["prose"], byte_library, 2_000)[1])
        <= 1_024
    )
    assert (
        max(_encode_with_tree(ADVERSARIAL_TEXTS["one letter"], byte_library, 2_000)[1])
        == 5_003
    )


@pytest.mark.parametrize("leaf_chars", [300, bpe.LEAF_CHARS])
def test_edge_case_rows_round_trip(odd_docs, byte_tokenizer, byte_library, leaf_chars):
    encoded_df = bpe.encode(odd_docs, byte_tokenizer, leaf_chars)
    assert sorted(encoded_df.columns) == sorted(odd_docs.columns)
    expected = [
        (doc_id, byte_library.encode(text or "").ids, text or "", "extra")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(
        bpe.decode(encoded_df, byte_tokenizer).select(
            "doc_id", "ids", "decoded", "_digest"
        ),
        expected,
    )


def test_decode_handles_nulls_unknown_ids_and_partial_characters(
    spark, byte_tokenizer, byte_library
):
    partial_char_ids = byte_library.encode("🙂").ids[:1]
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 99_999]), (3, partial_char_ids)],
        "key int, ids array<int>",
    )
    assert_rows(
        bpe.decode(encoded_df, byte_tokenizer).drop("ids"),
        [(1, ""), (2, "a"), (3, "\ufffd")],
    )


def test_empty_input_returns_no_rows(no_docs, byte_tokenizer):
    assert bpe.encode(no_docs, byte_tokenizer).isEmpty()


def test_report_digests_match_reference_tokenizer(spark, sample, byte_library):
    def build_expected_row(row):
        ids = byte_library.encode(row["text"]).ids
        texts = ",".join(map(str, ids)), row["text"]
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert_rows(
        bpe_round_trip(spark, sample),
        map(build_expected_row, read_input_rows(sample, "documents")),
    )
