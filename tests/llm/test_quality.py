"""Tests for text quality metrics and filtering by distance from per-language reference histograms."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from daymark.llm import quality
from daymark.llm.reports import quality_verdicts
from tests.llm.corpus import (
    FUNCTION_WORDS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)
from tests.support import assert_rows, collect_dicts, read_input_rows, collect_tuples

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Prose that has been deliberately corrupted for the test.
LOW_QUALITY_DOCS = {
    -1: prose(-1, 400).upper(),
    -2: prose(-2, 400).replace(" ", "### "),
    -3: " ".join(
        word
        for word in prose(-3, 900).split()
        if word.lower().strip(".") not in FUNCTION_WORDS
    ),
    -4: " ".join(str(Random(seed).random()) for seed in range(80)),
}


def _reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    """Build reference histograms from a corpus dominated by duplicates of one spam document."""
    rows = [
        (doc_id, "buy now buy now #1 " * 100 if doc_id % 3 else prose(doc_id, 200))
        for doc_id in range(1_000, 1_300)
    ]
    return quality.build_reference_histograms(documents(spark, rows))


def test_counts_match_reference_implementation(spark, references):
    rng = Random(1)
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\r", "\t", "é"], k=size))
        for size in range(200)
    ]
    texts += ["a a a a", " ".join(unique_words), " ".join(unique_words[1:])]
    texts += [
        " ".join(unique_words[: 60 - repeats] + ["x"] * repeats) for repeats in (30, 31)
    ]
    result_df = quality.assess_quality(documents(spark, enumerate(texts)), references)
    assert_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *_reference_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_assess_quality_handles_edge_case_rows(odd_docs):
    expected = [
        (doc_id, *_reference_counts(text or ""), "extra")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(
        quality.assess_quality(odd_docs).select("doc_id", *COUNT_COLUMNS, "_verdict"),
        expected,
    )


def test_long_repetitive_text_is_counted_without_truncation(spark, references):
    result_df = quality.assess_quality(
        documents(spark, [(1, "over and\n" * 200_000)]), references
    )
    assert_rows(
        result_df.select(*COUNT_COLUMNS),
        [(400_000, 1_400_000, 0, 199_999, 400_000, True)],
    )


def test_words_split_on_ascii_whitespace_only(spark, references):
    texts = [
        f"a{separator}b#" for separator in " \t\n\x0b\x0c\r\x1c\x85\xa0\u2028\u3000"
    ]
    result_df = quality.assess_quality(documents(spark, enumerate(texts)), references)
    assert_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *_reference_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_extracts_short_words_in_any_script_and_after_many_long_words(spark):
    text = "-- Fünf5là " + "lengthy " * 50_000 + "ДЛЯ, sixsix abcde. trailing ..."
    (reference,) = collect_dicts(
        quality.build_reference_histograms(documents(spark, [(1, text)]))
    )
    assert reference["common_words"] == ["abcde", "fünf", "là", "для"]


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances_df = spark.range(1).select(
        *(quality.jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs)
    )
    assert list(distances_df.first()) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None]
    )


def test_duplicates_do_not_skew_reference_histograms(references):
    (reference,) = collect_dicts(references)
    assert (
        reference["common_words"][:2] == ["the", "of"]
        and "buy" not in reference["common_words"]
    )


def test_keeps_prose_and_rejects_low_quality_docs_that_pass_base_checks(
    spark, references
):
    clean_rows = [
        (doc_id, prose(doc_id, 50 + doc_id)) for doc_id in range(200, 240)
    ] + [(1, prose(1, 50) + " +1 (202) 555-0100")]
    docs_df = documents(spark, [*clean_rows, *LOW_QUALITY_DOCS.items()])
    actual = collect_tuples(
        quality.assess_quality(docs_df, references), "doc_id", "base_failed", "kept"
    )
    assert actual == sorted(
        (doc_id, False, doc_id > 0) for doc_id in [*dict(clean_rows), *LOW_QUALITY_DOCS]
    )
    assert_rows(
        quality.drop_rejected(docs_df, references), [(*row, "en") for row in clean_rows]
    )


def test_short_texts_skip_distance_checks(spark, references):
    result_df = quality.assess_quality(
        documents(spark, [(1, "SHORT")]), references, quality.QualityRules(min_words=1)
    )
    assert_rows(
        result_df.select("class_distance", "word_distance", "kept"),
        [(None, None, True)],
    )


def test_rejects_low_quality_docs_in_rare_or_unknown_languages(spark, references):
    noise = " ".join(f"{i * 7_919}#{i}%" for i in range(300))
    rare_df = documents(spark, [(1, noise), (2, prose(2))], "sv").union(
        documents(spark, [(3, noise), (4, prose(4))], None)
    )
    corpus_df = rare_df.union(
        documents(spark, [(doc_id, prose(doc_id)) for doc_id in range(10, 110)])
    )
    for result_df in (
        quality.assess_quality(rare_df, references),
        quality.assess_quality(corpus_df).filter("doc_id < 10"),
    ):
        assert_rows(
            result_df.select("doc_id", "word_distance", "kept"),
            [(doc_id, None, doc_id % 2 == 0) for doc_id in range(1, 5)],
        )


def test_filter_plan_has_no_python_udf_or_shuffle(odd_docs, references):
    assert not re.search(
        "Python|Arrow|[^t]Exchange",
        get_physical_plan(quality.drop_rejected(odd_docs, references)),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert quality.assess_quality(no_docs).isEmpty()


def test_quality_verdicts_agree_with_unseen_labels(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample, "labels")
    }
    predictions = collect_tuples(
        quality_verdicts(spark, sample).filter("not base_failed"), "doc_id", "kept"
    )
    confusion = Counter(
        (labels[doc_id], kept) for doc_id, kept in predictions if doc_id in labels
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
