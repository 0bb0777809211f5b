"""Tests for toxicity classifier accuracy on unseen texts and its fallback without usable training data."""

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32

from daymark.llm import toxicity
from daymark.llm.reports import toxicity_scores
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import assert_rows, read_input_rows, collect_tuples

# Made-up words used as placeholders for insults.
INSULTS = ("grobnix", "fwimp", "schlurg")


def _make_text(doc_id):
    return prose(doc_id, 30 + doc_id % 90) + (
        f" {INSULTS[doc_id % 3]}!" if doc_id % 4 == 0 else ""
    )


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a sample of labels that include nulls, invalid values, duplicates and unmatched IDs."""
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (999, 0),
    ]
    docs_df = documents(spark, [(doc_id, _make_text(doc_id)) for doc_id in range(400)])
    return toxicity.train(
        docs_df,
        _make_labels_df(spark, labels),
        toxicity.TrainingConfig(examples_per_class=150),
    )


def test_ngrams_respect_word_boundaries_and_ignore_case_and_punctuation():
    def extract_features(text):
        return [set(hashes) for hashes in toxicity.NGramHasher(3, 5).by_length(text)]

    assert list(map(len, extract_features("abc"))) == [3, 2, 1]
    assert extract_features("ABC, dé!") == [
        left | right
        for left, right in zip(extract_features("abc"), extract_features("dé"))
    ]


def _reference_features(text):
    def hash_ngram(ngram):
        value = 0
        for char in ngram:
            value = (value ^ ord(char)) * 0x9E3779B97F4A7C15 % 2**64
        return value >> 64 - 22

    words = [
        f" {word} " for word in re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
    ]
    return {
        hash_ngram(word[i : i + n])
        for word in words
        for n in range(3, 13)
        for i in range(len(word) - n + 1)
    }


def test_features_ratios_and_scores_match_reference_implementation(spark):
    texts = [
        prose(i, 6) + (" Fwimp, dé🙂!" if i % 3 == 0 else " thanks" * (i % 2))
        for i in range(36)
    ]
    labels = np.array([int(i % 3 == 0) for i in range(30)])
    feature_sets = list(map(_reference_features, texts))
    assert [
        set(toxicity.NGramHasher().features(text)) for text in texts
    ] == feature_sets

    def smoothed_frequency(feature, label):
        return (
            np.mean(
                [
                    feature in features
                    for features, toxic in zip(feature_sets, labels)
                    if toxic == label
                ]
            )
            + 0.03
        )

    ratios = {
        feature: math.log(
            smoothed_frequency(feature, 1) / smoothed_frequency(feature, 0)
        )
        for feature in set().union(*feature_sets)
    }
    config = toxicity.TrainingConfig(penalty=0.05, passes=200)
    examples_df = spark.createDataFrame(
        list(zip(texts, labels.tolist())), "text string, toxic int"
    )
    actual_ratios = toxicity.log_count_ratios(
        examples_df, replace(config, examples_per_shard=10)
    )
    assert actual_ratios[list(ratios)] == pytest.approx(list(ratios.values()), abs=1e-5)
    assert min(ratios.values()) < -2 < 2 < max(ratios.values()) and np.count_nonzero(
        actual_ratios
    ) <= len(ratios)

    x_scaled = np.array(
        [
            [ratio * (feature in features) for feature, ratio in ratios.items()] + [2.0]
            for features in feature_sets
        ]
    )
    x_train = x_scaled[: len(labels)]
    weights = np.zeros(x_scaled.shape[1])
    for _ in range(15):  # Fit the reference logistic regression with Newton's method.
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train / len(
            labels
        ) + config.penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian,
            x_train.T @ (probs - labels) / len(labels) + config.penalty * weights,
        )
    model = toxicity.train(
        documents(spark, enumerate(texts)),
        _make_labels_df(spark, enumerate(labels.tolist())),
        config,
    )
    assert list(map(model.probability, texts)) == pytest.approx(
        1 / (1 + np.exp(-x_scaled @ weights)), abs=1e-3
    )


def test_model_averaged_across_shards_classifies_correctly(spark):
    docs_df = documents(spark, [(doc_id, _make_text(doc_id)) for doc_id in range(600)])
    labels_df = _make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    )
    model = toxicity.train(
        docs_df, labels_df, toxicity.TrainingConfig(examples_per_shard=200)
    )
    assert all(
        (model.probability(_make_text(doc_id)) >= 0.5) == (doc_id % 4 == 0)
        for doc_id in range(1_000, 1_200)
    )


def test_classifies_unseen_texts_correctly(model):
    assert all(
        (model.probability(_make_text(doc_id)) >= 0.5) == (doc_id % 4 == 0)
        for doc_id in range(1_000, 1_200)
    )


def test_detects_insult_variant_at_end_of_long_text(model):
    padding = "nothing to see here " * 20_000
    assert model.probability(padding) < 0.5 < model.probability(padding + "GROBNIXES")


def test_save_and_load_preserve_scores(spark, model, output):
    model.save(spark, output)
    assert toxicity.ToxicityModel.load(spark, output).probability(
        _make_text(8)
    ) == model.probability(_make_text(8))


def test_edge_case_scores_depend_only_on_text(model, odd_docs, no_docs):
    expected = [
        (doc_id, model.probability(text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(model.score(odd_docs).select("doc_id", "score"), expected)
    assert model.probability("") == pytest.approx(1 / (1 + np.exp(-model.intercept)))
    assert model.score(no_docs).isEmpty()


@pytest.mark.parametrize(
    ("labels", "share"),
    [
        ([], 1 / 3),
        ([(3, 1), (4, 1)], 3 / 5),
        ([(3, 0), (4, 0)], 1 / 5),
        ([(0, 1), (2, 0)], 2 / 5),
    ],
)
def test_falls_back_to_class_prior_without_usable_training_data(
    spark, odd_docs, labels, share
):
    assert toxicity.train(odd_docs, _make_labels_df(spark, labels)).probability(
        "any text"
    ) == pytest.approx(share)


def test_held_out_labels_do_not_leak_into_scores(spark, output):
    docs_df = documents(spark, [(doc_id, _make_text(doc_id)) for doc_id in range(200)])
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    corrupted_label = (
        ((col("doc_id") % 4 == 0) != is_held_out).cast("int").alias("toxic")
    )
    docs_df.write.parquet(f"{output}/documents.parquet")
    docs_df.select("doc_id", corrupted_label).write.parquet(f"{output}/labels.parquet")
    predictions = collect_tuples(toxicity_scores(spark, output), "doc_id", "predicted")
    assert predictions == [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]


def test_held_out_accuracy_on_realistic_documents(spark, sample):
    labels = {row["doc_id"]: row["toxic"] for row in read_input_rows(sample, "labels")}
    predictions = collect_tuples(
        toxicity_scores(spark, sample).filter("held_out"), "doc_id", "predicted"
    )
    confusion = Counter(
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    )
    assert (
        confusion[0, 0] + confusion[1, 1] >= 0.95 * confusion.total()
        and confusion[1, 1] > confusion[1, 0]
    )
