"""Test source targets, epochs and weighted sampling against a plain Python reference."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, when

from daymark.llm.mixing import MixConfig, plan_mix
from daymark.llm.reports import source_mix
from tests.llm.corpus import make_edge_case_rows, get_physical_plan
from tests.support import assert_rows, collect_dicts, read_input_rows, collect_tuples


def _size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def _reference_targets(sizes, weights, word_budget, max_epochs=3):
    targets, unassigned = {}, set(sizes)
    while unassigned:
        scale = Fraction(word_budget - sum(targets.values())) / sum(
            weights[source] for source in unassigned
        )
        capped = {
            source
            for source in unassigned
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in capped or unassigned
        }
        unassigned -= set(targets)
    return targets


def _assign_weights_round_robin(sources, weights=(5, 2, 1)):
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)), cycle(weights)
        )
    )


def _make_docs_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id bigint, source string, text string"
    ).repartition(3)


@pytest.fixture(scope="module")
def skewed_rows():
    """Return rows skewed to one source. The two non-ASCII names sort differently by code point and UTF-16 code unit."""
    counts = {
        "big": 600,
        "Zed": 2,
        "": 30,
        None: 90,
        "￮": 60,
        "\U0001f642": 150,
        "mute": 0,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, source, "word " * (1 + doc_id * 7 % 40))
        for doc_id, source in enumerate(sources)
    ] + [(-1, "mute", " ")]


def test_takes_full_epochs_then_samples_remainder_by_ascending_key(spark, skewed_rows):
    mix = plan_mix(_make_docs_df(spark, skewed_rows), MixConfig((5, 2, 1)))
    sizes = Counter()
    for _doc_id, source, text in skewed_rows:
        sizes[source] += _size(text)
    targets = _reference_targets(
        sizes, _assign_weights_round_robin(sizes), sizes.total()
    )
    running_totals = Counter()
    expected = []
    for _sampling_key, doc_id, source, size in collect_tuples(
        mix.draws, "key", "doc_id", "source", "size"
    ):
        epochs, remainder = divmod(targets[source], sizes[source] or 1)
        copies = (
            epochs + (running_totals[source] + size / 2 <= remainder) if size else 0
        )
        running_totals[source] += size
        expected.append(
            (
                doc_id,
                source,
                size,
                sizes[source],
                float(targets[source]),
                copies,
                copies * size,
            )
        )
    assert_rows(mix.shares(), expected)
    assert {row[5] for row in expected} == {0, 1, 2, 3}
    assert_rows(
        mix.documents().select("doc_id", "epoch"),
        [(row[0], n) for row in expected for n in range(row[5])],
    )


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    rows = [(1, "a", "w " * 1), (2, "b", "w " * 10), (3, "c", "w " * 89)]
    quotas = plan_mix(_make_docs_df(spark, rows), MixConfig((5, 2, 1))).quotas
    assert_rows(
        quotas.select("source", "target", "epochs"),
        [("a", 3.0, 3), ("b", 30.0, 3), ("c", 67.0, 0)],
    )


def test_excludes_unweighted_sources_and_epoch_cap_limits_mix_size(spark):
    rows = [(1, "a", "w w"), (2, None, "w w w"), (3, "other", "w")]
    shares = plan_mix(
        _make_docs_df(spark, rows),
        MixConfig({"a": 1, None: 4}, words=1_000, max_epochs=2),
    ).shares()
    assert_rows(shares.select("doc_id", "taken"), [(1, 4), (2, 6), (3, 0)])


def test_samples_documents_in_proportion_to_weight(spark):
    docs = _make_docs_df(
        spark, [(doc_id, f"pair {doc_id // 2}", "word") for doc_id in range(4_000)]
    )
    quality = when(col("doc_id") % 2 == 0, 3).otherwise(1)
    sampled_df = plan_mix(docs, MixConfig([1], words=2_000), quality).documents()
    n_high_quality, n_low_quality = (
        sampled_df.filter(col("doc_id") % 2 == parity).count() for parity in (0, 1)
    )
    assert (
        n_high_quality + n_low_quality == 2_000
        and n_high_quality / 2_000 == pytest.approx(0.75, abs=0.03)
    )


def test_default_quality_score_prefers_prose_to_symbols(spark):
    docs = _make_docs_df(
        spark,
        [
            (doc_id, "a", ("#1$ " if doc_id % 2 else "word ") * 60)
            for doc_id in range(200)
        ],
    )
    assert (
        plan_mix(docs, MixConfig([1], words=50 * 60))
        .documents()
        .filter("doc_id % 2 = 1")
        .count()
        < 5
    )


def test_sampling_is_deterministic_across_partitionings_and_varies_by_seed(
    spark, skewed_rows, settings
):
    baseline = collect_tuples(
        plan_mix(_make_docs_df(spark, skewed_rows), MixConfig((5, 2, 1))).shares()
    )
    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_tuples(
            plan_mix(
                _make_docs_df(spark, skewed_rows[::-1]), MixConfig((5, 2, 1))
            ).shares()
        )
        == baseline
    )
    assert (
        collect_tuples(
            plan_mix(
                _make_docs_df(spark, skewed_rows), MixConfig((5, 2, 1), seed=1)
            ).shares()
        )
        != baseline
    )


def test_allocates_edge_case_rows_and_preserves_columns(odd_docs):
    conflicting_cols = {
        name: lit("extra")
        for name in ("epoch", "_draw", "_quota", "pool", "quota", "draw")
    }
    docs = odd_docs.withColumns(
        {"source": lit(None).cast("string"), **conflicting_cols}
    )
    mix = plan_mix(docs, MixConfig([1]), quality=when(col("doc_id") > 3, float("nan")))
    assert_rows(
        mix.shares().select("doc_id", "taken"),
        [(doc_id, _size(text)) for doc_id, text in make_edge_case_rows()],
    )
    assert mix.documents().columns == docs.columns
    expected = [
        (doc_id, 0, "extra") for doc_id, text in make_edge_case_rows() if _size(text)
    ]
    assert_rows(mix.documents().select("doc_id", "epoch", "_draw"), expected)
    assert "Python" not in get_physical_plan(mix.documents())


def test_duplicate_rows_are_sampled_as_a_group(spark):
    mix = plan_mix(
        _make_docs_df(spark, [(doc_id, "a", "word") for doc_id in range(10)] * 3),
        MixConfig([1], words=13),
    )
    assert (
        sorted(Counter(collect_tuples(mix.documents(), "doc_id")).values()) == [3] * 4
    )


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(_make_docs_df(spark, []), MixConfig([1]))
    assert mix.shares().isEmpty() and mix.documents().isEmpty()


def test_report_source_totals_are_within_half_a_document_of_target(spark, sample):
    docs_by_id = {row["doc_id"]: row for row in read_input_rows(sample, "documents")}
    by_source = defaultdict(list)
    for row in collect_dicts(source_mix(spark, sample)):
        document = docs_by_id.pop(row["doc_id"])
        assert (
            row["size"] == _size(document["text"]) and row["taken"] <= 3 * row["size"]
        )
        by_source[document["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    assert not docs_by_id
    for source, target in _reference_targets(
        sizes, _assign_weights_round_robin(sizes), sum(sizes.values())
    ).items():
        rows = by_source[source]
        assert {(row["source_size"], row["target"]) for row in rows} == {
            (sizes[source], float(target))
        }
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )


def test_summary_accounts_for_every_document(spark):
    rows = [
        (doc_id, "a" if doc_id < 4 else None, "two words") for doc_id in range(12)
    ] + [(12, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    summary = plan_mix(docs, MixConfig({"a": 3, None: 1})).summary()
    assert_rows(summary, [("a", 8, 18.0, 18, 5, 1, 4), (None, 16, 6.0, 6, 8, 5, 0)])
