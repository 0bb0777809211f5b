"""Tests for SimHash fingerprints, similar pairs and connected components against brute-force results."""

import re
from itertools import combinations, pairwise
from random import Random

import pytest
import xxhash

from daymark.llm import simhash
from daymark.llm.components import connected_components
from daymark.llm.reports import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)
from tests.support import assert_rows, collect_tuples

ALL_BITS = (1 << 64) - 1


def _reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def _find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def _reference_components(rows):
    fingerprints = [_reference_fingerprint(text) for _doc_id, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    for i, component in _find_connected_components(range(len(rows)), edges).items():
        yield rows[i][0], fingerprints[i], min(
            {rows[member][0] for member in component} - {None}, default=None
        )


def test_fingerprints_match_reference_implementation():
    for text in [*EDGE_CASE_TEXTS, "a b c d", prose(1)]:
        assert simhash.fingerprint(text or "") & ALL_BITS == _reference_fingerprint(
            text
        )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "cell_capacity"),
    [(2, 2, 128), (2, 4, 3), (1, 8, 1_000), (3, 16, 1_000)],
)
def test_similar_pairs_match_brute_force(
    spark, max_distance, segment_bits, cell_capacity
):
    rng, values = Random(1), [0, ALL_BITS, 1 << 63, 0x5555555555555555]
    for _ in range(300):
        bits_to_flip = rng.sample(
            [0, 1, 2, 3, 30, 31, 62, 63, rng.randrange(4, 30)], rng.randint(1, 3)
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    values = sorted(map(_to_signed_int64, set(values)))
    fingerprints_df = spark.createDataFrame(zip(values), "fingerprint bigint")
    pairs_df = simhash.find_similar_pairs(
        fingerprints_df, max_distance, segment_bits, cell_capacity
    )
    expected = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    assert_rows(pairs_df.distinct(), expected)


def test_long_chains_and_star_graphs_each_form_one_component(spark):
    edges = [
        *pairwise(range(100)),
        *((1_000, 1_000 + leaf) for leaf in range(1, 200)),
        (-5, -6),
        (-6, -5),
    ]
    actual = dict(
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
        )
    )
    for node, component in _find_connected_components(
        {node for edge in edges for node in edge}, edges
    ).items():
        assert {
            other for other in actual if actual[other] == actual[node]
        } == component and actual[node] in component


def test_near_duplicate_groups_match_brute_force(spark, output):
    rng, rows = Random(2), []
    for seed in range(6):
        words = prose(seed, 500).split()
        for _ in range(10):
            words[rng.randrange(len(words))] = "edited"
            rows.append((rng.getrandbits(40), " ".join(words)))
    documents(spark, rows).write.parquet(f"{output}/documents.parquet")
    expected = [
        (doc_id, f"{bits:016x}", component)
        for doc_id, bits, component in _reference_components(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows(near_duplicate_groups(spark, output), expected)


def test_assigns_components_to_edge_case_rows(odd_docs):
    expected = [
        (doc_id, _to_signed_int64(bits), component)
        for doc_id, bits, component in _reference_components(make_edge_case_rows())
    ]
    assert_rows(simhash.find_near_duplicates(odd_docs), expected)


def test_deduplication_keeps_one_full_row_per_component(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "_identity"),
        [(doc_id, "extra") for doc_id in (0, 3, 4, 5, 6, 7, 8, 50, 51, 51, None)],
    )


def test_deduplication_shuffles_texts_once(odd_docs, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # The other exchange shuffles the identity keys of the retained rows.
    assert (
        get_physical_plan(simhash.drop_near_duplicates(odd_docs)).count("Exchange") == 2
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicates(no_docs).isEmpty()
