"""Merkle roots and proofs match a plain Python reference tree, regardless of block size."""

import re
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform, translate, when

from daymark.llm.manifest import (
    DOCUMENT_FIELDS,
    Manifest,
    TreeShape,
    build_manifest,
    fold,
    leaf_digest,
)
from daymark.llm.reports import verify_received_documents
from daymark.llm.tables import read_corpus
from daymark.session import scratch_scope
from tests.llm.corpus import make_edge_case_rows
from tests.support import assert_rows, collect_dicts, read_input_rows


def _hash(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _hash_leaf(row):
    return _hash(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def _build_merkle_tree(nodes, fan_out):
    """Return the root and each input node's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fan_out
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fan_out]),
                )
            )
        nodes = [
            _hash(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return nodes[0], proofs


def _reference_proofs(rows, fan_out=16):
    """Yield each row with its leaf hash, source subroot, root and proof."""
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row[1] is not None,
            row[1],
            row[0] is not None,
            row[0],
            _hash_leaf(row),
        ),
    ):
        groups[row[1]].append(row)
    trees = [
        _build_merkle_tree(list(map(_hash_leaf, members)), fan_out)
        for members in groups.values()
    ]
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _proofs in trees], fan_out
    )
    for members, (subroot, proofs), subroot_proof in zip(
        groups.values(), trees, subroot_proofs
    ):
        for row, proof in zip(members, proofs):
            yield row, _hash_leaf(row), subroot, root, proof + subroot_proof


def _make_docs_df(spark, rows):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    return spark.createDataFrame(rows, schema).repartition(3)


def _assert_matches_reference(manifest, rows):
    actual = [
        (
            row["doc_id"],
            row["leaf"],
            row["subroot"],
            row["root"],
            [tuple(step.values()) for step in row["proof"]],
        )
        for row in collect_dicts(manifest.proofs())
    ]
    expected = [
        (row[0], *digests)
        for row, *digests in _reference_proofs(rows, manifest.shape.fan_out)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert manifest.root() == expected[0][3]


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(16, 1), TreeShape(2, 3)])
def test_matches_reference_tree_at_boundary_source_sizes(spark, settings, shape):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {None: 1, "": 2, "a": 16, "B": 17, "￮": 256, "\U0001f642": 257} | {
        f"s{n}": 1 for n in range(11)
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (i * 37 % 1_000 - 500, source, "en", i, "Text")
        for i, source in enumerate(sources)
    ]
    _assert_matches_reference(
        build_manifest(_make_docs_df(spark, rows), shape=shape), rows
    )


def test_builds_leaf_per_edge_case_row_and_preserves_passthrough_columns(odd_docs):
    conflicting_cols = {
        name: lit("extra")
        for name in ("leaf", "root", "tree", "node", "label", "position", "block")
    }
    docs = odd_docs.withColumns(
        {"source": lit("s"), "n_chars": lit(None).cast("bigint"), **conflicting_cols}
    )
    manifest = build_manifest(docs, carried=list(conflicting_cols))
    _assert_matches_reference(
        manifest,
        [(doc_id, "s", "en", None, text) for doc_id, text in make_edge_case_rows()],
    )
    assert_rows(
        manifest.proofs()
        .select("tree", "node", "label", "position", "block")
        .distinct(),
        [["extra"] * 5],
    )


def test_single_leaf_is_root(spark):
    row = (1, None, None, None, None)
    manifest = build_manifest(_make_docs_df(spark, [row]))
    assert_rows(manifest.proofs(), [(1, *[_hash("1:1----")] * 3, [])])
    assert_rows(manifest.subroots(), [(None, _hash_leaf(row))])


def test_empty_input_has_no_root(spark):
    manifest = build_manifest(_make_docs_df(spark, []))
    assert manifest.root() is None and manifest.proofs().isEmpty()


def test_detects_tampered_missing_and_duplicate_rows(spark):
    rows = [(doc_id, f"s{doc_id % 2}", "en", 4, "text") for doc_id in range(40)]
    tampered = (0, "s0", "en", 4, "Text")
    manifest = build_manifest(_make_docs_df(spark, rows))
    copy_df = _make_docs_df(spark, [tampered, *rows[2:], rows[2]])
    expected = [
        (0, _hash_leaf(rows[0]), 1, 0),
        (0, _hash_leaf(tampered), 0, 1),
        (1, _hash_leaf(rows[1]), 1, 0),
        (2, _hash_leaf(rows[2]), 1, 2),
    ]
    assert_rows(manifest.differences(copy_df), expected)
    invalid_df = copy_df.join(manifest.proofs(), "doc_id").filter(
        fold(leaf_digest(*DOCUMENT_FIELDS), col("proof")) != manifest.root()
    )
    assert_rows(invalid_df.select("doc_id"), [(0,)])


def test_saved_manifest_verifies_rows_against_trusted_root(spark, output):
    rows = [(doc_id, "s", "en", 4, "text") for doc_id in range(5)] + [(None,) * 5]
    with scratch_scope(spark):
        build_manifest(_make_docs_df(spark, rows), shape=TreeShape(2, 2)).save(output)
    loaded = Manifest.load(spark, output)
    _assert_matches_reference(loaded, rows)

    # Simulate a tampered row and manifest blocks forged to include its hash.
    tampered = (0, "s", "en", 4, "Text")
    root = loaded.root()
    subset_df = _make_docs_df(spark, [tampered, rows[4], rows[4], rows[5]]).withColumns(
        {"leaf": lit(1), "verified": lit(1)}
    )
    forged_levels = transform(
        "levels",
        lambda level: F.replace(
            level, lit(_hash_leaf(rows[0])), lit(_hash_leaf(tampered))
        ),
    )
    leaf_tier, *upper_tiers = loaded.source_tiers
    for manifest in (
        loaded,
        replace(
            loaded,
            source_tiers=[leaf_tier.withColumn("levels", forged_levels), *upper_tiers],
        ),
    ):
        assert_rows(
            manifest.verify(subset_df, root).drop("leaf"),
            [(0, False), (4, True), (4, True), (None, True)],
        )


def test_verification_report_matches_reference_for_tampered_copy(spark, sample):
    def build_expected_row(row, leaf, subroot, root, proof):
        *metadata, text = row
        is_tampered = crc32(str(row[0]).encode()) % 5 == 0 and text
        node = (
            _hash_leaf(
                (*metadata, re.sub("[A-Z]", lambda match: match[0].lower(), text))
            )
            if is_tampered
            else leaf
        )
        for left, right in proof:
            node = _hash(left, node, right)
        return (
            row[0],
            leaf,
            subroot,
            root,
            _hash(*map("".join, proof)),
            node,
            node == root,
        )

    rows = [
        tuple(row[name] for name in DOCUMENT_FIELDS)
        for row in read_input_rows(sample, "documents")
    ]
    expected = [build_expected_row(*entry) for entry in _reference_proofs(rows)]
    assert {result[-1] for result in expected} == {True, False}
    # Simulate tampering by lowercasing about a fifth of the documents.
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    received_text = when(
        F.crc32(col("doc_id").cast("string")) % 5 == 0, lowercase_text
    ).otherwise(col("text"))
    assert_rows(
        verify_received_documents(
            read_corpus(spark, sample, "documents").withColumn(
                "received_text", received_text
            )
        ),
        expected,
    )
