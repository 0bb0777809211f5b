"""Tests that equal-average nearest neighbor search matches brute force and training matches a Python reference."""

import math
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from daymark.llm.reports import compressed_vectors
from daymark.llm.vector_codes import (
    Codebooks,
    QuantisationConfig,
    nearest_entries,
    train,
)
from tests.support import assert_rows, read_input_rows, collect_tuples


def _nearest(point, entries):
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, entry)), index)
        for index, entry in enumerate(entries)
    )


def _reference_quantization(rows, parts=16, entries=64, rounds=2):
    """Return the product quantization codebooks and an (ID, code, error) tuple for each valid row."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row))
    subvector_dim = math.ceil(
        max(len(vector) for _vec_id, vector in valid_rows) / parts
    )
    scaled = [
        [math.floor(256 * x) for x in vector] + [0] * parts * subvector_dim
        for _vec_id, vector in valid_rows
    ]
    codebooks, matches = [], []
    for part in range(parts):
        points = [
            vector[part * subvector_dim : (part + 1) * subvector_dim]
            for vector in scaled
        ]
        codebook = points[:entries]
        for _ in range(rounds):
            assignments = [_nearest(point, codebook)[1] for point in points]
            clusters = [
                [
                    point
                    for point, cluster_id in zip(points, assignments)
                    if cluster_id == index
                ]
                for index in range(len(codebook))
            ]
            codebook = [
                [sum(values) // len(cluster) for values in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        matches.append([_nearest(point, codebook) for point in points])
    by_row = zip(valid_rows, zip(*matches))
    return codebooks, [
        (
            vec_id,
            bytes(index for _, index in nearest),
            sum(distance for distance, _ in nearest),
        )
        for (vec_id, _), nearest in by_row
    ]


def _make_vectors_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


_POINTS = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=20
)


@given(_POINTS, _POINTS)
@settings(max_examples=300, deadline=None, database=None)
def test_search_matches_brute_force_including_ties(points, entries):
    result = nearest_entries(np.array(points), np.array(entries))
    assert list(zip(result.distance, result.index)) == [
        _nearest(point, entries) for point in points
    ]


def test_search_continues_when_lower_bound_equals_best_distance():
    result = nearest_entries(np.array([[0, 0]]), np.array([[1, 1], [1, -1], [2, 1]]))
    assert (result.index[0], result.distance[0], result.compared) == (0, 2, 2)


def test_lower_bound_prunes_comparisons():
    rng = np.random.default_rng(1)
    points, entries = (
        np.floor(rng.normal(0, 32, (count, 4))).astype(np.int64) for count in (500, 64)
    )
    assert nearest_entries(points, entries).compared < 0.55 * 500 * 64


def test_drops_invalid_vectors_pads_short_vectors_and_preserves_other_columns(spark):
    rng = Random(1)
    rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(5)]) for vec_id in range(40, 0, -1)
    ]
    rows += [
        (0, None),
        (-1, [0.5, None]),
        (-2, [math.nan]),
        (-3, [-math.inf]),
        (None, [-0.001]),
        (50, []),
    ]
    rows += [(2, [0.25] * 5)] * 20
    vectors_df = _make_vectors_df(spark, rows).withColumns(
        {name: lit("extra") for name in ("code", "error", "_result", "cell")}
    )
    codebooks = train(vectors_df, QuantisationConfig(parts=3, entries=24))
    expected_codebooks, expected_codes = _reference_quantization(
        rows, parts=3, entries=24
    )
    assert codebooks.entries.tolist() == expected_codebooks
    encoded_df = codebooks.encode(vectors_df)
    assert encoded_df.columns == vectors_df.columns
    assert_rows(
        encoded_df.select("vec_id", "code", "error", "_result"),
        [(*row, "extra") for row in expected_codes],
    )


def test_large_components_are_clamped_to_avoid_overflow(spark):
    vectors_df = _make_vectors_df(
        spark, [(1, [1e300] * 64), (2, [-3e38] * 64), (3, [-1e9] * 64)]
    )
    errors = dict(
        collect_tuples(
            train(vectors_df, QuantisationConfig(entries=1, rounds=0)).encode(
                vectors_df
            ),
            "vec_id",
            "error",
        )
    )
    assert errors[1] == 0 and errors[2] == errors[3] > 2**62


def test_saved_codebooks_decode_entries_within_half_a_quantization_step(spark, output):
    rows = [
        (vec_id, [vec_id / 7, -vec_id / 3, 0.3, 1 / vec_id]) for vec_id in range(1, 6)
    ]
    train(_make_vectors_df(spark, rows), QuantisationConfig(parts=2)).save(
        spark, output
    )
    codebooks = Codebooks.load(spark, output)
    decoded_df = codebooks.encode(_make_vectors_df(spark, rows)).select(
        "vec_id", codebooks.decode(col("code")).alias("vector")
    )
    assert collect_tuples(decoded_df) == [
        (vec_id, pytest.approx(vector, abs=0.5 / 256)) for vec_id, vector in rows
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_valid_vectors_returns_empty_codebooks_and_no_rows(spark, rows):
    codebooks = train(_make_vectors_df(spark, rows))
    assert codebooks.sha256() == sha256().hexdigest()
    assert codebooks.encode(_make_vectors_df(spark, rows)).collect() == []


def test_report_matches_reference_implementation(spark, sample):
    input_rows = read_input_rows(sample, "embeddings")
    codebooks, codes = _reference_quantization(
        [(row["vec_id"], row["embedding"]) for row in input_rows]
    )
    labels = {row["vec_id"]: row["label"] for row in input_rows}
    error_by_label = Counter()
    for vec_id, _code, error in codes:
        error_by_label[labels[vec_id]] += error
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for entry in codebook for x in entry
        ).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, code, error in codes
    ]
    assert_rows(compressed_vectors(spark, sample), expected)
