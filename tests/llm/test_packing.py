"""Sequence packing places each token once, leaves no gaps, and groups similar documents along the Hilbert curve."""

import zlib
from collections import defaultdict
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from daymark.llm import packing
from daymark.llm.hilbert import hilbert_key
from daymark.llm.reports import PACKING_TOKENIZER, packed_pieces
from daymark.llm.tokenizer import ID_TYPE, Tokenizer, pack_ids
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import collect_dicts, read_input_rows, collect_tuples


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.from_file(spark, PACKING_TOKENIZER)


def _sort_and_check_contiguous(pieces, sequence_length):
    """Return the pieces sorted by position, asserting that they are contiguous and each fits within its sequence."""
    pieces = sorted(
        collect_dicts(pieces), key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    position = 0
    for piece in pieces:
        assert divmod(position, sequence_length) == (
            piece["sequence_id"],
            piece["offset"],
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]
    return pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = {
        hilbert_key(cell, bits): cell
        for cell in product(range(1 << bits), repeat=dimensions)
    }
    assert sorted(cells) == list(range(1 << dimensions * bits))
    assert all(
        np.abs(np.subtract(cells[key], cells[key + 1])).sum() == 1
        for key in range(len(cells) - 1)
    )


def test_edge_case_rows_round_trip_through_packing(
    odd_docs, tokenizer, word_library, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pieces = packing.pack_documents(
        odd_docs, tokenizer, end_id=60_000, sequence_length=100
    )
    sorted_pieces = _sort_and_check_contiguous(pieces, 100)
    assert all(
        prev["curve_key"] <= curr["curve_key"] for prev, curr in pairwise(sorted_pieces)
    )

    sequences = collect_tuples(
        packing.assemble_sequences(pieces, 60_001, 100), "sequence_id", "ids"
    )
    assert {len(ids) for _sequence_id, ids in sequences} == {400}
    stream = np.frombuffer(b"".join(ids for _sequence_id, ids in sequences), ID_TYPE)
    *unpacked, padding = (
        ids.tolist() for ids in np.split(stream, np.flatnonzero(stream == 60_000) + 1)
    )
    assert sorted(unpacked) == sorted(
        [*word_library.encode(text or "").ids, 60_000]
        for _doc_id, text in make_edge_case_rows()
    )
    assert set(padding) <= {60_001} and len(padding) < 100


def test_packs_same_topic_documents_together(spark, tokenizer):
    rng = Random(1)
    words = sorted(set(prose(1, 600).lower().split()))
    topics = [rng.sample(words, 12) for _ in range(5)]
    docs = documents(
        spark,
        [
            (doc_id, " ".join(rng.choices(topics[doc_id % 5], k=300)))
            for doc_id in range(100)
        ],
    )
    first_pieces = packing.pack_documents(docs, tokenizer, 1).filter("start = 0")
    topic_order = [
        doc_id % 5
        for *_position, doc_id in collect_tuples(
            first_pieces, "sequence_id", "offset", "doc_id"
        )
    ]
    assert sum(prev == curr for prev, curr in pairwise(topic_order)) >= 85


def test_empty_input_returns_no_pieces(no_docs, tokenizer):
    assert packing.pack_documents(no_docs, tokenizer, 1).isEmpty()


def test_report_covers_every_token_exactly_once(spark, sample, word_library):
    tokens_by_doc = {
        row["doc_id"]: [*word_library.encode(row["text"]).ids, 1]
        for row in read_input_rows(sample, "documents")
    }
    packed_counts = defaultdict(int)
    for piece in _sort_and_check_contiguous(packed_pieces(spark, sample), 2_048):
        token_ids, start = (
            tokens_by_doc[piece["doc_id"]],
            packed_counts[piece["doc_id"]],
        )
        checksum = zlib.crc32(pack_ids(token_ids[start : start + piece["length"]]))
        assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (
            start,
            len(token_ids),
            checksum,
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
