"""Tests that piecewise encoding and lookup-table decoding match the tokenizer libraries."""

import json

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from daymark.llm import tokenizer
from daymark.llm.reports import BYTE_TOKENIZER, PACKING_TOKENIZER
from daymark.llm.tokenizer import JsonCodec, Tokenizer
from tests.llm.corpus import prose

_CHARACTERS = "aZéÀß×'.|<1 \n\t\r\x1c\x85\u00a0\u3000\u0301ΣİЖ日🙂"
_FRAGMENTS = [*_CHARACTERS, "  ", "'s", "'ll", " the", "<|endoftext|>", "<|endof"]
TEXTS = st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join) | st.text()


@pytest.fixture(scope="module")
def codecs(tokenizer_folder):
    return [
        JsonCodec((tokenizer_folder / name).read_bytes())
        for name in (BYTE_TOKENIZER, PACKING_TOKENIZER)
    ]


@given(st.lists(TEXTS, max_size=4))
@settings(max_examples=600, deadline=None, database=None)
def test_piecewise_encoding_matches_full_text_encoding(
    codecs, byte_library, word_library, texts
):
    for codec, reference in zip(codecs, (byte_library, word_library)):
        assert [ids.tolist() for ids in codec.encode(texts)] == [
            reference.encode(text).ids for text in texts
        ]


@given(st.lists(st.integers(0, 300) | st.integers(49_400, 50_300), max_size=12))
@settings(max_examples=300, deadline=None, database=None)
def test_decoding_matches_library_for_arbitrary_ids(
    codecs, byte_library, word_library, ids
):
    for codec, reference in zip(codecs, (byte_library, word_library)):
        assert codec.decode(np.array(ids, np.int64)) == reference.decode(
            ids, skip_special_tokens=False
        )


def test_falls_back_to_full_text_encoding_when_splitting_on_spaces_is_unsafe(
    tokenizer_folder,
):
    config = json.loads((tokenizer_folder / BYTE_TOKENIZER).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    content = json.dumps(config).encode()
    text = "one,two\nthree"
    assert (
        JsonCodec(content).encode([text])[0].tolist()
        == tokenizers.Tokenizer.from_buffer(content).encode(text).ids
    )


def test_piece_cache_size_is_bounded(codecs, byte_library, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_PIECES", 10)
    assert codecs[0].encode([prose(1)])[0].tolist() == byte_library.encode(prose(1)).ids
    assert len(codecs[0]._memory) <= 10


def test_supports_sentencepiece_models(spark, tokenizer_folder):
    codec = Tokenizer.from_file(spark, "piece_bpe_32k.model").codec
    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_folder / "piece_bpe_32k.model")
    )
    assert codec.encode([prose(1)])[0].tolist() == reference.encode(prose(1))
    assert codec.decode(codec.encode([prose(1)])[0]) == prose(1)


def test_rejects_unsupported_extension_and_unset_tokenizer_dir(spark, monkeypatch):
    with pytest.raises(ValueError, match="must end in"):
        Tokenizer.from_file(spark, "vocabulary.txt", "folder")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Tokenizer.from_file(spark, BYTE_TOKENIZER)
