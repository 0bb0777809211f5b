"""Load tokenizer files and use them in Spark tasks. Token IDs are serialised as little-endian 32-bit integers."""

import hashlib
import json
import os
import re
import struct
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

ID_TYPE = np.dtype("<i4")

# These limits cap each worker's cache of encoded pieces at roughly 100 MB.
_REMEMBERED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32

_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]*")

# Byte lookup tables: whether a byte is an ASCII letter, and whether it can be the last byte of a whitespace character.
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_WHITESPACE_END_BYTES = {
    character.encode()[-1]
    for character in map(chr, range(0x3001))
    if character.isspace()
}
_MAY_END_WHITESPACE = bytes(byte in _WHITESPACE_END_BYTES for byte in range(256))

# Pre-tokenizers that always split at piece boundaries, and steps that process each piece independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SPLIT_SAFE_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialise token IDs as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _splits_between_pieces(config: dict) -> bool:
    """Return whether the tokenizer config guarantees that no token crosses a piece boundary."""

    def matches_any(step: dict, templates: Sequence[dict]) -> bool:
        return any(template.items() <= step.items() for template in templates)

    stages = (
        (config["normalizer"], "normalizers"),
        (config["pre_tokenizer"], "pretokenizers"),
    )
    steps = [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]
    first_split = next(
        (step for step in steps if step["type"] in ("ByteLevel", "Split")), {}
    )
    return (
        matches_any(first_split, _SPLITTING_STEPS)
        and all(
            matches_any(step, _SPLITTING_STEPS + _SPLIT_SAFE_STEPS) for step in steps
        )
        and not any(token["normalized"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )


def _find_piece_boundaries(content: bytes) -> np.ndarray:
    """Return a boolean mask of piece boundaries over the byte offsets of UTF-8 text, including the end offset.

    A boundary falls between a Latin letter and an ASCII non-letter, and between a non-whitespace character and
    a space or line feed.
    """
    octets = np.frombuffer(content, np.uint8)
    is_letter, may_end_whitespace = (
        np.frombuffer(content.translate(table), bool)
        for table in (_IS_LETTER, _MAY_END_WHITESPACE)
    )
    ends_letter = is_letter.copy()
    # The characters from À to ÿ share their first byte, and are letters except for × and ÷.
    ends_letter[1:] |= (
        (octets[:-1] == 0xC3) & (octets[1:] != 0x97) & (octets[1:] != 0xB7)
    )
    next_octets = octets[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ends_letter[:-1] & (next_octets < 0x80) & ~is_letter[1:]
    is_boundary[1:-1] |= ~may_end_whitespace[:-1] & (
        (next_octets == ord(" ")) | (next_octets == ord("\n"))
    )
    return is_boundary


class _PieceCache(dict):
    """Cache of token IDs for recent pieces. Avoids re-encoding the frequent words that make up most of a corpus."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._library = tokenizer
        self._model = tokenizer.model

    @cached_property
    def _spelling(self) -> list[str]:
        """Translation table from each Latin-1 character to its normalised, pre-tokenized form."""
        normalise = (
            self._library.normalizer.normalize_str if self._library.normalizer else str
        )
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        return [
            "".join(part for part, _span in pre_tokenize(normalise(chr(code))))
            for code in range(256)
        ]

    def __missing__(self, piece: str) -> bytes:
        # A plain word needs no further splitting, and calling the model directly is three times as fast.
        if _LATIN_WORD_PATTERN.fullmatch(piece):
            ids = pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(piece.translate(self._spelling))
                ]
            )
        else:
            ids = pack_ids(self._library.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class JsonCodec:
    """Encodes and decodes exactly as the ``tokenizers`` library does, without truncation or padding."""

    def __init__(self, content: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(content)
        self._is_piecewise = _splits_between_pieces(config)
        self._is_byte_level = (config["decoder"] or {}).get("type") == "ByteLevel"
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._memory = _PieceCache(self._library)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Each text's ids. No special tokens are added; one that a text spells out gets its id."""
        if not self._is_piecewise:
            return [
                np.array(
                    self._library.encode(text, add_special_tokens=False).ids, ID_TYPE
                )
                for text in texts
            ]
        utf8_texts = [text.encode() for text in texts]
        content = b"".join(utf8_texts)
        starts = np.cumsum([0, *map(len, utf8_texts)])
        is_boundary = _find_piece_boundaries(content)
        for text, (start, end) in zip(texts, pairwise(starts)):
            if any(token in text for token in self._added_tokens):
                is_boundary[start:end] = False
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        dict_encoded = pieces.dictionary_encode()
        packed_ids = map(
            self._memory.__getitem__,
            dict_encoded.dictionary.to_numpy(zero_copy_only=False),
        )
        _validity, offsets, ids = (
            pa.array(list(packed_ids), pa.large_binary())
            .take(dict_encoded.indices)
            .buffers()
        )
        text_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(boundaries, starts)
        ].tolist()
        return [
            np.frombuffer(ids[start:end], ID_TYPE)
            for start, end in pairwise(text_offsets)
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included. Ids outside the vocabulary are skipped."""
        valid_ids = ids[(ids >= 0) & (ids < self._size)]
        if not self._is_byte_level:
            return self._library.decode(valid_ids.tolist(), skip_special_tokens=False)
        _validity, _offsets, content = self._token_bytes.take(valid_ids).buffers()
        return content.to_pybytes().decode(errors="replace")

    @cached_property
    def _size(self) -> int:
        return max(self._library.get_vocab().values()) + 1

    @cached_property
    def _token_bytes(self) -> pa.Array:
        # Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to U+0100 onwards, in order.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = sorted(set(range(0x100)) - set(printable))
        char_to_byte = {chr(byte): byte for byte in printable} | {
            chr(0x100 + n): byte for n, byte in enumerate(non_printable)
        }

        def to_bytes(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )

        return pa.array(
            [to_bytes(self._library.id_to_token(n) or "") for n in range(self._size)],
            pa.large_binary(),
        )


class SentencePieceCodec:
    """Encodes and decodes as the ``sentencepiece`` library does."""

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as token IDs, without BOS or EOS tokens."""
        return [np.array(self._library.encode(text), ID_TYPE) for text in texts]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text. Out-of-vocabulary IDs are skipped."""
        return self._library.decode(
            ids[(ids >= 0) & (ids < self._library.vocab_size())].tolist()
        )


Codec = JsonCodec | SentencePieceCodec

# Library name and codec class by file extension.
_FORMATS = {
    ".json": ("tokenizers", JsonCodec),
    ".model": ("sentencepiece", SentencePieceCodec),
}


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file broadcast to the executors, so they do not need a local copy.

    ``version`` is a hash of the file's content and the version of the library that reads it.
    """

    version: str
    suffix: str
    content: Broadcast = field(compare=False)

    @classmethod
    def from_file(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> Self:
        """Load a ``.json`` or ``.model`` file from a local folder, which defaults to ``TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
            )
        path = Path(folder, name)
        if path.suffix not in _FORMATS:
            raise ValueError(
                f"A tokenizer file must end in {' or '.join(_FORMATS)}, unlike {name}."
            )
        content = path.read_bytes()
        library, _codec_cls = _FORMATS[path.suffix]
        digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + content
        ).hexdigest()
        return cls(digest, path.suffix, spark.sparkContext.broadcast(content))

    @property
    def codec(self) -> Codec:
        """The loaded codec, cached across tasks in each Python worker."""
        return _load_codec(self)


@lru_cache(maxsize=1)
def _load_codec(tokenizer: Tokenizer) -> Codec:
    _library, codec_cls = _FORMATS[tokenizer.suffix]
    return codec_cls(tokenizer.content.value)
