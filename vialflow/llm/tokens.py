"""Encode text with a ``tokenizers`` vocabulary file, tokenising each distinct word only once."""

import json
import os
import re
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vialflow.llm.batches import broadcast_object
from vialflow.llm.words import PRESERVE_CASE, Words, join_texts, split_joined

ID_TYPE = np.dtype("<u4")
# Larger chunks have a smaller proportion of distinct words to encode.
CHUNK_BYTES = 2 * 2**20

_DEFAULT_FILE = "word_bpe_49k.json"
# About 50 MB per worker.
_WORD_CACHE_SIZE = 345_000
_MAX_CACHED_WORD_LENGTH = 32

# Config of lower-casing tokenizers with end-of-word markers, whose tokens never span whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# That config never pre-splits a word of Latin-1 letters. It lower-cases the word and applies the
# byte-level mapping, which assigns non-printable bytes to code points starting at U+0100.
_SIMPLE_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-@]*)")
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = [
    256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n
    for n in range(256)
]
_MIN_COMBINING_LEAD_BYTE = 0xCC


class Encoder:
    """Batch encoder that matches the tokenizer's output on full texts, without special tokens.

    Special token strings in the input are encoded as plain text, so documents cannot inject them.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._by_words = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALISERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and all(token["special"] for token in config["added_tokens"])
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        if self._by_words:
            words = _pretokenize(texts)
            encoded_vocab = list(map(self._word_ids.__getitem__, words.vocabulary))
            packed_ids = pa.array(encoded_vocab, pa.large_binary()).take(words.codes)
            text_bounds = words.bounds
        else:
            encoded_texts = [
                _encode_text(self._tokenizer, text or "") for text in texts.to_pylist()
            ]
            packed_ids = pa.array(encoded_texts, pa.large_binary())
            text_bounds = np.arange(len(texts) + 1)
        _, offsets, data = packed_ids.buffers()
        bounds = (
            np.frombuffer(offsets, np.int64, len(packed_ids) + 1)[text_bounds]
            // ID_TYPE.itemsize
        )
        ids = np.insert(np.frombuffer(data, ID_TYPE, bounds[-1]), bounds[1:], end_id)
        return ids, bounds + np.arange(len(bounds))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ids(self) -> "_WordIds":
        return _WordIds(self._tokenizer)


class _WordIds(dict):
    """Lazy map from word to packed token ids. Caches only short words and is cleared when full."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = _pack_ids([token.id for token in self._merge(word.decode().lower())])
        elif match := _SIMPLE_WORD_PATTERN.fullmatch(word.decode()):
            byte_level_word = (
                match[1].lower().encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            ids = (
                _pack_ids([token.id for token in self._merge(byte_level_word)])
                + self[match[2].encode()]
            )
        else:
            ids = _encode_text(self._tokenizer, word.decode())
        if len(self) == _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast an encoder to the executors, where each worker reuses it across tasks.

    The tokenizer file defaults to ``word_bpe_49k.json`` under ``TOKENIZER_DIR``.
    """
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass a tokenizer file, or set TOKENIZER_DIR to the vocabulary folder"
        )
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
    return broadcast_object(spark, Encoder(Path(path).read_text(encoding="utf-8")))


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _pretokenize(texts: pa.Array) -> Words:
    """Split texts at guaranteed token boundaries and lower-case where tokens are unaffected.

    A token ends at whitespace, or where an ASCII letter is followed by an ASCII non-letter.
    Case is preserved before a possible combining mark, as it can affect Unicode composition.
    """
    data, offsets = join_texts(texts)
    data = data.translate(PRESERVE_CASE)
    original = np.frombuffer(data, np.uint8)
    lowered = np.frombuffer(data.lower(), np.uint8).copy()
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    before_mark = np.flatnonzero(original >= _MIN_COMBINING_LEAD_BYTE) - 1
    lowered[before_mark] = original[before_mark]
    return split_joined(
        lowered.tobytes(),
        offsets,
        is_letter[:-1] & ~is_letter[1:] & (lowered[1:] < 128),
    )
