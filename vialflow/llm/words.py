"""Vectorised word splitting and hashing for text batches, without a Python object per word."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

SPACE = ord(" ")

_WHITESPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables for text normalisation. Each maps all its separators to a space.
PRESERVE_CASE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_ALPHANUMERIC = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()


@dataclass(frozen=True)
class Words:
    """Flattened words of a text batch; ``bounds[i:i + 2]`` gives the word range of text i."""

    joined: bytes
    bounds: np.ndarray
    # Byte offsets into ``joined``: ``starts`` and ``ends`` per word, ``offsets`` per text.
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def vocabulary(self) -> list[bytes]:
        """The distinct words."""
        return self._encoded.dictionary.to_numpy(zero_copy_only=False).tolist()

    @cached_property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        word_offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [
            None,
            pa.py_buffer(word_offsets),
            pa.py_buffer(self.joined.translate(None, b" ")),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        return words.dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, self.vocabulary)
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def without(
        self, text_idx: int, text: str | None, spans: list[tuple[int, int]]
    ) -> str | None:
        """Return the text at ``text_idx`` with the ascending, half-open word ``spans`` removed."""
        if not spans:
            return text
        first_word = self.bounds[text_idx]
        offset = self.offsets[text_idx]
        data = text.encode()
        span_starts = [self.starts[first_word + start] - offset for start, _ in spans]
        span_ends = [self.ends[first_word + end - 1] - offset for _, end in spans]
        return b"".join(
            data[a:b] for a, b in zip([0, *span_ends], [*span_starts, None])
        ).decode()


def join_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as space-delimited, space-padded UTF-8, with their boundary offsets."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return b" ".join([b"", *parts, b""]), np.cumsum(
        [1, *(len(part) + 1 for part in parts)]
    )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Normalise texts with one of the translation tables above and split them into words."""
    data, offsets = join_texts(texts)
    return split_joined(data.translate(translation_table), offsets)


def split_joined(
    data: bytes, offsets: np.ndarray, split_after: np.ndarray | bool = False
) -> Words:
    """Split joined texts at spaces and after any bytes flagged in the ``split_after`` mask."""
    in_word = np.frombuffer(data, np.uint8) != SPACE
    starts = np.flatnonzero(in_word[1:] & (~in_word[:-1] | split_after)) + 1
    ends = np.flatnonzero(in_word[:-1] & (~in_word[1:] | split_after)) + 1
    return Words(data, np.searchsorted(starts, offsets), starts, ends, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` deterministic, pseudorandom, odd 64-bit multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def window_hashes(
    hashes: np.ndarray, width: int, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash the sliding windows of ``width`` hashes at ``starts`` (all windows by default)."""
    n_windows = max(len(hashes) - width + 1, 0)
    total = np.zeros_like(hashes[:n_windows][starts])
    for offset, multiplier in enumerate(hash_multipliers(width)):
        total += hashes[offset : offset + n_windows][starts] * multiplier
    return total


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    if not len(starts):
        return []
    starts = np.sort(starts, kind="stable")
    ends = np.sort(ends, kind="stable")
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )
