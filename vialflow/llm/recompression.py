"""Recompression (Jeż, 2015): identical passages get the same inner symbols at any position.

Each pass compresses every run of one symbol, and then every pair of a "left" and a "right" symbol.
A symbol is identified by a hash of its content, and one bit derived from that hash makes it left or
right, so all tasks build the same grammar without sharing a dictionary.

Whether a symbol forms depends on its neighbours. Each symbol therefore tracks its *context*: the
words it covers and those that determined its boundaries. It recurs wherever that context does.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from vialflow.llm.words import hash_multipliers, mix64, window_hashes

_PASSES_PER_LEVEL = 4
# Contexts of this many words rarely recur by chance; longer ones would only fit fewer windows.
_MIN_ANCHOR_CONTEXT = 7
_SYMBOL_HASH_BITS = 16
_INDEX_BITS = 32


@dataclass(frozen=True)
class Symbols:
    """One parse level. Symbol i has hash ``names[i]`` and covers word range ``bounds[i:i + 2]``."""

    names: np.ndarray
    bounds: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def neighbour_contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per symbol, the previous symbol's context start and the next's context end."""
        return (
            np.insert(self.context_starts[:-1], 0, -1),
            np.append(self.context_ends[1:], self.bounds[-1] + 1),
        )


def parse(words: np.ndarray) -> Iterator[Symbols]:
    """Yield the parse levels of a non-empty array of word hashes, starting from the word level."""
    bounds = np.arange(len(words) + 1, dtype=np.int32)
    symbols = Symbols(words, bounds, bounds[:-1], bounds[1:])
    yield symbols
    for multiplier in hash_multipliers(_PASSES_PER_LEVEL):
        symbols = _compress_pairs(_compress_runs(symbols, words), multiplier)
        yield symbols


def choose_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor index of each window of ``width`` words, and the anchor hashes.

    An anchor is a symbol whose context is distinctive and lies inside the window, selected by
    content alone. The rare window without one is its own anchor. Identical windows therefore have
    the same anchor hash, and adjacent windows usually share an anchor. Texts can be concatenated,
    since nothing outside a window affects its anchor.
    """
    candidates = (_anchor_candidates(level, width) for level in parse(words))
    hashes, starts, ends = map(np.concatenate, zip(*candidates))
    coverage = (width + 1 - (ends - starts)).astype(np.uint64)
    priority = (np.minimum(coverage, 255) << _SYMBOL_HASH_BITS) | (
        hashes >> 64 - _SYMBOL_HASH_BITS
    )
    packed_keys = (priority << _INDEX_BITS) | np.arange(len(hashes), dtype=np.uint64)
    num_windows = len(words) - width + 1
    range_starts = np.maximum(ends - width, 0)
    range_ends = np.minimum(starts + 1, num_windows)
    best_keys = _max_over_covering_ranges(
        range_starts, range_ends, packed_keys, num_windows
    )

    indices = best_keys.astype(np.uint32)
    unanchored = np.flatnonzero(best_keys == 0)
    indices[unanchored] = len(hashes) + np.arange(len(unanchored))
    sums = np.insert(np.cumsum(words), 0, 0)
    return indices, np.append(
        hashes + sums[ends] - sums[starts], window_hashes(words, width, unanchored)
    )


def _anchor_candidates(symbols: Symbols, width: int) -> tuple[np.ndarray, ...]:
    starts = symbols.context_starts
    ends = symbols.context_ends
    lengths = ends - starts
    in_bounds = (starts >= 0) & (ends <= symbols.bounds[-1])
    eligible = np.flatnonzero(
        in_bounds & (lengths >= _MIN_ANCHOR_CONTEXT) & (lengths <= width)
    )
    return symbols.names[eligible], starts[eligible], ends[eligible]


def _compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    hashes = symbols.names
    starts = symbols.bounds[:-1]
    ends = symbols.bounds[1:]
    # A single mismatched word is enough context to show that a neighbour is a different symbol.
    ctx_starts, ctx_ends = symbols.neighbour_contexts()
    differs_before = words.take(starts - 1, mode="clip") != words[ends - 1]
    differs_after = words.take(ends, mode="clip") != words[starts]
    ctx_starts = np.minimum(
        symbols.context_starts, np.where(differs_before, starts - 1, ctx_starts)
    )
    ctx_ends = np.maximum(
        symbols.context_ends, np.where(differs_after, ends + 1, ctx_ends)
    )

    boundaries = np.flatnonzero(
        np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    )
    first, last = boundaries[:-1], boundaries[1:] - 1
    run_hashes = hashes[first] + (last - first).astype(np.uint64)
    return Symbols(
        run_hashes, symbols.bounds[boundaries], ctx_starts[first], ctx_ends[last]
    )


def _compress_pairs(symbols: Symbols, multiplier: np.uint64) -> Symbols:
    hashes = symbols.names
    is_left = (hashes * multiplier).view(np.int64) < 0
    boundaries = np.flatnonzero(
        np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
    )
    first, last = boundaries[:-1], boundaries[1:] - 1
    # An unpaired right symbol depends on the previous symbol, and an unpaired left one on the next.
    starts = np.insert(symbols.context_starts, 0, -1)[first + is_left[first]]
    ends = np.append(symbols.context_ends, symbols.bounds[-1] + 1)[last + is_left[last]]
    paired = np.flatnonzero(last > first)
    pair_hashes = hashes[first]
    pair_hashes[paired] = mix64(pair_hashes[paired] * multiplier + hashes[last[paired]])
    return Symbols(pair_hashes, symbols.bounds[boundaries], starts, ends)


def _max_over_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the half-open ranges that cover it.

    Uses a reverse sparse table: each range is written as two overlapping power-of-two ranges,
    whose values are then pushed down level by level.
    """
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.zeros((levels.max(initial=0) + 1, size), np.uint64)
    for positions in (starts, ends - (1 << levels)):
        np.maximum.at(table.reshape(-1), levels * size + positions, values)
    for level in reversed(range(len(table) - 1)):
        children = table[level]
        parents = table[level + 1]
        half = 1 << level
        np.maximum(children, parents, out=children)
        np.maximum(children[half:], parents[:-half], out=children[half:])
    return table[0]
