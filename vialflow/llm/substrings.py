"""Substring deduplication of long passages, using recompression symbols as anchors.

Comparing all sliding windows would shuffle one row per word. Instead, one row is shuffled per
anchor symbol, which about seven adjacent windows share. If an anchor occurs only once, its windows
cannot be duplicates. The remaining windows are compared by hash: first as whole stretches (runs of
consecutive windows with the same anchor), to drop duplicates early, and then individually.

Each step selects the first occurrence with an aggregation, and all other occurrences are
duplicates. Passages are never used as join keys, so a passage that appears in every document does
not become a hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, posexplode, struct

from vialflow.llm.batches import apply_text_udf
from vialflow.llm.frames import document_key, materialise, join_results
from vialflow.llm.recompression import choose_anchors
from vialflow.llm.words import (
    PRESERVE_CASE,
    Words,
    merge_spans,
    split_words,
    window_hashes,
)

_ANCHORS_SCHEMA = "stretches array<struct<anchor:long,start:int,end:int>>"
_WINDOWS_SCHEMA = "stretches array<struct<anchor:long,start:int,windows:array<long>>>"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start:long,end:long>>"


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs at an earlier position.

    Words are split on ASCII whitespace and compared without normalisation. The earlier occurrence
    may be in the same document, and is matched against the original input, not the deduplicated
    output. Two windows are considered equal if the 64-bit hashes of their anchors and words match.

    Replaces ``text`` with the deduplicated text and adds ``n_words``, ``n_removed`` and ``spans``
    (half-open ranges of removed words), all relative to the input text. Null texts and texts
    shorter than a window are returned unchanged. See the package documentation for how duplicate
    rows, null ids and other columns are handled.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = documents.select("doc_id", "text")
    unique_ranges = materialise(_unique_anchor_ranges(texts, window))
    first_occurrences = unique_ranges.join(
        materialise(_first_window_occurrences(texts, unique_ranges, window)),
        "document",
        "full",
    )

    def deduplicate_text(positions: Column) -> Column:
        array_cols = (
            positions[name].alias(name) for name in ("starts", "ends", "firsts")
        )
        return apply_text_udf(
            partial(_remove_repeats, window), _RESULT_SCHEMA, *array_cols
        )

    return join_results(documents, document_key(), first_occurrences, deduplicate_text)


def _unique_anchor_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``starts`` and ``ends`` of each document's window ranges with a unique anchor."""
    anchors = apply_text_udf(partial(_list_anchors, window), _ANCHORS_SCHEMA)
    return (
        texts.select(document_key(), anchors.alias("found"))
        .select("document.*", inline("found.stretches"))
        .groupBy("anchor")
        .agg(
            count("*").alias("uses"),
            *(F.max(name).alias(name) for name in ("id", "variant", "start", "end")),
        )
        .filter(col("uses") == 1)
        .transform(_collect_by_document, starts="start", ends="end")
    )


def _first_window_occurrences(
    texts: DataFrame, unique_ranges: DataFrame, window: int
) -> DataFrame:
    """Return ``firsts`` per document: the positions where shared-anchor windows first occur."""

    def hash_windows(ranges: Column) -> Column:
        array_cols = (ranges[name].alias(name) for name in ("starts", "ends"))
        return apply_text_udf(
            partial(_list_windows, window), _WINDOWS_SCHEMA, *array_cols
        )

    def get_first_occurrence(start: Column) -> Column:
        return F.min(struct("id", "variant", start.alias("start"))).alias("first")

    distinct_stretches = materialise(
        join_results(texts, document_key(), unique_ranges, hash_windows)
        .select(document_key(), "stretches")
        .select("document.*", inline("stretches"))
        .groupBy("anchor", "windows")
        .agg(get_first_occurrence(col("start")))
    )
    exploded_windows = posexplode("windows").alias("offset", "name")
    return (
        distinct_stretches.select("anchor", "first.*", exploded_windows)
        .groupBy("name", "anchor")
        .agg(get_first_occurrence(col("start") + col("offset")))
        .select("first.*")
        .transform(_collect_by_document, firsts="start")
    )


def _collect_by_document(rows: DataFrame, **columns: str) -> DataFrame:
    """Collect the given columns into arrays, with one output row per document.

    Repartitions first because a document's rows are spread across all tasks, so map-side partial
    aggregation would not reduce the shuffle.
    """
    agg_exprs = (collect_list(column).alias(name) for name, column in columns.items())
    aggregated = (
        rows.repartition("id", "variant").groupBy("id", "variant").agg(*agg_exprs)
    )
    return aggregated.select(struct("id", "variant").alias("document"), *columns)


@dataclass(frozen=True)
class _Stretches:
    """Runs of consecutive windows with the same anchor, stored as word offsets within a batch."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, window_starts: np.ndarray, window: int
    ) -> "_Stretches":
        """Group the windows at ``window_starts`` into stretches, parsing only the words they cover."""
        if not len(window_starts):
            return cls(window_starts, window_starts, window_starts)
        deltas = np.diff(window_starts, prepend=window_starts[0])
        covered_hashes = [
            hashes[start:end]
            for start, end in merge_spans(window_starts, window_starts + window)
        ]
        anchor_indices, symbol_hashes = choose_anchors(
            np.concatenate(covered_hashes), window
        )
        anchor_indices = anchor_indices[np.cumsum(np.minimum(deltas, window))]
        continues_stretch = (anchor_indices[1:] == anchor_indices[:-1]) & (
            deltas[1:] == 1
        )
        boundaries = np.flatnonzero(
            np.concatenate([[True], ~continues_stretch, [True]])
        )
        first, last = boundaries[:-1], boundaries[1:] - 1
        return cls(
            symbol_hashes[anchor_indices[first]].view(np.int64),
            window_starts[first],
            window_starts[last] + 1,
        )

    def by_text(self, words: Words, field_name: str, compute_field) -> pa.Array:
        """Return a list of stretch structs for each text.

        Each struct holds the anchor, the start offset within the text, and a ``field_name`` field
        whose values come from calling ``compute_field`` on the start offsets.
        """
        offsets = np.searchsorted(self.starts, words.bounds)
        starts = (self.starts - np.repeat(words.bounds[:-1], np.diff(offsets))).astype(
            np.int32
        )
        fields = {
            "anchor": self.anchors,
            "start": starts,
            field_name: compute_field(starts),
        }
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )


def _list_anchors(window: int, texts: pa.Array) -> Sequence:
    words = split_words(texts, PRESERVE_CASE)
    stretches = _Stretches.of(
        words.hashes(), np.flatnonzero(_window_start_mask(words, window)), window
    )
    return [
        stretches.by_text(
            words, "end", lambda starts: starts + stretches.ends - stretches.starts
        )
    ]


def _list_windows(
    window: int, texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> Sequence:
    words = split_words(texts, PRESERVE_CASE)
    hashes = words.hashes()
    shared_starts = np.flatnonzero(_shared_window_mask(words, window, starts, ends))
    stretches = _Stretches.of(hashes, shared_starts, window)
    offsets = np.insert(np.cumsum(stretches.ends - stretches.starts), 0, 0)
    hashes_by_stretch = pa.ListArray.from_arrays(
        offsets, window_hashes(hashes, window, shared_starts).view(np.int64)
    )
    return [stretches.by_text(words, "windows", lambda _: hashes_by_stretch)]


def _remove_repeats(
    window: int, texts: pa.Array, starts: pa.Array, ends: pa.Array, firsts: pa.Array
) -> Sequence:
    words = split_words(texts, PRESERVE_CASE)
    rows = []
    is_duplicate = _shared_window_mask(words, window, starts, ends)
    is_duplicate[_to_batch_positions(words, firsts)] = False
    for text_index, text in enumerate(texts.to_pylist()):
        text_start, text_end = words.bounds[text_index : text_index + 2].tolist()
        duplicate_starts = np.flatnonzero(is_duplicate[text_start:text_end])
        spans = merge_spans(duplicate_starts, duplicate_starts + window)
        n_removed = sum(stop - start for start, stop in spans)
        rows.append(
            (
                words.without(text_index, text, spans),
                text_end - text_start,
                n_removed,
                spans,
            )
        )
    return [list(column) for column in zip(*rows)]


def _window_start_mask(words: Words, window: int) -> np.ndarray:
    """Return a mask of the batch's word positions where a full window fits within the text."""
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    return np.arange(window, len(text_ends) + window) <= text_ends


def _shared_window_mask(
    words: Words, window: int, starts: pa.Array, ends: pa.Array
) -> np.ndarray:
    """Return a mask of the window start positions outside the given unique-anchor ranges."""
    deltas = np.zeros(len(words.starts) + 1, np.int8)
    deltas[_to_batch_positions(words, starts)] += 1
    deltas[_to_batch_positions(words, ends)] -= 1
    return _window_start_mask(words, window) & (
        np.cumsum(deltas[:-1], dtype=np.int8) == 0
    )


def _to_batch_positions(words: Words, positions: pa.Array) -> np.ndarray:
    """Convert per-text lists of word positions to a flat array of batch-relative positions."""
    lengths = positions.value_lengths().fill_null(0).to_numpy()
    return positions.flatten().to_numpy() + np.repeat(words.bounds[:-1], lengths)
