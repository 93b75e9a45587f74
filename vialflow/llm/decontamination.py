"""Detect and remove benchmark contamination from a corpus using a suffix automaton."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from vialflow.llm.automaton import SuffixAutomaton
from vialflow.llm.batches import broadcast_object, apply_text_udf
from vialflow.llm.frames import (
    document_key,
    to_fraction,
    materialise,
    salt_for,
    with_struct_fields,
    join_results,
)
from vialflow.llm.words import LOWER_ALPHANUMERIC, Words, merge_spans, split_words
from vialflow.operators.stacking import union_all

_HITS_SCHEMA = "longest_match long, spans array<struct<start:long,end:long>>, item_ids array<string>"
_RESULT_SCHEMA = (
    f"text string, n_words long, n_hit long, contaminated boolean, {_HITS_SCHEMA}"
)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    coverage: float = 0.05,
    *,
    part_bytes: int = 2**21,
) -> DataFrame:
    """Remove passages that match benchmark items (``item_id``, ``text``) from the documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    is a *hit* if it is part of a match of at least ``window`` words with an item, or of a full
    match with a shorter item. Removes the hits from ``text`` and adds:

    - ``n_words``, ``n_hit`` and ``spans`` (half-open word ranges), all based on the input text;
    - ``longest_match``, measured in words, and the matching ``item_ids``, sorted as strings;
    - ``contaminated``: whether the fraction of words that are hits is at least ``coverage``, in
      which case the whole document should be dropped.

    Null and empty texts are returned unchanged with no hits, as are all texts if the benchmark is
    empty. Items without words are ignored and duplicate items count once. Matches with a null-ID
    item are removed but not listed in ``item_ids``. See the package docstring for how duplicate
    rows and other columns are handled.

    The benchmark is split into shards of up to about ``part_bytes``, each broadcast as an
    automaton. The corpus is scanned once per shard and is not shuffled if there is only one shard.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    threshold = to_fraction(coverage)
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    (total_bytes,) = items_df.agg(zeroifnull(F.sum(octet_length("text")))).first()
    num_shards = max(1, math.ceil(total_bytes / part_bytes))
    items_df = items_df.filter(col("text") != "").distinct()

    def match_shard(shard_id: int, prior_hits_col: Column) -> Column:
        shard_df = items_df.filter(
            salt_for(struct("item_id", "text"), lit(num_shards)) == shard_id
        )
        broadcast_index = broadcast_object(
            documents.sparkSession, _BenchmarkIndex(shard_df.toArrow(), window)
        )

        def decontaminate_batch(texts: pa.Array, prior_hits: pa.Array) -> Sequence:
            words = split_words(texts, LOWER_ALPHANUMERIC)
            rows = []
            hits_by_text = broadcast_index.value.hits(words)
            word_counts = np.diff(words.bounds).tolist()
            for i, (text, text_prior_hits) in enumerate(
                zip(texts.to_pylist(), prior_hits.to_pylist())
            ):
                longest_match, spans, item_ids = _merge_hits(
                    [*hits_by_text[i], *(text_prior_hits or ())]
                )
                n_words = word_counts[i]
                n_hit = sum(end - start for start, end in spans)
                contaminated = n_hit > 0 and n_hit >= threshold * n_words
                text = words.without(i, text, spans)
                rows.append(
                    (text, n_words, n_hit, contaminated, longest_match, spans, item_ids)
                )
            return [list(column) for column in zip(*rows)]

        return apply_text_udf(
            decontaminate_batch, _RESULT_SCHEMA, prior_hits_col.alias("earlier")
        )

    no_hits = lit(None).cast(f"array<struct<{_HITS_SCHEMA}>>")
    if num_shards == 1:
        return with_struct_fields(documents, match_shard(0, no_hits))

    def find_shard_hits(shard_id: int) -> DataFrame:
        scanned_df = with_struct_fields(
            documents.select(document_key(), "text"), match_shard(shard_id, no_hits)
        )
        hits = struct("longest_match", "spans", "item_ids").alias("hits")
        return materialise(scanned_df.filter(col("n_hit") > 0).select("document", hits))

    prior_hits_df = union_all(
        find_shard_hits(shard_id) for shard_id in range(1, num_shards)
    )
    prior_hits_df = prior_hits_df.groupBy("document").agg(
        collect_set("hits").alias("hits")
    )
    return join_results(
        documents,
        document_key(),
        prior_hits_df,
        lambda result: match_shard(0, result["hits"]),
    )


class _BenchmarkIndex:
    """Suffix automaton over benchmark items, with the n-grams that end at each state."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), LOWER_ALPHANUMERIC)
        sequences = [
            list(_decode_words(words, start, end))
            for start, end in pairwise(words.bounds)
        ]
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min(
            [window, *(len(sequence) for sequence in sequences if sequence)]
        )

        sorted_states = automaton.shortest_first()
        ngram_states = list(range(len(automaton.link)))
        for state in sorted_states:
            if automaton.longest[automaton.link[state]] >= window:
                ngram_states[state] = ngram_states[automaton.link[state]]

        self._items = defaultdict(set)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            ngram_size = min(window, len(sequence))
            for state, length in automaton.stream(sequence):
                if length >= ngram_size:
                    self._items[ngram_states[state], ngram_size].add(item_id)

        self._endings: list[tuple] = [()] * len(automaton.link)
        for state, ngram_size in self._items:
            self._endings[state] += ((state, ngram_size),)
        for state in sorted_states:
            self._endings[state] += self._endings[automaton.link[state]]

    def hits(self, words: Words) -> dict[int, list[dict]]:
        """Return hits by text index, scanning only runs of benchmark words long enough to match."""
        benchmark_vocab = self._automaton.moves[0]
        text_indices = words.owners()
        in_vocab = np.array(
            [word in benchmark_vocab for word in words.vocabulary], bool
        )[words.codes]
        continues_run = (
            in_vocab[1:] & in_vocab[:-1] & (text_indices[1:] == text_indices[:-1])
        )
        starts = np.flatnonzero(in_vocab & ~np.append(False, continues_run))
        ends = np.flatnonzero(in_vocab & ~np.append(continues_run, False)) + 1
        hits_by_text = defaultdict(list)
        for start, end in np.column_stack([starts, ends])[
            ends - starts >= self._shortest
        ].tolist():
            offset = start - words.bounds[text_indices[start]]
            if hits := self._hits_in_stretch(_decode_words(words, start, end), offset):
                hits_by_text[text_indices[start]].append(hits)
        return hits_by_text

    def _hits_in_stretch(self, tokens: Iterator[bytes], offset: int) -> dict | None:
        longest_match = 0
        spans = []
        matched_ngrams = set()
        for end, (state, length) in enumerate(
            self._automaton.stream(tokens), offset + 1
        ):
            for ngram_state, ngram_size in self._endings[state]:
                if ngram_size <= length:
                    longest_match = max(longest_match, length)
                    spans.append({"start": end - ngram_size, "end": end})
                    matched_ngrams.add((ngram_state, ngram_size))
        if not spans:
            return None
        item_ids = set().union(*(self._items[ngram] for ngram in matched_ngrams)) - {
            None
        }
        return {"longest_match": longest_match, "spans": spans, "item_ids": item_ids}


def _decode_words(words: Words, start: int, end: int) -> Iterator[bytes]:
    return map(words.vocabulary.__getitem__, words.codes[start:end].tolist())


def _merge_hits(hits: list[dict]) -> tuple[int, list[tuple[int, int]], list[str]]:
    spans = [span for hit in hits for span in hit["spans"]]
    return (
        max((hit["longest_match"] for hit in hits), default=0),
        merge_spans([span["start"] for span in spans], [span["end"] for span in spans]),
        sorted({item_id for hit in hits for item_id in hit["item_ids"]}),
    )
