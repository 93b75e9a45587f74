import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_other_columns_unchanged,
    create_corpus_df,
    sort_by_document_key,
    apply_random_edits,
    generate_words,
    assign_doc_ids,
    add_edge_case_rows,
    split_on_whitespace,
)
from tests.support import assert_rows
from vialflow.llm.recompression import choose_anchors, parse
from vialflow.llm.substrings import remove_repeated_passages
from vialflow.llm.words import mix64

WINDOWS = st.integers(1, 40).flatmap(
    lambda size: st.tuples(*[st.integers(1, 3)] * size)
)
CONTEXTS = st.lists(st.integers(1, 3), max_size=12)


def hash_symbols(symbols):
    return mix64(np.array(symbols, np.uint64))


def brute_force_substring_dedup(documents, window):
    seen, results = set(), {}
    for doc_id, text in documents:
        words, removed_positions = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            if (passage := " ".join(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results[doc_id, text] = (len(words), len(removed_positions), remaining_words)
    return results


@settings(max_examples=500, deadline=None)
@given(WINDOWS, CONTEXTS, CONTEXTS, st.integers(0, 99))
def test_window_anchor_is_independent_of_context(window, prefix, suffix, shift):
    def get_anchor(symbols, start):
        anchor_indices, anchor_hashes = choose_anchors(
            hash_symbols([s + shift for s in symbols]), len(window)
        )
        return anchor_hashes[anchor_indices[start]]

    assert get_anchor(window, 0) == get_anchor([*prefix, *window, *suffix], len(prefix))


def test_recompression_shortens_text_and_adjacent_windows_share_anchors():
    word_hashes = hash_symbols(np.random.default_rng(1).zipf(1.2, 50_000))
    level_sizes = [len(level.names) for level in parse(word_hashes)]
    anchor_indices, _ = choose_anchors(word_hashes, 20)
    assert (
        level_sizes == sorted(level_sizes, reverse=True)
        and level_sizes[-1] < level_sizes[0] / 3
    )
    assert np.count_nonzero(np.diff(anchor_indices)) < len(word_hashes) / 6
    assert [len(level.names) for level in parse(hash_symbols([7] * 1000))][1] == 1


@pytest.mark.parametrize("window", [20, 3])
def test_substring_dedup_matches_brute_force(spark, window):
    rng = random.Random(12)
    source = generate_words(rng, 300)
    texts = [apply_random_edits(rng, source, rng.randrange(30)) for _ in range(20)]
    for size in [19, 20, 21, 60] * 25:
        passage = generate_words(rng, size)
        texts += [
            generate_words(rng, n) + passage + generate_words(rng, 9 - n)
            for n in (0, 4, 9)
        ]
    texts += [
        generate_words(rng, 3000, vocabulary=3),
        ["a"] * 99,
        ["a", "b", "c"] * 30,
        source * 2,
    ]
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
    rows = add_edge_case_rows(assign_doc_ids([*texts, texts[0], texts[0].upper()]))

    actual = remove_repeated_passages(create_corpus_df(spark, rows), window).collect()
    expected = brute_force_substring_dedup(sort_by_document_key(spark, rows), window)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_words, row.n_removed, split_on_whitespace(row.text)) == expected[
            row.doc_id, row.given
        ]
    assert_other_columns_unchanged(actual, ["n_words", "n_removed", "spans"])


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(2, " é\na b\tc  end\n"), (1, "a b c"), (3, None), (4, "")]
    cleaned_df = remove_repeated_passages(create_corpus_df(spark, rows), window=3)
    expected = [(2, " é\n  end\n", [(1, 4)]), *((*row, []) for row in rows[1:])]
    assert_rows(cleaned_df.select("doc_id", "text", "spans"), expected)
    assert remove_repeated_passages(create_corpus_df(spark, [])).collect() == []
