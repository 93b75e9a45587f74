import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_other_columns_unchanged,
    create_corpus_df,
    lower_ascii,
    generate_words,
    assign_doc_ids,
    add_edge_case_rows,
)
from tests.support import assert_rows, get_physical_plan
from vialflow.llm.automaton import SuffixAutomaton
from vialflow.llm.decontamination import decontaminate
from vialflow.llm.queries import benchmark_overlap
from vialflow.runtime import create_literal_df


def create_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_decontaminate(text, items, window):
    words = normalised_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, normalised_words(item)) for item_id, item in items):
        width = min(window, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(words) - width + 1 if width else 0):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    remaining_words = [
        word for pos, word in enumerate(words) if pos not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        remaining_words,
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_finds_longest_match_ending_at_each_token(items, text):
    def longest_match_length(end):
        return max(
            n
            for n in range(end + 1)
            for item in ["", *items]
            if text[end - n : end] in item
        )

    lengths = [length for _, length in SuffixAutomaton(items).stream(text)]
    assert lengths == [longest_match_length(end) for end in range(1, len(text) + 1)]


@pytest.mark.parametrize("options", [{}, {"part_bytes": 300}])
def test_decontamination_matches_brute_force(spark, options):
    rng = random.Random(11)
    sequences = [
        generate_words(rng, size, 9) for size in (3, 4, 5, 6, 6, 7, 20, 40, 90)
    ]
    items = list(
        enumerate(map(" ".join, [*sequences, sequences[-1][5:30], ["w1"] * 9]), 5)
    )
    items += [items[0], (1, None), (2, "?!"), (None, "ONE"), (3, "ünï")]

    def generate_text():
        excerpt = rng.choice(sequences)[rng.choice([0, 0, 2]) :][: rng.randrange(25)]
        words = (
            generate_words(rng, rng.randrange(200), 12)
            + excerpt
            + generate_words(rng, 2, 12)
        )
        return "".join(
            rng.choice([w, w.upper()]) + rng.choice([" ", ", ", "\n_"]) for w in words
        )

    rows = add_edge_case_rows(
        assign_doc_ids([generate_text() for _ in range(80)]), long_words=20_000
    )
    actual = decontaminate(
        create_corpus_df(spark, rows), create_benchmark_df(spark, items), 6, **options
    ).collect()
    assert len(actual) == len(rows) and {
        row.contaminated for row in actual if row.n_hit
    } == {0, 1}
    for row in actual:
        expected = brute_force_decontaminate(row.given, items, 6)
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            normalised_words(row.text),
        ) == expected
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)
    assert_other_columns_unchanged(actual, ["n_words", "spans"])


def test_removes_matched_spans_and_preserves_remaining_text(spark):
    rows = [
        (1, "Sí: Two, THREE\nfour five!  " + "x " * 75),
        (2, "two three four five" + " x" * 77),
    ]
    rows += [(3, "two three"), (4, "four"), (5, None)]
    benchmark_df = create_benchmark_df(spark, [(1, "one two three four five six")])
    actual_df = decontaminate(create_corpus_df(spark, rows), benchmark_df, window=3)
    assert_rows(
        actual_df.select("doc_id", "text", "longest_match", "spans", "contaminated"),
        [
            (1, "Sí: !  " + "x " * 75, 4, [(1, 5)], True),
            (2, " x" * 77, 4, [(0, 4)], False),
            *((*row, 0, [], False) for row in rows[2:]),
        ],
    )
    unchanged_df = decontaminate(
        create_corpus_df(spark, rows), create_benchmark_df(spark, [])
    )
    assert_rows(unchanged_df.select("doc_id", "text"), rows)
    assert decontaminate(create_corpus_df(spark, []), benchmark_df).collect() == []


def test_corpus_is_not_shuffled(spark, small_data):
    assert "Exchange" not in get_physical_plan(benchmark_overlap(spark, small_data))
