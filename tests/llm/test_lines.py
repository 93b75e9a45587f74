import random
import re
from fractions import Fraction

import pytest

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
from tests.support import assert_rows, get_physical_plan, settings
from vialflow.llm import lines
from vialflow.llm.lines import remove_similar_lines


def brute_force_line_dedup(documents, threshold):
    seen_word_sets, results = [], {}

    def is_near_duplicate(line):
        words = set(split_on_whitespace(line))
        seen_word_sets.append(words)
        overlaps = (
            (len(words & other), len(words) + len(other))
            for other in seen_word_sets[:-1]
        )
        return any(
            n_common and n_common >= threshold * (total - n_common)
            for n_common, total in overlaps
        )

    for doc_id, text in documents:
        doc_lines = [] if text is None else text.split("\n")
        remaining_lines = [line for line in doc_lines if not is_near_duplicate(line)]
        results[doc_id, text] = (
            text and "\n".join(remaining_lines),
            len(doc_lines),
            len(doc_lines) - len(remaining_lines),
        )
    return results


@pytest.fixture(scope="module")
def rows():
    rng, corpus_lines = random.Random(10), [
        "",
        " \r",
        "a b c d",
        "d c b a e",
        "a a b\tb c d",
        "A B C D",
    ]
    for n_variants, size in [
        (150, 20),
        (40, 9),
        (20, 300),
        *[(3, size) for size in range(1, 60)],
    ]:
        original = generate_words(rng, size)
        variants = (
            apply_random_edits(rng, original, rng.randrange(size // 3 + 2))
            for _ in range(n_variants)
        )
        corpus_lines += map(" ".join, variants)
    corpus_lines += rng.choices(corpus_lines, k=60)
    rng.shuffle(corpus_lines)
    texts = [
        "\n".join(corpus_lines[start : start + 5])
        for start in range(0, len(corpus_lines), 5)
    ]
    rows = add_edge_case_rows(assign_doc_ids(texts), long_words=20_000)
    return [*rows, (2**41, max((text or "" for _, text in rows), key=len) + " more")]


@pytest.mark.parametrize(
    "threshold, options", [("0.8", {}), ("0.6", {"counter_bits": 3, "slice_rows": 5})]
)
def test_line_dedup_matches_brute_force(spark, rows, threshold, options):
    expected = brute_force_line_dedup(
        sort_by_document_key(spark, rows), Fraction(threshold)
    )
    actual = remove_similar_lines(
        create_corpus_df(spark, rows), float(threshold), **options
    ).collect()
    assert len(actual) == len(rows)
    assert {
        (r.doc_id, r.given): (r.text, r.n_lines, r.n_removed) for r in actual
    } == expected
    assert_other_columns_unchanged(actual, ["n_removed"])


@pytest.mark.parametrize("longer_first", [False, True])
def test_lines_at_threshold_match_on_last_token_of_longer_prefix(spark, longer_first):
    # The extra words are the rarest, so they fill all but the last prefix position. Adding one more
    # drops the pair below the threshold. Set sizes straddle the switch to a two-word bitmap.
    rows, expected = [], []
    for max_extra in range(1, 40):
        for n_extra in (max_extra, max_extra + 1):
            words = [f"w{len(rows)}_{n}" for n in range(4 * max_extra + n_extra)]
            pair = [" ".join(words[: 4 * max_extra]), "\t".join(words)]
            expected.append((len(rows), int(n_extra == max_extra)))
            rows.append(
                (len(rows), "\n".join(sorted(pair, key=len, reverse=longer_first)))
            )
    assert_rows(
        remove_similar_lines(create_corpus_df(spark, rows)).select(
            "doc_id", "n_removed"
        ),
        expected,
    )


def test_removed_lines_still_match_later_lines_and_plans_are_jvm_only(
    spark, monkeypatch
):
    plans, materialise = [], lines.materialise
    monkeypatch.setattr(
        lines,
        "materialise",
        lambda df: plans.append(get_physical_plan(df)) or materialise(df),
    )
    rows = [(1, "a b c d"), (2, "a b c d e\n\nnew"), (3, "a b c d e f\nnew\nb c d")]
    cleaned_df = remove_similar_lines(create_corpus_df(spark, rows), counter_bits=8)
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "a b c d"), (2, "\nnew"), (3, "b c d")],
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(plans))
    assert not any(
        "AS levels" in plan for plan in plans
    ), "the counters are copied into each row"


def test_reuses_word_set_and_prefix_shuffles(spark, monkeypatch):
    reused_shuffle_keys = set()
    materialise = lines.materialise

    def spy_materialise(df):
        df.collect()
        # Subquery plans are needed too, and ``get_physical_plan`` stops after the first plan.
        plan = df._jdf.queryExecution().executedPlan().toString()
        reused_shuffle_keys.update(
            re.findall(r"ReusedExchange .*hashpartitioning\((\w+)#\w+, \d+\)", plan)
        )
        return materialise(df)

    monkeypatch.setattr(lines, "materialise", spy_materialise)
    # Seven-word and eight-word sets fall into different size bands.
    rows = [
        (1, "a b c d e f g\n1 2 3 4 5 6 7 8"),
        (2, "a\vb\fc\td e f g h\r\n\f\n1 2 3 4 5 6 7"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = remove_similar_lines(create_corpus_df(spark, rows))
    assert_rows(cleaned_df.select("doc_id", "text"), [rows[0], (2, "\f")])
    assert reused_shuffle_keys >= {"digest", "token"}
