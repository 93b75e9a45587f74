import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_other_columns_unchanged,
    create_corpus_df,
    sort_by_document_key,
    apply_random_edits,
    lower_ascii,
    generate_words,
    assign_doc_ids,
    add_edge_case_rows,
    split_on_whitespace,
)
from vialflow.llm.minhash import ShingleSimilarity, hamming_distances, stack_sketches
from vialflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingles(text, width):
    words = split_on_whitespace(lower_ascii(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_duplicates(documents, width):
    shingle_sets = [shingles(text, width) for _, text in documents]
    roots = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_common = len(left & right)
        if n_common and 5 * n_common >= 4 * (len(left) + len(right) - n_common):
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return {
        document: (len(shingle_sets[index]), documents[root][0], root == index)
        for index, (document, root) in enumerate(zip(documents, roots))
    }


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(9), []
    # Clusters of variants with similarities both above and below the threshold.
    for cluster_size in (150, 30, 5, 2):
        original = generate_words(rng, 100)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 7))
            for _ in range(cluster_size)
        ]
    # A transitive chain with disjoint endpoints, plus documents that only share one passage.
    stream = generate_words(rng, 600)
    passage = generate_words(rng, 60)
    texts += [stream[start : start + 100] for start in range(0, 500, 10)]
    texts += [passage + generate_words(rng, 15) for _ in range(40)]
    texts = [" ".join(words) for words in texts]
    texts += [
        texts[0].upper().replace(" ", "\n\t"),
        "a b",
        "A B",
        "a b c",
        "é",
        "É",
        "x " * 9,
    ]
    texts += [
        "x " * 99,
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f",
        *[texts[-1]] * 50,
    ]
    return add_edge_case_rows(assign_doc_ids(texts))


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 6000, "tile_rows": 16}])
def test_connected_components_match_brute_force(spark, rows, sizes):
    expected = brute_force_near_duplicates(sort_by_document_key(spark, rows), width=4)
    actual = find_near_duplicates(
        create_corpus_df(spark, rows), shingle_words=4, **sizes
    ).collect()
    assert len(actual) == len(rows)
    assert {
        (r.doc_id, r.text): (r.n_shingles, r.component_id, r.kept) for r in actual
    } == expected
    assert_other_columns_unchanged(actual, ["kept"])


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (2, "the same"),
        (1, "The same"),
        (1, "The same"),
        (3, None),
        (4, None),
        (None, "own"),
    ]
    deduplicated_rows = drop_near_duplicates(create_corpus_df(spark, rows)).collect()
    assert sorted(str(row.doc_id) for row in deduplicated_rows) == [
        "1",
        "3",
        "4",
        "None",
    ]
    assert_other_columns_unchanged(deduplicated_rows, [])


def test_lsh_and_sketch_filters_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    similarity = ShingleSimilarity(Fraction(4, 5), width=1)

    def count_candidate_pairs(n_common):
        spans = range(90), range(90 - n_common, 180 - n_common)
        texts = [
            " ".join(f"{pair}-{n}" for n in span)
            for span in spans
            for pair in range(1000)
        ]
        _, _, buckets, sketches = similarity.sign(pa.array(texts))
        sketches = stack_sketches(sketches)
        within_limit = (
            hamming_distances(sketches[:1000], sketches[1000:])
            <= similarity.sketch_limit
        )
        return sum(
            within_limit[n] and any(buckets[n] == buckets[1000 + n])
            for n in range(1000)
        )

    assert (count_candidate_pairs(n_common=80), count_candidate_pairs(n_common=60)) == (
        1000,
        0,
    )
