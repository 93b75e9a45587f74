import math

import numpy as np
import pytest

from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_rows
from vialflow.llm.neighbours import nearest_neighbours
from vialflow.runtime import create_literal_df


def vectors(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_knn(queries, rows, k):
    for query_id, query in queries:
        candidates = {
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        }
        for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, distance


@pytest.mark.parametrize("blocks", [{}, {"query_block": 9, "corpus_block": 600}])
def test_quantised_search_matches_brute_force(spark, blocks):
    rng = np.random.default_rng(8)
    random_vectors = rng.normal(size=(900, 12)) * 10.0 ** rng.integers(
        -3, 4, size=(900, 1)
    )
    # These vectors differ by far less than one 8-bit quantisation step.
    near_duplicates = random_vectors[0] * (1 + rng.normal(size=(200, 12)) * 1e-7)
    duplicates = np.tile(random_vectors[1], (300, 1))
    rows = list(
        enumerate(
            rng.permutation(
                np.vstack([random_vectors, near_duplicates, duplicates])
            ).tolist()
        )
    )
    queries = rows[::40]
    actual_df = nearest_neighbours(
        vectors(spark, queries), vectors(spark, rows), 7, **blocks
    )
    assert_rows(actual_df, list(brute_force_knn(queries, rows, 7)))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(5, [1.0, 0.0]), (3, [0.0, 1.0]), (2, [0.0, -1.0]), (4, [1.0, 2.0, 3.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = vectors(
        spark, [*rows, rows[0], (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    assert_rows(
        nearest_neighbours(vectors_df, vectors_df),
        list(brute_force_knn(rows, rows, 10)),
    )
    assert nearest_neighbours(vectors_df, vectors(spark, [])).collect() == []
    assert nearest_neighbours(vectors(spark, []), vectors_df).collect() == []
