import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from tests.llm.corpora import (
    assert_other_columns_unchanged,
    create_corpus_df,
    generate_words,
    add_edge_case_rows,
)
from tests.support import assert_rows
from vialflow.llm.ordinal import OrdinalModel, SparseRows
from vialflow.llm.quality import fit_quality_model, grade_documents
from vialflow.llm.queries import document_grades, read_table
from vialflow.runtime import create_literal_df


def create_ratings_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, grade int")


def test_fit_recovers_weights_and_thresholds_from_simulated_grades():
    rng, n_samples = np.random.default_rng(5), 20_000
    dense = rng.normal(size=(n_samples, 3))
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.2, 2.0]
    levels = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=n_samples))
    features = SparseRows(
        n_samples, *np.indices(dense.shape).reshape(2, -1), dense.ravel()
    )
    model = OrdinalModel.fit(
        features, np.array([1, 2, 3, 5])[levels], np.ones(3), penalty=0.01
    )
    assert model.grades.tolist() == [1, 2, 3, 5]
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)
    assert (np.diff(model.tails(features)) < 0).all()


def test_predicts_grades_for_unseen_documents(spark):
    rng = random.Random(2)

    def generate_text(grade):
        return " ".join(
            generate_words(rng, 40) + ["fine"] * 4 * grade + ["poor"] * 4 * (3 - grade)
        )

    rows = add_edge_case_rows(
        [(doc_id, generate_text(doc_id % 4)) for doc_id in range(280)]
    )
    ratings = [(doc_id, doc_id % 4) for doc_id in range(4, 240)]
    ratings += [ratings[0], (None, 3), (8, None), (999, 0), (2**40, 0)]
    docs_df = create_corpus_df(spark, rows)
    model = fit_quality_model(docs_df, create_ratings_df(spark, ratings))
    graded_rows = grade_documents(docs_df, model, good_from=2).collect()

    assert len(graded_rows) == len(rows)
    assert all(
        0 <= r.expected_grade <= 3 and 0 <= r.tail_probability <= 1 for r in graded_rows
    )
    for row in (row for row in graded_rows if row.doc_id in range(240, 280)):
        assert round(row.expected_grade) == row.doc_id % 4
        assert (row.tail_probability > 0.5) == (row.doc_id % 4 >= 2)
    assert {
        (r.expected_grade, r.tail_probability) for r in graded_rows if not r.text
    } == {(0, 0)}
    assert_other_columns_unchanged(graded_rows, ["expected_grade"])
    assert (
        grade_documents(create_corpus_df(spark, []), model, good_from=2).collect() == []
    )


@pytest.mark.parametrize(
    "known, bounds, expected",
    [
        ([], {}, (None, None)),
        ([(1, 4), (2, 4)], {}, (4.0, 1.0)),
        ([(1, 0), (2, 1)], {"max_features": 1}, (None, None)),
    ],
)
def test_handles_empty_or_single_grade_training_data(spark, known, bounds, expected):
    docs_df = create_corpus_df(spark, [(1, "some text"), (2, "more text")])
    model = fit_quality_model(docs_df, create_ratings_df(spark, known), **bounds)
    graded_df = grade_documents(docs_df, model, good_from=2)
    assert_rows(graded_df.select("expected_grade", "tail_probability"), [expected] * 2)


def test_separates_held_out_junk_and_toxic_documents_from_clean_ones(spark, large_data):
    labels_df = read_table(spark, large_data, "labels")
    held_out_df = (
        document_grades(spark, large_data).filter("held_out").join(labels_df, "doc_id")
    )
    category = when(col("quality") == 0, "junk").when(col("toxic") == 1, "toxic")
    keep_rates = dict(
        held_out_df.groupBy(category).agg(avg(col("keep").cast("int"))).collect()
    )
    assert (
        keep_rates[None] >= 0.97
        and keep_rates["junk"] <= 0.05
        and keep_rates["toxic"] <= 0.15
    )
