"""Score document quality using ordinal regression on hashed text features."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from vialflow.llm.batches import broadcast_object, apply_text_udf
from vialflow.llm.frames import materialise, with_struct_fields
from vialflow.llm.ordinal import OrdinalModel, SparseRows
from vialflow.llm.words import LOWER_ALPHANUMERIC, join_texts, split_joined

# Feature vector layout: hashed words, then byte values, then log2 bins of word frequency.
_WORD_HASH_BITS = 20
_NUM_WORD_FEATURES = 2**_WORD_HASH_BITS
_BYTE_VALUES = 256
_NUM_LOG2_BINS = 64

# A word is selected if the mean grade rank of its texts is this many standard errors from the
# overall mean. The word's mean is smoothed with a few pseudo-observations of average grade.
_MIN_EVIDENCE = 3
_PRIOR_COUNT = 5
_WORD_WEIGHT_SCALE = 3


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    *,
    penalty: float = 0.01,
    max_examples: int = 10_000,
    max_features: int = 5_000_000,
) -> OrdinalModel:
    """Fit a model to ``ratings``, which map ``doc_id`` to a numeric ``grade`` (higher is better).

    Training runs on the driver, on a bounded sample in deterministic pseudo-random order: at most
    ``max_examples`` ratings, whose texts have at most ``max_features`` non-zero features in total.

    Ratings are deduplicated, and ignored if they contain a null or match no document. Conflicting
    grades for a document are all used. With only one distinct grade, the model always predicts it.
    """
    sort_key = xxhash64("doc_id", "grade").alias("order")
    sample = (
        ratings.select("doc_id", col("grade").cast("double"))
        .dropna()
        .distinct()
        .select("*", sort_key)
        .orderBy("order")
        .limit(max_examples)
    )
    features = apply_text_udf(_feature_lists, "columns array<int>, values array<float>")
    examples = materialise(
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select(
            xxhash64("order", "text").alias("order"),
            "grade",
            features.alias("features"),
        )
        .select("order", "grade", "features.*", size("features.columns").alias("size"))
    )
    running_size = F.sum("size").over(Window.orderBy("order"))
    train_keys = (
        examples.select("order", "size").distinct().orderBy("order").limit(max_examples)
    )
    train_keys = train_keys.withColumn("so_far", running_size).filter(
        col("so_far") <= max_features
    )
    train_set = examples.join(
        broadcast(train_keys), "order", "left_semi"
    ).dropDuplicates(["order"])

    table = train_set.toArrow().sort_by("order")
    columns, values = (
        table[name].combine_chunks().flatten() for name in ("columns", "values")
    )
    rows = np.repeat(np.arange(len(table)), table["size"].to_numpy())
    matrix = SparseRows(
        len(table), rows, columns.to_numpy().astype(np.intp), values.to_numpy()
    )
    grades = table["grade"].to_numpy()
    return OrdinalModel.fit(matrix, grades, _weight_scales(matrix, grades), penalty)


def grade_documents(
    documents: DataFrame, model: OrdinalModel, good_from: float
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, which is ``P(grade >= good_from)``.

    A null or empty text gets the lowest grade with probability 1. Both columns are null if the
    model was fitted on no ratings. Each row is scored on its full text alone, so duplicates and
    null ids have no effect. Input columns are preserved, unless they have one of these two names.
    """
    broadcast_model = broadcast_object(documents.sparkSession, model)

    def predict_batch(texts: pa.Array) -> Sequence:
        grades = broadcast_model.value.grades
        if not len(grades):
            return [[None] * len(texts)] * 2
        tail_probs = broadcast_model.value.tails(text_features(texts))
        tail_probs[pc.binary_length(texts).fill_null(0).to_numpy() == 0, 1:] = 0
        expected = (tail_probs * np.diff(grades, prepend=0)).sum(axis=1)
        return expected, tail_probs[:, grades >= good_from].max(axis=1, initial=0)

    return with_struct_fields(
        documents,
        apply_text_udf(predict_batch, "expected_grade double, tail_probability double"),
    )


def text_features(texts: pa.Array) -> SparseRows:
    """Extract three distributions from each text, as square roots of relative frequencies.

    The distributions are over hashed lower-cased words, byte values (to capture case and
    punctuation) and log2 bins of word frequency (to capture repetition).
    """
    data, offsets = join_texts(texts)
    words = split_joined(data.translate(LOWER_ALPHANUMERIC), offsets)
    keys = (words.owners() << _WORD_HASH_BITS) | (
        words.hashes() % _NUM_WORD_FEATURES
    ).view(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    rows = keys >> _WORD_HASH_BITS
    word_freqs = counts / np.diff(words.bounds)[rows]

    byte_values = np.frombuffer(data, np.uint8)
    dense = np.zeros((len(texts), _BYTE_VALUES + _NUM_LOG2_BINS))
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        byte_counts = np.bincount(byte_values[start:end], minlength=_BYTE_VALUES)
        dense[row, :_BYTE_VALUES] = byte_counts / (end - start)
    log2_bins = np.where(counts > 1, 1 - np.frexp(word_freqs)[1], _NUM_LOG2_BINS - 1)
    np.add.at(dense, (rows, _BYTE_VALUES + log2_bins), word_freqs)
    dense_rows, dense_columns = np.nonzero(dense)
    return SparseRows(
        len(texts),
        np.concatenate([rows, dense_rows]),
        np.concatenate([keys % _NUM_WORD_FEATURES, _NUM_WORD_FEATURES + dense_columns]),
        np.sqrt(np.concatenate([word_freqs, dense[dense_rows, dense_columns]])),
    )


def _weight_scales(features: SparseRows, grades: np.ndarray) -> np.ndarray:
    """Compute feature scales, so that words strongly associated with grade are regularised less.

    Otherwise the model would overfit to a text's many noise words over its few informative ones.
    """
    _, labels, counts = np.unique(grades, return_inverse=True, return_counts=True)
    scales = np.ones(_NUM_WORD_FEATURES + _BYTE_VALUES + _NUM_LOG2_BINS)
    if len(counts) > 1:
        ranks = (np.cumsum(counts) - counts / 2)[labels]
        z_scores = (ranks - ranks.mean()) / ranks.std()
        doc_freqs = np.bincount(features.columns, minlength=len(scales)) + _PRIOR_COUNT
        means = (
            np.bincount(features.columns, z_scores[features.rows], len(scales))
            / doc_freqs
        )
        is_significant = np.abs(means) * np.sqrt(doc_freqs) >= _MIN_EVIDENCE
        scales[:_NUM_WORD_FEATURES] = (
            is_significant * _WORD_WEIGHT_SCALE * means**2
        )[:_NUM_WORD_FEATURES]
    return scales


def _feature_lists(texts: pa.Array) -> Sequence:
    features = text_features(texts)
    order = np.argsort(features.rows, kind="stable")
    offsets = np.searchsorted(features.rows[order], np.arange(len(texts) + 1))
    arrays = features.columns.astype(np.int32), features.values.astype(np.float32)
    return [pa.ListArray.from_arrays(offsets, values[order]) for values in arrays]
