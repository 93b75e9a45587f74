"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A word is a run of letters, lower-cased and padded with a space at both ends. Its n-grams are one
to three characters long. A profile lists n-grams by descending frequency, with ties broken by
ascending length and then by code point order.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from vialflow.llm.batches import apply_text_udf, text_chunks
from vialflow.llm.frames import with_struct_fields
from vialflow.llm.words import SPACE

UNDETERMINED = "und"

Profiles = Mapping[str, Sequence[int]]

_CODE_POINT_BITS = 21
_SLICE_CHARACTERS = 2**18


def fit_language_profiles(
    labelled_df: DataFrame, size: int = 1000
) -> dict[str, list[int]]:
    """Return the ``size`` most frequent n-grams per ``lang``, counted over each full ``text``.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Each n-gram's code points are packed into one integer, so profiles are JSON serialisable.
    """

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
        ):
            for lang in rows["lang"].unique():
                texts = rows["text"].filter(pc.equal(rows["lang"], lang))
                ngrams, counts = _count_ngrams(" ".join(texts.to_pylist()))
                columns = {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams,
                    "seen": counts,
                }
                yield pa.record_batch(columns)

    frequency_window = Window.partitionBy("lang").orderBy(desc("seen"), "gram")
    ranked = (
        labelled_df.select(col("lang").cast("string"), col("text").cast("string"))
        .dropna()
        .mapInArrow(count_batch_ngrams, "lang string, gram long, seen long")
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
        .select("lang", row_number().over(frequency_window).alias("rank"), "gram")
        .filter(col("rank") <= size)
    )
    profiles: dict[str, list[int]] = {}
    for lang, _, ngram in sorted(ranked.collect()):
        profiles.setdefault(lang, []).append(ngram)
    return profiles


def identify_language(
    documents: DataFrame, profiles: Profiles, size: int = 400
) -> DataFrame:
    """Add ``lang_pred``, the language closest to the text's ``size`` most frequent n-grams.

    The out-of-place distance sums the rank differences between the text and language profiles. An
    n-gram missing from the language profile gets the maximum penalty. ``score`` is 1 at zero
    distance and 0 if no n-gram is shared. Ties go to the language that sorts first.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if there are
    no profiles. Rows are classified by text alone, so duplicates and null ids have no effect.
    Existing ``lang_pred`` and ``score`` columns are overwritten; other columns are preserved.
    """
    languages = sorted(profiles)
    vocab = np.array(sorted(set().union(*profiles.values())), np.int64)
    max_penalty = max([size, *map(len, profiles.values())])
    # The last row represents out-of-vocabulary n-grams.
    ranks = np.full((len(vocab) + 1, len(languages)), 2 * max_penalty, np.int32)
    for lang_idx, lang in enumerate(languages):
        ranks[np.searchsorted(vocab, profiles[lang]), lang_idx] = np.arange(
            len(profiles[lang])
        )

    def predict(text: str | None) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text or "")
        if not len(ngrams) or not len(vocab):
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        indices = np.searchsorted(vocab, profile)
        indices[vocab.take(indices, mode="clip") != profile] = -1
        rank_diffs = np.abs(ranks[indices] - np.arange(len(profile))[:, None])
        distances = np.minimum(rank_diffs, max_penalty).sum(axis=0)
        return languages[distances.argmin()], 1 - distances.min() / (
            max_penalty * len(profile)
        )

    def predict_batch(texts: pa.Array) -> Sequence:
        return [list(column) for column in zip(*map(predict, texts.to_pylist()))]

    return with_struct_fields(
        documents, apply_text_udf(predict_batch, "lang_pred string, score double")
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts, processing long texts in chunks."""
    padded = f" {text.lower()}  "
    chunk_counts = [
        np.unique(
            _ngrams(padded[start : start + _SLICE_CHARACTERS + 2]), return_counts=True
        )
        for start in range(0, len(padded) - 2, _SLICE_CHARACTERS)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _ngrams(text: str) -> np.ndarray:
    """Return the encoded n-grams at every character position except the first and last."""
    characters = np.frombuffer(text.encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    codes = np.where(is_letter, characters.view("<u4"), SPACE).astype(np.int64)
    bigrams = (codes[:-2] << _CODE_POINT_BITS) | codes[1:-1]
    trigrams = (bigrams << _CODE_POINT_BITS) | codes[2:]
    in_word = is_letter[1:-1]
    return np.concatenate(
        [codes[1:-1][in_word], bigrams[in_word | is_letter[:-2]], trigrams[in_word]]
    )
