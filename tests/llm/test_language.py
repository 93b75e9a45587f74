import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count, count_if

from tests.llm.corpora import (
    assert_other_columns_unchanged,
    create_corpus_df,
    assign_doc_ids,
    add_edge_case_rows,
)
from tests.support import assert_rows
from vialflow.llm.language import identify_language, fit_language_profiles
from vialflow.llm.queries import document_languages, read_table
from vialflow.runtime import create_literal_df

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "É", "字"],
    "bb": ["sz", "rk", "lo", "ß", "1", "-"],
}


def generate_sentence(rng, lang, n_words):
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in filter(None, texts):
        for is_word, letters in groupby(text.lower(), str.isalpha):
            word = f" {''.join(letters)} " if is_word else ""
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def predict_language(text, profiles, size, missing_penalty):
    if not (doc_profile := build_ngram_profile([text], size)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                (
                    abs(lang_profile.index(g) - rank)
                    if g in lang_profile
                    else missing_penalty
                )
                for rank, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, 1 - distance / (missing_penalty * len(doc_profile))


def test_predictions_and_scores_match_reference_implementation(spark):
    rng = random.Random(3)
    labelled_rows = [
        (lang, generate_sentence(rng, lang, 30)) for lang in SYLLABLES for _ in range(5)
    ]
    labelled_rows += [
        labelled_rows[0],
        (None, "qqq " * 999),
        ("aa", None),
        ("cc", "123"),
    ]
    fitted_profiles = fit_language_profiles(
        create_literal_df(spark, labelled_rows, "lang string, text string"), size=40
    )
    reference_profiles = {
        k: build_ngram_profile((t for lang, t in labelled_rows if lang == k), 40)
        for k in SYLLABLES
    }

    texts = [
        generate_sentence(rng, lang, n_words)
        for lang in SYLLABLES
        for n_words in (1, 2, 9, 200)
    ]
    # The dominant language only appears after the first slice of this text.
    mixed_text = generate_sentence(rng, "aa", 60_000) + generate_sentence(
        rng, "bb", 150_000
    )
    rows = add_edge_case_rows(
        assign_doc_ids([*texts, mixed_text, "12 -- ²"]), long_words=10
    )
    actual = identify_language(
        create_corpus_df(spark, rows), fitted_profiles, size=25
    ).collect()

    assert sorted(fitted_profiles) == ["aa", "bb"] and len(actual) == len(rows)
    for row in actual:
        lang, score = predict_language(row.text, reference_profiles, 25, 40)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score))
    assert_other_columns_unchanged(actual, ["lang_pred", "score"])


def test_breaks_ties_alphabetically_and_returns_undetermined_without_profiles(spark):
    tied_df = create_literal_df(
        spark, [("zz", "same"), ("yy", "same")], "lang string, text string"
    )
    docs_df = create_corpus_df(spark, [(1, "same")])
    for train_df, expected in (
        (tied_df, ("yy", 1.0)),
        (tied_df.limit(0), ("und", 0.0)),
    ):
        predictions_df = identify_language(docs_df, fit_language_profiles(train_df))
        assert_rows(predictions_df.select("lang_pred", "score"), [expected])
    assert identify_language(create_corpus_df(spark, []), {"aa": [97]}).collect() == []


def test_accuracy_on_held_out_documents(spark, medium_data):
    labelled_df = read_table(spark, medium_data, "documents")
    held_out_df = (
        document_languages(spark, medium_data)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    n_correct, n_total = held_out_df.agg(
        count_if(col("lang_pred") == col("lang")), count("*")
    ).first()
    assert n_total > 150 and n_correct / n_total >= 0.97
