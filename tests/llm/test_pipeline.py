import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_other_columns_unchanged,
    library_ids,
    add_conflicting_columns,
)
from vialflow.llm.frames import materialise
from vialflow.runtime import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed, n_words):
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "klmnst" for vowel in "aiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


BENCHMARK_ITEM = generate_text("item", 15)
TEXTS = {
    1: f"{generate_text(1, 60)}\n{generate_text('footer', 12)}",
    2: f"{generate_text(2, 60)}\n{generate_text('footer', 12)} kimi",
    3: generate_text(3, 90),
    4: generate_text(3, 90),
    5: generate_text(3, 90).replace("a ", "a\n"),
    6: f"{generate_text(6, 30)} {BENCHMARK_ITEM}",
    7: f"{BENCHMARK_ITEM} {generate_text(7, 3000)}",
    8: "это совсем другой язык",
    9: "12 + 34",
    10: "",
    11: None,
    None: generate_text(12, 20),
}
EXPECTED_IDS_BY_STAGE = {
    "language_id": {1, 2, 3, 4, 5, 6, 7, None},
    "line_dedup": {1, 2, 3, 5, 6, 7, None},
    "near_dedup": {1, 2, 3, 6, 7, None},
    "decontamination": {1, 2, 3, 7, None},
}
FINAL_TEXTS = {doc_id: TEXTS[doc_id] for doc_id in (1, 3, None)}
FINAL_TEXTS |= {2: generate_text(2, 60), 7: f" {generate_text(7, 3000)}"}


def write_corpus(spark, folder, texts):
    rows = [
        (doc_id, text, None if doc_id == 8 else "xx", None, len(text or ""))
        for doc_id, text in texts
    ]
    add_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    folder = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (1, TEXTS[1])]
    )
    stage_outputs = []

    def spy_materialise(df):
        stage_outputs.append(materialise(df))
        return stage_outputs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "materialise", spy_materialise)
        assert corpus_pipeline.run(spark, folder) is stage_outputs[-1]
    return dict(zip(dict(corpus_pipeline.STAGES), stage_outputs, strict=True))


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_stage_drops_expected_documents_and_preserves_schema(spark, outputs, name):
    rows = outputs[name].collect()
    assert {row.doc_id for row in rows} == EXPECTED_IDS_BY_STAGE[name]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert (
        outputs[name].dtypes
        == add_conflicting_columns(
            create_literal_df(spark, [], DOCUMENTS_SCHEMA)
        ).dtypes
    )
    assert_other_columns_unchanged(rows, [])


def test_sequences_contain_each_cleaned_text_exactly_once(outputs):
    tokens_by_doc = {}
    for piece in outputs["packing"].orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
        assert piece.offset + piece.length <= 2048
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in FINAL_TEXTS.items()
    }


def test_language_filter_only_drops_texts_without_letters_when_unlabelled(spark):
    rows = [(doc_id, text, None, None, None) for doc_id, text in TEXTS.items()]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_literal_df(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert {row.doc_id for row in filtered_df.collect()} == EXPECTED_IDS_BY_STAGE[
        "language_id"
    ] | {8}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
