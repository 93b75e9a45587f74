"""Helpers for building small synthetic corpora with edge-case rows and conflicting columns."""

import os
import random
import re
from functools import cache
from pathlib import Path

from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from vialflow.llm.frames import document_key
from vialflow.runtime import create_literal_df

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    document place line count size row rank offset bucket start length ids found salt address
    score lang_pred expected_grade host verdict kept n_words n_removed spans vector id odd.name
""".split()


def generate_words(rng, count, vocabulary=5000):
    """Generate random words with a long-tailed frequency distribution."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(count)]


def apply_random_edits(rng, words, n_edits):
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def assign_doc_ids(texts, seed=0):
    """Return ``(doc_id, text)`` rows with random ids whose numeric and string orders differ."""
    ids = random.Random(seed).sample(range(-20, 10 * len(texts)), len(texts))
    return list(zip(ids, texts))


def add_edge_case_rows(rows, long_words=200_000):
    """Add null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    long_text = " ".join(generate_words(random.Random(1), long_words, vocabulary=10**6))
    edge_case_texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "Ünï\u00a0çödé\u2028字 😀",
        "one",
        "one",
        long_text,
    ]
    duplicate_rows = [
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, rows[3][1]),
        (None, None),
    ]
    return [*rows, *enumerate(edge_case_texts, 2**40), *duplicate_rows]


def add_conflicting_columns(df):
    """Add a constant string column for each conflicting name, then repartition."""
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def create_corpus_df(spark, rows):
    """Create a documents DataFrame with conflicting columns and the original text in ``given``."""
    docs_df = create_literal_df(spark, rows, "doc_id long, text string")
    return add_conflicting_columns(docs_df.withColumn("given", col("text")))


def assert_other_columns_unchanged(rows, output_columns):
    """Assert that all conflicting columns other than ``output_columns`` are unchanged."""
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(output_columns)
    )


def sort_by_document_key(spark, rows):
    """Return distinct rows sorted by document key, which determines the earliest duplicate."""
    keyed_rows = (
        create_corpus_df(spark, rows).select(document_key(), "doc_id", "text").collect()
    )
    sorted_rows = list(
        dict.fromkeys(row[1:] for row in sorted(keyed_rows, key=lambda row: row[0]))
    )
    ids = [doc_id for doc_id, _ in sorted_rows]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))
    return sorted_rows


def split_on_whitespace(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenizer_file(name="word_bpe_49k.json"):
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def library_ids(text, name="word_bpe_49k.json"):
    """Return reference token ids by encoding the full text in a single ``tokenizers`` call."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
