"""Queries that run the operators with production settings on a folder of ``<table>.parquet`` data.

Where an operator returns texts or token ids, its query returns digests of them, so that two runs
are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from vialflow.llm.decontamination import decontaminate
from vialflow.llm.language import identify_language, fit_language_profiles
from vialflow.llm.lines import remove_similar_lines
from vialflow.llm.near_duplicates import find_near_duplicates
from vialflow.llm.neighbours import nearest_neighbours
from vialflow.llm.packing import tokenize_and_split, pack_pieces
from vialflow.llm.quality import fit_quality_model, grade_documents
from vialflow.llm.substrings import remove_repeated_passages
from vialflow.llm.token_shards import write_token_shards
from vialflow.llm.urls import ALLOW, BLOCK, apply_url_rules
from vialflow.runtime import create_literal_df, new_scratch_path
from vialflow.sources import files
from vialflow.sources.store import table_path

# Ordinal grades derived from the quality and toxic flags in the labels table.
JUNK, TOXIC, CLEAN = 0, 1, 2

# Each rule is (host, path, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(table_path(folder, name))


def held_out() -> Column:
    """Flag documents in the 20% holdout set, which is excluded from all model training.

    The flag is null for a null id, so those rows are excluded from training too.
    """
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    documents = read_table(spark, folder, "documents")
    predictions = identify_language(
        documents, fit_language_profiles(documents.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict expected grades (junk 0, toxic 1, clean 2); flag likely clean documents to keep."""
    documents = read_table(spark, folder, "documents")
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 1), TOXIC)
        .when((quality == 1) & (toxic == 0), CLEAN)
    )
    ratings = (
        read_table(spark, folder, "labels")
        .filter(~held_out())
        .withColumn("grade", grade)
    )
    graded = grade_documents(
        documents, fit_quality_model(documents, ratings), good_from=CLEAN
    )
    keep = (col("tail_probability") >= 0.5).alias("keep")
    return graded.select(
        "doc_id", held_out(), "expected_grade", "tail_probability", keep
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path and ``URL_RULES`` verdict. Unmatched pages are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    pieces = tokenize_and_split(read_table(spark, folder, "documents"), end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a 0.8 similarity threshold."""
    components = find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return components.select("doc_id", "n_shingles", "component_id", is_canonical)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings.filter(col("vec_id") % 100 == 0), embeddings)


def stored_tokens(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read each document back and checksum its token ids.

    Without ``output``, the shards go to a scratch folder that is removed on application exit.
    """
    documents = read_table(spark, folder, "documents")
    store = write_token_shards(
        documents, output or new_scratch_path(spark, "tokens"), end_id=1
    )
    if not output:
        files.remove_at_exit(spark, store.folder)
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document, at a 0.8 similarity threshold."""
    cleaned = remove_similar_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 13-gram benchmark overlap and a digest of the matched items."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontaminate(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of 20+ words; return word counts and a digest of what remains."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalised_text, lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)
