"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input schema and
recompute ``n_chars`` if they modify the text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from vialflow.llm.decontamination import decontaminate
from vialflow.llm.frames import materialise
from vialflow.llm.language import UNDETERMINED, identify_language, fit_language_profiles
from vialflow.llm.lines import remove_similar_lines
from vialflow.llm.near_duplicates import drop_near_duplicates
from vialflow.llm.packing import tokenize_and_split, pack_pieces
from vialflow.llm.queries import read_table
from vialflow.runtime import temporary_stages

# Texts scoring below this have almost no overlap with any language profile in the corpus.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    Language profiles are fitted on the ``lang`` labels. If no row is labelled, only null texts
    and texts without letters are dropped.
    """
    profiles = fit_language_profiles(docs)
    if not profiles:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _restore_columns(
        identify_language(_pack_extra_columns(docs), profiles).filter(is_known), docs
    )


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents that are left blank."""
    cleaned_df = remove_similar_lines(_pack_extra_columns(docs))
    return _restore_columns(
        cleaned_df.filter(col("text").rlike(r"\S")), docs, rewritten=True
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove matched spans from the rest."""
    flagged_df = decontaminate(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(
        flagged_df.filter(~col("contaminated")), docs, rewritten=True
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a 2,048-token sequence."""
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_similar_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, materialising each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        with temporary_stages(spark, keep_last=True):
            docs = materialise(stage_fn(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator outputs cannot overwrite them."""
    extra_columns = (_quote_identifier(name) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", struct(*extra_columns).alias("others"))


def _restore_columns(
    packed_df: DataFrame, docs: DataFrame, rewritten: bool = False
) -> DataFrame:
    restored_df = packed_df.select("text", "others.*").select(
        *map(_quote_identifier, docs.columns)
    )
    if rewritten and "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        return restored_df.withColumn("n_chars", n_chars)
    return restored_df


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
