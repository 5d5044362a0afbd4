"""Corpus pipeline from raw documents to token ids: filter by language, deduplicate, decontaminate, tokenize.

Each stage takes the previous stage's output and the input table directory. All stages except
the last preserve the input schema. Any column may be null, duplicate rows are allowed,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from kerbline.llm.columns import empty_if_null
from kerbline.llm.decontamination import with_contamination
from kerbline.llm.jaccard import drop_near_duplicates
from kerbline.llm.language import fit_language_model, identify_languages
from kerbline.llm.passages import remove_repeated_passages
from kerbline.llm.pieces import encode_texts
from kerbline.llm.queries import read_table, load_standard_piece_model
from kerbline.workspace import stored


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the rest in a ``row`` struct so operators cannot overwrite them."""
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    return packed_df.withColumn("row", col("row").withField("text", lit("")))


def _unpack_columns(packed_df: DataFrame) -> DataFrame:
    """Restore the columns passed to `_pack_columns`, using the current ``text``."""
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages learned from the ``lang`` labels."""
    identified_df = identify_languages(_pack_columns(docs), fit_language_model(docs))
    return _unpack_columns(identified_df.filter("NOT rejected"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages duplicated from an earlier document, update ``n_chars``, and drop documents left empty."""
    deduped_df = remove_repeated_passages(_pack_columns(docs)).filter(
        "removed_words = 0 OR removed_words < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("removed_words") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unpack_columns(deduped_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    flagged_df = with_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter("NOT contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``, and flag whether the encoding round-trips."""
    encoded_df = encode_texts(docs, load_standard_piece_model(), with_decoded=True)
    return encoded_df.withColumn(
        "round_trips", col("decoded") == empty_if_null("text")
    ).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
