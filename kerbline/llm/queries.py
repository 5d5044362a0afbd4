"""Text-processing queries over a directory of tables, such as ``documents``, ``benchmark``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
)

from kerbline.llm import urls
from kerbline.llm.chat import format_chats
from kerbline.llm.columns import encode_utf8
from kerbline.llm.decontamination import with_contamination
from kerbline.llm.jaccard import find_near_duplicate_groups
from kerbline.llm.language import fit_language_model, identify_languages
from kerbline.llm.license_rules import BASE_PHRASE_RULES, RULES
from kerbline.llm.licenses import scan_licenses
from kerbline.llm.passages import remove_repeated_passages
from kerbline.llm.piece_model import PieceModel, read_piece_model
from kerbline.llm.pieces import encode_texts
from kerbline.llm.search import quantise_embeddings, find_top_matches
from kerbline.llm.sharding import assign_hilbert_shards
from kerbline.workspace import stored

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)
# Hostname keywords that indicate gambling, adult, drug and advertising sites.
BLOCKED_HOST_WORDS = (
    "bets",
    "betting",
    "casino",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "spam",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, stored as a Parquet file or a directory of Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_standard_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-token SentencePiece model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_piece_model(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    held_out = crc32(encode_utf8(col("doc_id").cast("string"))) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, similarity=0.85
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards balanced by row count and clustered by language, source and size.

    ``law`` names the balancing guarantee. Adding a shard would move every boundary, so ``grown_shard`` is null.
    """
    size = octet_length(encode_utf8("text")).cast("long") + 1
    checksum = crc32(encode_utf8("text"))
    docs = read_table(spark, data_dir, "documents")
    doc_metadata = docs.select(
        "doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32")
    )
    sharded = assign_hilbert_shards(
        stored(doc_metadata, "sizes"),
        ["lang", "source", "size"],
        ["text_crc32", "doc_id"],
        shards,
    )
    balance_criterion = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_criterion,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training text and loss mask for each conversation in the ``chat_events`` log."""
    return format_chats(read_table(spark, data_dir, "chat_events"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, load_standard_piece_model(), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    reputation = urls.compute_host_reputation(
        urls.build_host_edges(pages),
        urls.build_host_seeds(pages, URL_RULES, BLOCKED_HOST_WORDS),
    )
    return urls.classify_urls(
        pages.select("page_id", "url"), URL_RULES, reputation
    ).drop("url")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's `BASE_PHRASE_RULES` matches, including suppressed ones, and all its license labels."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_detections = F.filter(
        "detections",
        lambda detection: detection.rule.isin(
            [RULES.index(rule) for rule in BASE_PHRASE_RULES]
        ),
    )
    return scanned.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        array_min("base.start_word").alias("first_word"),
        array_max("base.start_word").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(concat("base.label", "licenses")).alias("labels"),
        "score",
        array_join("licenses", ",").alias("resolved_labels"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return find_top_matches(vectors.filter("vec_id % 100 = 0"), vectors)
