"""Synthetic text and DataFrame helpers for the text operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbline.session import create_small_dataframe

# Names that operators use for internal columns, plus names that are error-prone in Spark.
CONFLICTING_COLUMNS = (
    "_results",
    "_inputs",
    "_words",
    "_found",
    "_cuts",
    "_copy",
    "_index",
    "_part",
    "row",
    "count",
    "a.b",
)


def words(seed: int, count: int, vocab_size: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def make_docs_df(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, list(docs), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``output_columns`` to ``df``, each with its own name as its value."""
    return df.select(
        "*",
        *[lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)],
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> list[dict]:
    """Assert that ``CONFLICTING_COLUMNS`` from `with_conflicting_columns` are intact; return the rows without them."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
