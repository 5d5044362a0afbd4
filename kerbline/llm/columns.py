"""Text column expressions and helpers for appending result columns without name collisions."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

# Every ASCII character other than a digit or lowercase letter is a word delimiter.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def empty_if_null(text: str | Column) -> Column:
    """Return ``text``, or an empty string if it is null."""
    return coalesce(text, lit(""))


def encode_utf8(text: str | Column) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as an empty string."""
    return empty_if_null(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z in ``text``. Pure ASCII input uses ``lower``, which is much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def tokenize_words(text: str | Column) -> Column:
    """Lowercase A-Z and split ``text`` on ASCII punctuation and whitespace. Null yields an empty array."""
    return regexp_extract_all(ascii_lower(empty_if_null(text)), lit(_WORD_PATTERN), 0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name derived from ``name`` that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_result_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Append ``results`` as the last columns of ``df``, dropping existing columns with the same names."""
    temp_col = unique_column_name(df, "results")
    combined_df = df.select(
        "*",
        struct(*[column.alias(name) for name, column in results.items()]).alias(
            temp_col
        ),
    )
    return combined_df.drop(*results).select("*", f"{temp_col}.*").drop(temp_col)
