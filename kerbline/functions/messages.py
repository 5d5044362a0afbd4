"""Message serialization. Each message is one headerless UTF-8 CSV record with timestamps in UTC."""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    from_csv,
    lit,
    make_valid_utf8,
    struct,
    to_csv,
)

from kerbline.functions.csv_lines import escape_for_parser, unescape_parsed_field
from kerbline.functions.evaluation import with_pushdown_barrier
from kerbline.functions.numbers import finite_or_null

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIME_FORMAT,
    "timestampNTZFormat": _TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The writer quotes strings that start with the comment character. Trimmed strings never start with a space.
    "comment": " ",
}


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(col(col_name).cast("string"))


def serialize_message(df: DataFrame) -> Column:
    """Serialize all columns of ``df`` into a message value. Strings are trimmed and nulls become empty fields."""

    def clean_field(name: str, dtype: str) -> Column:
        if dtype == "string":
            return btrim(name, lit(string.whitespace))
        return finite_or_null(name) if dtype == "double" else col(name)

    return to_csv(
        struct(*[clean_field(name, dtype).alias(name) for name, dtype in df.dtypes]),
        _WRITE_OPTIONS,
    )


def deserialize_messages(
    records: DataFrame, schema: str, only: Collection[str] | None = None
) -> DataFrame:
    """Parse ``msg_value`` and add its fields as columns. Pass ``only`` to select a subset and skip casting the rest.

    Missing and malformed fields are null; extra fields are ignored.
    """
    field_types = dict(field.split() for field in schema.split(","))
    selected_fields = [name for name in field_types if only is None or name in only]
    read_schema = ", ".join(
        f"{name} {dtype if name in selected_fields else 'string'}"
        for name, dtype in field_types.items()
    )
    escaped_value = escape_for_parser(
        decode_utf8("msg_value"), len(field_types), escape="\\"
    )
    parsed = from_csv(
        escaped_value, read_schema, {"timeZone": "UTC", "mode": "PERMISSIVE"}
    )
    return records.withColumn("fields", with_pushdown_barrier(parsed)).select(
        *records.columns,
        *[
            unescape_parsed_field(col("fields")[name], field_types[name]).alias(name)
            for name in selected_fields
        ],
    )
