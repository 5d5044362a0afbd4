"""Validation and parsing of CSV lines in the monthly trip files.

A line is *valid* if its field count matches the feed's schema and every non-empty field matches its type.
Spark's CSV parser is more permissive, so lines are validated with one regex per feed and
only valid lines are split. Regex backtracking is bounded regardless of line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    when,
)

from kerbline.feeds import DOUBLE, STRING, TIMESTAMP_NTZ, BIGINT, Feed
from kerbline.functions.numbers import finite_or_null_sql


def _bounded_digits_pattern(limit: str) -> str:
    """Build a regex matching digit strings that have the same length as ``limit`` and do not exceed it."""
    if len(limit) == 1:
        return f"[0-{limit}]"
    lower_branch = (
        rf"[0-{int(limit[0]) - 1}]\d{{{len(limit) - 1}}}|" if limit[0] != "0" else ""
    )
    return f"(?:{lower_branch}{limit[0]}{_bounded_digits_pattern(limit[1:])})"


_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA = f"({_QUOTED}|[^,]*+),"
# Spark's from_csv ends a record at U+FFFF, so that character is escaped with U+FFFE, and U+FFFE with itself.
_ESCAPE_SEQUENCES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))
_VALUE_PATTERNS = {
    TIMESTAMP_NTZ: rf"(?:\d{{4}}-(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29) {_TIME_OF_DAY}",
    BIGINT: rf"(?:-?(?=\d)0*+(?:\d{{0,18}}+|{_bounded_digits_pattern(str(2**63 - 1))})|-0*+{2**63})(?:\.0)?",
    DOUBLE: r"-?\d++(?:\.\d++)?",
}


def _field_pattern(dtype: str) -> str:
    if dtype == STRING:
        return f'(?:[^,"][^,]*+|{_QUOTED}|)'
    return f'(?:{_VALUE_PATTERNS[dtype]}||"(?:{_VALUE_PATTERNS[dtype]})?")'


def is_valid_line_sql(line_col: str, feed: Feed) -> str:
    """Return a SQL predicate that validates ``line_col`` against the schema of ``feed``."""
    line_pattern = ",".join(_field_pattern(dtype) for _, dtype in feed.columns)
    return rf"{line_col} RLIKE r'\A{line_pattern}\z'"


def split_record_sql(line_col: str) -> str:
    """Return SQL that splits a valid line into raw fields. Most lines have no quotes and use a plain split."""
    quote_aware_split = f"regexp_extract_all({line_col} || ',', r'{_FIELD_AND_COMMA}')"
    return f"""IF(contains({line_col}, '"'), {quote_aware_split}, split({line_col}, ','))"""


def typed_field_sql(record: str, position: int, dtype: str) -> str:
    """Return SQL that casts a field from `split_record_sql` to ``dtype``. Integers may be ``12`` or ``12.0``."""
    field = f"{record}[{position}]"
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    text = f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {unescaped} ELSE {field} END"""
    if dtype == STRING:
        return text
    unquoted = f"""btrim({field}, '"')"""
    cast_input = f"substring_index({unquoted}, '.', 1)" if dtype == BIGINT else unquoted
    # Only numbers with hundreds of digits overflow to infinity, so shorter ones skip the check and are cast once.
    value = f"CAST({cast_input} AS {dtype})"
    overflow_case = (
        f"WHEN octet_length({field}) > 300 THEN {finite_or_null_sql(value)}"
        if dtype == DOUBLE
        else ""
    )
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL {overflow_case} ELSE {value} END"""


def typed_columns_sql(record: str, feed: Feed, layout: Feed) -> list[str]:
    """Return SQL for each feed column, selecting the first field of that name in ``layout``, or null if missing."""
    columns = []
    for name, dtype in feed.columns:
        value = (
            typed_field_sql(record, layout.names.index(name), dtype)
            if name in layout.names
            else f"CAST(NULL AS {dtype})"
        )
        columns.append(f"{value} AS `{name}`")
    return columns


def _truncate_fields(line: Column, num_fields: int, escape: str) -> Column:
    """Truncate a very long line to its first ``num_fields`` fields to stay within Spark's CSV column limit.

    The parser fails on 20,480 fields in any mode. Only lines long enough to approach that limit are truncated.
    """
    quoted_pattern = _QUOTED if escape == '"' else r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    prefix_pattern = rf'(?s)\A(?:(?:{quoted_pattern}|[^,"][^,]*+|),){{0,{num_fields - 1}}}+(?:{quoted_pattern}(?=,|\z)|[^,]*+)'
    return when(octet_length(line) < 20_000, line).otherwise(
        regexp_extract(line, prefix_pattern, 0)
    )


def escape_for_parser(line: Column, num_fields: int, escape: str) -> Column:
    """Truncate and escape ``line`` so that ``from_csv`` reads its first ``num_fields`` fields intact.

    Parsed string fields must then be passed through `unescape_parsed_field`.
    """
    line = _truncate_fields(line, num_fields, escape)
    for character, escape_sequence in _ESCAPE_SEQUENCES:
        line = replace(line, lit(character), lit(escape_sequence))
    return line


def unescape_parsed_field(field: Column, dtype: str) -> Column:
    """Restore the characters that `escape_for_parser` escaped in a parsed field."""
    for character, escape_sequence in (
        reversed(_ESCAPE_SEQUENCES) if dtype == STRING else ()
    ):
        field = replace(field, lit(escape_sequence), lit(character))
    return field


def split_fields(line: str | Column) -> Column:
    """Split a line into raw fields, preserving quotes. Commas inside quotes are not delimiters."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)


def first_invalid_field_position(
    fields_col: str, feed: Feed, only: str | None = None
) -> Column:
    """Return the 1-based position of the first field that does not match its type, or null if all are valid.

    If ``only`` is set, only fields of that type are checked.
    """
    checks = [
        rf"WHEN NOT get({fields_col}, {position}) RLIKE r'\A{_field_pattern(dtype)}\z' THEN {position + 1}"
        for position, (_, dtype) in enumerate(feed.columns)
        if only in (None, dtype)
    ]
    return expr(f"CASE {' '.join(checks)} END") if checks else lit(None).cast("int")


def fault(line_col: str, fields_col: str, header: Column, feed: Feed) -> Column:
    """Return an invalid line's validation error as a struct of ``reason`` and, for a bad value, ``field_no``."""
    is_header = lower(line_col) == lower(header)
    field_count_matches = size(fields_col) == len(feed.columns)
    reason = (
        when(is_header, "header")
        .when(field_count_matches, "bad_value")
        .otherwise("field_count")
    )
    field_no = when(
        ~is_header & field_count_matches, first_invalid_field_position(fields_col, feed)
    )
    return struct(reason.alias("reason"), field_no.alias("field_no"))
