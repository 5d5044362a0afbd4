"""Keys, labels and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim, upper

# Taximeter payment codes and their labels.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def payment_label_sql(code_expr: str) -> str:
    """Return SQL that maps a payment code to its label, or to null if the code is not recognised."""
    map_entries = ", ".join(
        f"{code}L, '{label}'" for code, label in PAYMENT_LABELS.items()
    )
    return f"try_element_at(map({map_entries}), {code_expr})"


def surrogate_key_sql(*exprs: str) -> str:
    """Return SQL for a non-null MD5 key over ``exprs``. Null hashes differently from any string, even an empty one."""
    parts = ", ".join(f"coalesce('=' || CAST({expr} AS string), '')" for expr in exprs)
    return f"md5(concat_ws('|', {parts}))"


def base_number(col_name: str) -> Column:
    """Trim and uppercase a base number, returning null if it is blank."""
    return upper(nullif(trim(col_name), lit("")))
