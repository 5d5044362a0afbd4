"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression into every
    predicate that references it. Filters on a generator's output are not pushed down.
    """
    return explode(array(expr))
