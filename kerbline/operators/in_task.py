"""Single-task execution of an iterative algorithm's final step, once Spark has reduced the input to a bounded size.

Any number of trips aggregates to a matrix over a few hundred zones. Iterating on that with joins
would cost a cluster-wide stage per iteration, whereas a single task takes milliseconds. When the zone
lookup does not bound the input, callers check its size and iterate with Spark while it is too large.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import kerbline

# A dense matrix over this many zones takes 8 MB; this many edges take about the same.
MAX_ZONES_PER_TASK = 1_000
MAX_EDGES_PER_TASK = 200_000


def solve_in_task(
    df: DataFrame,
    solver: Callable[..., pd.DataFrame],
    schema: str,
    keys: Sequence[str] = (),
    **solver_kwargs,
) -> DataFrame:
    """Call ``solver(pdf, **solver_kwargs)`` on each group of ``df``. The caller must ensure that groups fit in memory."""
    # Pickle the solver by value so that this package does not need to be installed on the executors.
    cloudpickle.register_pickle_by_value(kerbline)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        return solver(pdf, **solver_kwargs)

    return df.groupBy(*keys).applyInPandas(solve, schema)
