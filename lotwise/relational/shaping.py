"""Optimizer barriers that prevent expensive row-level expressions from being re-evaluated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows through a no-op that blocks predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expressions into it. For a filter applied
    after validation, that would parse every field twice.
    """
    return df.select(inline(array(struct(*df.columns))))
