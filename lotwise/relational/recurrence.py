"""First-order linear recurrences over sorted partitions.

Window functions cannot express `x[i] = factor * x[i - 1] + term` without dividing by a running product, which
underflows on long series. The recurrence is solved on Arrow batches instead, with one batch in memory at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def solve_recurrences(
    df: DataFrame, factor_col: str, term_cols: Sequence[str]
) -> DataFrame:
    """Replace each column in `term_cols` with the solution of its recurrence, in row order within each partition.

    A factor of 0 resets the recurrence, so the first row of every group must have a factor of 0.
    """

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_values = dict.fromkeys(term_cols, 0.0)
        for batch in batches:
            factors = batch.column(factor_col).to_numpy(zero_copy_only=False)
            for name in term_cols:
                values = _solve_by_prefix_scan(
                    factors,
                    batch.column(name).to_numpy(zero_copy_only=False),
                    last_values[name],
                )
                last_values[name] = values[-1]
                batch = batch.set_column(
                    batch.schema.get_field_index(name),
                    batch.field(name),
                    pa.array(values[1:]),
                )
            yield batch

    return df.mapInArrow(solve_partition, df.schema)


def _solve_by_prefix_scan(
    factors: np.ndarray, terms: np.ndarray, initial_value: float
) -> np.ndarray:
    """Return `initial_value` followed by the solved values, using a prefix scan that doubles its stride each pass."""
    factors = np.append(0.0, factors)
    values = np.append(initial_value, terms)
    stride = 1
    with np.errstate(invalid="ignore", over="ignore"):
        while factors[stride:].any():
            values[stride:] += np.where(
                factors[stride:] != 0, factors[stride:] * values[:-stride], 0.0
            )
            factors[stride:] = factors[stride:] * factors[:-stride]
            stride *= 2
    return values
