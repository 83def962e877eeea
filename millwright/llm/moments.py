"""Distributed Gram matrix computation, for fitting linear models in closed form."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import Batches, map_batches

# Each task emits a whole matrix, so it needs many rows to amortize that cost.
_ROWS_PER_TASK = 20_000


def gram_matrix(
    df: DataFrame, design_fn: Callable[[pa.RecordBatch], np.ndarray], n_features: int
) -> np.ndarray:
    """Compute X'X, where ``design_fn`` maps a batch of rows to the ``n_features`` columns of X.

    Each partition computes a partial sum and Spark aggregates them, so only one matrix is
    collected to the driver regardless of the table size. ``df`` is scanned twice.
    """

    def sum_partition(batches: Batches) -> Batches:
        gram = np.zeros((n_features, n_features))
        for batch in batches:
            design_matrix = design_fn(batch)
            gram += design_matrix.T @ design_matrix
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "value": gram.ravel()[flat_indices]}
        )

    coalesced_df = df.coalesce(df.count() // _ROWS_PER_TASK + 1)
    partial_sums_df = map_batches(
        coalesced_df, sum_partition, "cell long, value double"
    )
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((n_features, n_features))
    upper.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return upper + np.triu(upper, 1).T
