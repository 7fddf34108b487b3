"""Transfer per-token values from one tokenizer to another using their alignment links."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.functions.text import quote_name
from snapgraph.llm.support import buffers, cluster


def carry_over(aligned: DataFrame, values: str) -> Column:
    """Convert a column with one value per A token of :func:`align` to one value per B token.

    Each value is split evenly across its token's links, and each B token gets the sum over its
    links. This preserves every group's total, as required for losses and log probabilities.

    A null or NaN value makes the linked B tokens null. The result is null if the input array is
    null or its length differs from the number of A tokens, and an empty array for a row without
    tokens. Rows are processed independently and without chunking, and no shuffle is required.
    """
    cluster.ship_library(aligned.sparkSession)
    a_values = F.col(quote_name(values)).cast("array<double>")
    has_valid_length = F.size(a_values) == F.size("a_ids")
    safe_values = F.when(has_valid_length, a_values).otherwise(
        F.array_repeat(F.lit(0.0), F.size("a_ids"))
    )
    transfer_udf = F.arrow_udf(_transfer_values, "array<double>")
    return F.when(
        has_valid_length, transfer_udf(safe_values, "link_a", "link_b", F.size("b_ids"))
    )


def _transfer_values(
    values: pa.Array, link_a: pa.Array, link_b: pa.Array, n_b: pa.Array
) -> pa.Array:
    a_bounds = buffers.sizes_to_offsets(values.value_lengths().to_numpy())
    b_bounds = buffers.sizes_to_offsets(n_b.to_numpy())
    row_idx = buffers.parent_indices(
        buffers.sizes_to_offsets(link_a.value_lengths().to_numpy())
    )
    a_idx = a_bounds[row_idx] + link_a.flatten().to_numpy()
    b_idx = b_bounds[row_idx] + link_b.flatten().to_numpy()
    link_values = (
        values.flatten().to_numpy(zero_copy_only=False)[a_idx]
        / np.bincount(a_idx)[a_idx]
    )
    sums = np.bincount(b_idx, link_values, minlength=b_bounds[-1])
    return buffers.to_lists(pa.array(sums, pa.float64(), from_pandas=True), b_bounds)
