"""Maps per-token values, such as a teacher's log-probabilities, onto another tokenizer's tokens.

If A and B are the token-by-byte incidence matrices of two tokenizations of a text, ``B @ A.T``
gives the byte overlap of each token pair. Normalized by one side's token lengths, it maps A's
values to B's.
"""

from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import arrays, tasks
from fleetlog.llm.csr import Csr
from fleetlog.llm.tokens import Tokenizer, Tokens


def transfer_values(
    df: DataFrame,
    a_tokenizer: Tokenizer,
    b_tokenizer: Tokenizer,
    how: Literal["share", "mean"] = "share",
) -> DataFrame:
    """Add ``b_values`` to ``TokenAlignment.tokens`` rows that have an ``a_values`` column.

    ``share`` splits each value among the overlapping tokens in proportion to byte overlap, which
    preserves each group's sum; use it for log-probabilities. ``mean`` gives each token the mean
    over its bytes; use it for weights and masks. Each row is processed independently and in full,
    with no shuffle.

    The result is null if an array is null, an id is null or has no bytes, the two sides decode to
    different bytes, or ``a_values`` and ``a_ids`` differ in length. Null values are treated as NaN.
    Empty arrays produce an empty array. Other columns are preserved, but an existing ``b_values``
    column is overwritten.
    """
    if how not in ("share", "mean"):
        raise ValueError(f"how must be 'share' or 'mean', not {how!r}")
    broadcast_tokenizers = df.sparkSession.sparkContext.broadcast(
        (a_tokenizer, b_tokenizer)
    )

    def transfer(batch: pa.StructArray) -> tasks.Columns:
        return {
            "b_values": _transfer_batch(
                *batch.flatten(), *broadcast_tokenizers.value, how
            )
        }

    input_col = F.struct(
        "a_ids", "b_ids", F.col("a_values").cast("ARRAY<DOUBLE>").alias("a_values")
    )
    return tasks.with_computed_columns(
        df, input_col, transfer, "b_values ARRAY<DOUBLE>"
    )


def _transfer_batch(
    a_ids: pa.Array,
    b_ids: pa.Array,
    a_values: pa.Array,
    a_tokenizer: Tokenizer,
    b_tokenizer: Tokenizer,
    how: str,
) -> pa.Array:
    (a_tokens, a_is_valid), (b_tokens, b_is_valid) = _filter_valid_tokens(
        a_ids, a_tokenizer
    ), _filter_valid_tokens(b_ids, b_tokenizer)
    bytes_match = pc.equal(
        a_tokenizer.decode(a_tokens), b_tokenizer.decode(b_tokens)
    ).to_numpy(zero_copy_only=False)
    counts_match = a_values.value_lengths().fill_null(-1).to_numpy() == a_tokens.counts
    is_valid = a_is_valid & b_is_valid & bytes_match & counts_match

    a_tokens = a_tokens.only(is_valid)
    b_tokens = b_tokens.only(is_valid)
    a_lengths = a_tokenizer.lengths[a_tokens.ids]
    b_lengths = b_tokenizer.lengths[b_tokens.ids]
    overlap = Csr.of_runs(b_lengths) @ Csr.of_runs(a_lengths).transposed()
    denominators = (
        a_lengths[overlap.columns] if how == "share" else b_lengths[overlap.rows()]
    )
    values = a_values.filter(is_valid).flatten().fill_null(np.nan).to_numpy()
    weighted_values = values[overlap.columns] * (overlap.values / denominators)
    sums = np.bincount(overlap.rows(), weighted_values, len(b_lengths)).astype(float)
    row_indices = pa.array(np.arange(len(is_valid)), mask=~is_valid)
    return arrays.list_array(sums, b_tokens.offsets).take(row_indices)


def _filter_valid_tokens(
    id_lists: pa.Array, tokenizer: Tokenizer
) -> tuple[Tokens, np.ndarray]:
    """Return the tokens of non-null lists whose ids all map to bytes, and a mask of those lists."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    is_invalid_id = ~np.isin(ids, np.flatnonzero(tokenizer.lengths))
    is_valid = np.diff(np.searchsorted(np.flatnonzero(is_invalid_id), offsets)) == 0
    is_valid &= id_lists.is_valid().to_numpy(zero_copy_only=False)
    return Tokens(ids, offsets).only(is_valid), is_valid
