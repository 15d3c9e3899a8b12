"""Encodes a corpus into token ids and decodes ids into text, without any shuffle.

The tokenizer's lookup tables are built once and broadcast. Their size depends only on the
vocabulary: about 200 bytes per token.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import arrays, tasks
from fleetlog.llm.bpe import ByteBPE
from fleetlog.llm.tokens import Tokenizer, Tokens
from fleetlog.llm.word_end_bpe import WordEndBPE


def encode_texts(
    docs: DataFrame, bpe: ByteBPE | WordEndBPE, match_special: bool = True
) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``, without inserting special tokens.

    Special token strings are encoded as special tokens if ``match_special`` is set, and as plain
    text otherwise. Invalid UTF-8 is treated as U+FFFD. When equal merges overlap, the leftmost is
    applied first.

    Each row is encoded independently, so duplicate rows get the same ids. Null text is treated as
    empty, long text is not truncated, and empty input returns no rows. Other columns are preserved,
    but an existing ``token_ids`` column is overwritten.
    """
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode(texts: pa.Array) -> tasks.Columns:
        return {
            "token_ids": arrays.list_array(
                *broadcast_bpe.value.encode(texts, match_special)
            )
        }

    text = F.make_valid_utf8("text")
    return tasks.annotate(docs, text, encode, "token_ids ARRAY<INT>")


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a null array is treated as empty. Invalid UTF-8,
    for example from a truncated sequence, is replaced with U+FFFD. Other columns are preserved, but
    an existing ``decoded`` column is overwritten.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(id_lists: pa.ListArray) -> tasks.Columns:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        invalid_indices = np.flatnonzero(
            (ids < 0) | (ids >= len(broadcast_tokenizer.value.lengths))
        )
        valid_tokens = Tokens(
            np.delete(ids, invalid_indices),
            offsets - np.searchsorted(invalid_indices, offsets),
        )
        return {"decoded": broadcast_tokenizer.value.decode(valid_tokens)}

    decoded = tasks.with_computed_columns(
        df, F.col("token_ids"), decode, "decoded BINARY"
    )
    return decoded.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def encode_with_spans(
    docs: DataFrame, bpe: ByteBPE, match_special: bool = True
) -> DataFrame:
    """Like ``encode_texts``, but also add or overwrite ``token_starts`` and ``token_ends``.

    These are each token's zero-based, end-exclusive code point offsets, for converting text spans
    to token masks. If a character is split across tokens, each of their spans includes it.
    """
    if not isinstance(bpe, ByteBPE):
        raise ValueError("spans need a tokenizer that keeps the bytes of its texts")
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode(texts: pa.Array) -> tasks.Columns:
        tokens = broadcast_bpe.value.encode(texts, match_special)
        data, offsets = arrays.flatten(texts)
        char_offsets = arrays.lengths_to_offsets(data & 0xC0 != 0x80)
        token_bounds = arrays.lengths_to_offsets(
            broadcast_bpe.value.lengths[tokens.ids]
        )
        text_starts = np.repeat(char_offsets[offsets[:-1]], tokens.counts)
        columns = {
            "token_ids": tokens.ids,
            "token_starts": char_offsets[token_bounds[:-1] + 1] - 1 - text_starts,
            "token_ends": char_offsets[token_bounds[1:]] - text_starts,
        }
        return {
            name: arrays.list_array(values, tokens.offsets)
            for name, values in columns.items()
        }

    schema = "token_ids ARRAY<INT>, token_starts ARRAY<INT>, token_ends ARRAY<INT>"
    return tasks.annotate(docs, F.make_valid_utf8("text"), encode, schema)
