"""Helpers for building test corpora."""

from collections.abc import Iterable
from hashlib import sha256
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import read_rows

# Edge-case inputs used to test every document operator.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "ÄÖ İ KK 😀\0 end",
    "A\x0bB\x0cC\x1fD\x85E",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with at most ``partitions`` partitions."""
    return spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to ``mine`` whose names collide with operator output or internal columns."""
    return df.withColumns({name: F.lit("mine") for name in ("result", "found", *names)})


def generate_text(rng: Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate ``n_words`` random words from a synthetic vocabulary."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as tuples of Python values."""
    return [
        tuple(row[column] for column in columns)
        for row in read_rows(data_dir, table_name)
    ]


def digest(content: str | bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()
