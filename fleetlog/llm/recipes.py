"""Production settings shared by the predefined queries and the corpus pipeline.

``sf_dir`` is a directory of Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding,
label) and ``pages`` (page_id, url, html).
"""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.bpe import ByteBPE
from fleetlog.llm.byte_network import ByteNetwork
from fleetlog.llm.domains import fit_domain_model
from fleetlog.llm.labels import sample_labelled_documents
from fleetlog.llm.mixing import smooth_source_weights, with_mixing_rates
from fleetlog.llm.pieces import PieceTokenizer
from fleetlog.llm.quality import fit_quality_model
from fleetlog.llm.url_filter import GlobRule, SiteRule
from fleetlog.sources import storage

QUALITY_THRESHOLD = 0.3
BENCHMARK_WINDOW = 10
LINE_DEDUP_OPTIONS = {"min_chars": 40, "min_documents": 5, "keep": "last"}

# Target mixture weights by language. English gets twice as many tokens as each of the others.
LANGUAGE_WEIGHTS = {"en": 2.0, "de": 1.0, "es": 1.0, "fr": 1.0}

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)
# If no site rule matches, block gambling, pharma, spam and tracking hosts, and non-content paths.
GLOB_RULES = tuple(
    GlobRule("block", pattern)
    for pattern in (
        "*casino**",
        "*free-bets**",
        "*cheap-pills**",
        "*adult-**",
        "*spam-**",
        "*ads-track**",
        "**/wp-admin/**",
        "**/login",
        "**/cart",
        "*/**.exe",
    )
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return storage.read_parquet(spark, [f"{sf_dir}/{name}.parquet"])


def load_byte_tokenizer(folder: str | None = None) -> ByteBPE:
    """Load the 50,000-token byte-level vocabulary from ``folder`` (default ``$TOKENIZER_DIR``)."""
    return ByteBPE.from_file(_resolve_tokenizer_dir(folder) / "byte_bpe_50k.json")


def load_piece_tokenizer(folder: str | None = None) -> PieceTokenizer:
    """Load the 32,000-token SentencePiece model from ``folder`` (default ``$TOKENIZER_DIR``)."""
    return PieceTokenizer.from_file(
        _resolve_tokenizer_dir(folder) / "piece_bpe_32k.model"
    )


def _resolve_tokenizer_dir(folder: str | None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"])


def is_query_vector() -> Column:
    """Return whether a vector is a search query, meaning its ``vec_id`` is divisible by 100."""
    return F.col("vec_id") % 100 == 0


def is_held_out() -> Column:
    """Return whether a ``doc_id`` is in the 20% holdout set used to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def build_quality_model(spark: SparkSession, sf_dir: str) -> ByteNetwork:
    """Train a quality model on the ``documents`` whose labels are not held out."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return fit_quality_model(docs, labels.where(~is_held_out()))


def with_balanced_rates(
    docs: DataFrame,
    sf_dir: str,
    languages: Mapping[str, float] = LANGUAGE_WEIGHTS,
    max_labelled: int = 50_000,
    keep_text: bool = True,
) -> DataFrame:
    """Add sampling rates that rebalance the corpus while preserving its total token count.

    Tokens are allocated to ``languages`` by weight, and to sources by the square root of their size.

    The classifier learns ``lang`` from up to ``max_labelled`` documents labelled as high quality,
    plus one for each language missing from that sample; a language with no examples has no target.
    Tags that are null or not in ``languages`` are excluded from training. All documents are then
    classified by their text, regardless of tag, so a bilingual one counts towards both languages.
    """
    high_quality_ids = (
        read_table(docs.sparkSession, sf_dir, "labels")
        .where("quality = 1")
        .select("doc_id")
    )
    tagged_docs = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    eligible_docs = tagged_docs.where(F.col("domain").isin(*languages))
    model = fit_domain_model(
        sample_labelled_documents(
            eligible_docs, high_quality_ids.distinct(), max_labelled, "domain"
        )
    )
    source_weights = smooth_source_weights(docs)
    return with_mixing_rates(
        docs, model, languages, source_weights, keep_text=keep_text
    )
