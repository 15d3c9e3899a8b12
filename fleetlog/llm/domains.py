"""A naive Bayes classifier that estimates domain probabilities for each document."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import arrays, tasks

# Number of feature hashing buckets, which bounds the model size per domain.
_NUM_BUCKETS = 1 << 15
_SMOOTHING = 0.5


class DomainModel(NamedTuple):
    """Log priors and per-bucket word counts for each domain.

    Only non-empty buckets are stored, with consecutive ``offsets`` delimiting each domain.
    This keeps rare domains small and bounds the number of entries by the labelled word count.
    """

    domains: tuple[str, ...]
    log_priors: np.ndarray
    offsets: np.ndarray
    buckets: np.ndarray
    words: np.ndarray

    def log_likelihoods(self) -> Iterator[np.ndarray]:
        """Yield the smoothed per-bucket log-likelihoods for each domain."""
        for start, end in pairwise(self.offsets):
            counts = self.words[start:end]
            total = counts.sum() + _SMOOTHING * _NUM_BUCKETS
            log_probs = np.full(_NUM_BUCKETS, np.log(_SMOOTHING / total))
            log_probs[self.buckets[start:end]] = np.log((counts + _SMOOTHING) / total)
            yield log_probs


def fit_domain_model(labelled_docs: DataFrame) -> DomainModel:
    """Fit the model on ``(text, domain)`` rows, ignoring those with a null domain.

    Every domain is a separate class, however rare. Rows are not deduplicated. If there are no
    labelled rows, the model has no domains.
    """
    training_docs = labelled_docs.where(F.col("domain").isNotNull()).select(
        F.col("domain").cast("string"), F.coalesce("text", F.lit("")).alias("text")
    )
    doc_counts = dict(training_docs.groupBy("domain").count().collect())
    domains = tuple(sorted(doc_counts))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            buckets, doc_lengths = _hash_words_to_buckets(batch["text"])
            domain_idx = (
                pc.index_in(batch["domain"], pa.array(domains))
                .to_numpy()
                .astype(np.int64)
            )
            keys = np.repeat(domain_idx * _NUM_BUCKETS, doc_lengths) + buckets
            unique_keys, counts = np.unique(keys, return_counts=True)
            yield {"cell": unique_keys, "words": counts}

    partial_counts = tasks.map_slices(
        training_docs, count_words, "cell BIGINT, words BIGINT"
    )
    totals = (
        partial_counts.groupBy("cell").agg(F.sum("words")).toArrow().sort_by("cell")
    )
    unique_keys, counts = (column.to_numpy() for column in totals.columns)
    offsets = np.searchsorted(unique_keys, np.arange(len(domains) + 1) * _NUM_BUCKETS)
    buckets = (unique_keys % _NUM_BUCKETS).astype(np.uint16)
    class_counts = np.array([doc_counts[name] for name in domains], float)
    return DomainModel(
        domains, np.log(class_counts / class_counts.sum()), offsets, buckets, counts
    )


def with_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``n_tokens`` (the word count) and ``posteriors`` over the model's domains.

    Words are not independent, which makes plain naive Bayes overconfident. To compensate, the
    log-likelihood of n words is divided by sqrt(n). A text without words gets the priors.
    """

    def classify(texts: pa.Array) -> tasks.Columns:
        buckets, doc_lengths = _hash_words_to_buckets(texts)
        non_empty = np.flatnonzero(doc_lengths)
        starts = arrays.lengths_to_offsets(doc_lengths)[non_empty]
        logits = np.tile(model.log_priors, (len(doc_lengths), 1))
        for domain_idx, log_probs in enumerate(model.log_likelihoods()):
            log_likelihood = np.add.reduceat(log_probs[buckets], starts)
            logits[non_empty, domain_idx] += log_likelihood / np.sqrt(
                doc_lengths[non_empty]
            )
        scores = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return {
            "n_tokens": doc_lengths,
            "posteriors": list(scores / scores.sum(axis=1, keepdims=True)),
        }

    return tasks.annotate(
        docs, "text", classify, "n_tokens BIGINT, posteriors ARRAY<DOUBLE>"
    )


def _hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(texts, arrays.NOT_ALPHANUMERIC)
    return (words.hashes() & (_NUM_BUCKETS - 1)).view(np.int64), np.diff(words.first)
