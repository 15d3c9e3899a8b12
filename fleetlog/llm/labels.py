"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_ids: int, coverage_col: str | None = None
) -> DataFrame:
    """Join documents to a sample of up to ``max_ids`` ids from ``labels`` (unique by ``doc_id``).

    Ids present in both tables are sampled by hash, so the sample is uniform and deterministic. The
    sample size bounds the broadcast, which avoids shuffling the document text.

    ``coverage_col`` is a column of ``docs``. Each value missing from the sample adds one extra id.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_ids
    )
    if coverage_col is not None:
        labelled_docs = docs.select("doc_id", coverage_col).join(labels, "doc_id")
        first_by_hash = F.min_by(
            F.struct(*matched_labels.columns), F.xxhash64("doc_id")
        ).alias("first")
        sampled_labels = sampled_labels.union(
            labelled_docs.groupBy(coverage_col).agg(first_by_hash).select("first.*")
        ).distinct()
    return docs.join(F.broadcast(sampled_labels), "doc_id")
