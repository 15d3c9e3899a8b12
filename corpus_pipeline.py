"""Turns raw documents into a training corpus: filter, deduplicate, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output; ``sf_dir`` is
described in ``fleetlog.llm.recipes``. All stages except the last return exactly their input
columns, including any extra ones. Every stage treats null text as empty, processes long text
without truncation, keeps or drops identical rows together, and maps empty input to empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm import recipes
from fleetlog.llm.decontamination import find_benchmark_contamination
from fleetlog.llm.jaccard_join import drop_near_duplicates
from fleetlog.llm.line_dedup import remove_repeated_lines
from fleetlog.llm.mixing import replicate_rows
from fleetlog.llm.quality import filter_by_quality
from fleetlog.session import session_builder
from fleetlog.sources import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. If there are no labels, keep all documents."""
    model = recipes.build_quality_model(spark, sf_dir)
    return filter_by_quality(docs, model, recipes.QUALITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines repeated across many documents and update ``n_chars`` for changed rows.

    A document is dropped only if lines were removed and nothing but whitespace remains.
    """
    deduped_df = remove_repeated_lines(
        _with_row_struct(docs), **recipes.LINE_DEDUP_OPTIONS
    )
    n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    updated_row = (
        F.col("row").withField("text", F.col("kept_text")).withField("n_chars", n_chars)
    )
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    has_content = (F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S")
    return deduped_df.where(has_content).select(row.alias("row")).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, plus any rows with no ID or no words."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the surrounding text may leak answers."""
    benchmark_df = recipes.read_table(spark, sf_dir, "benchmark")
    flagged_df = find_benchmark_contamination(
        _with_row_struct(docs), benchmark_df, recipes.BENCHMARK_WINDOW
    )
    return flagged_df.where("n_hit = 0").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target weights: one row per ``copy``, with ``domain`` and ``rate``.

    ``totals`` holds the target and actual token counts for the row's language and source. Existing
    ``copy`` and ``with_mixing_rates`` output columns are overwritten; ``posteriors`` is dropped.
    """
    return replicate_rows(recipes.with_balanced_rates(docs, sf_dir).drop("posteriors"))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = recipes.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch.Workspace() as workspace:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.save(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return scratch.materialize(final_stage(spark, docs, sf_dir))


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the corpus")
    arguments = parser.parse_args()
    session = session_builder("corpus-pipeline").getOrCreate()
    run(session, arguments.tables).write.parquet(arguments.output)
