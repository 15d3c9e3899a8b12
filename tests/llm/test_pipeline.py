"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetlog.sources import scratch
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


@pytest.fixture
def stage_inputs(monkeypatch) -> list[list]:
    """Return a list that captures each stage's input rows as the pipeline runs."""
    captured = []

    def capture_input(stage):
        return lambda spark, df, data_dir: captured.append(df.collect()) or stage(
            spark, df, data_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return captured


def test_every_stage_matches_brute_force_on_its_own_input(spark, sample, stage_inputs):
    mixed = corpus_pipeline.run(spark, sample).collect()
    raw, filtered, line_deduped, doc_deduped, decontaminated = (
        [row[:2] for row in rows] for rows in stage_inputs
    )

    labels = dict(read_table_rows(sample, "labels", "doc_id", "quality"))
    filtered_by_id = dict(filtered)
    assert set(filtered) < set(raw)
    assert sum(
        (doc_id in filtered_by_id) == label for doc_id, label in labels.items()
    ) > 0.97 * len(labels)

    line_results = brute_force.deduplicate_lines(filtered, 40, 5)
    assert to_multiset(line_deduped) == to_multiset(
        (n, text)
        for n, _, n_dropped, text in line_results
        if text.strip() or not n_dropped
    )
    components = brute_force.find_jaccard_components(line_deduped, 5, 0.8)
    assert (
        set(dict(doc_deduped))
        == {component for *_, component in components}
        != set(dict(line_deduped))
    )
    benchmark_items = read_table_rows(sample, "benchmark", "item_id", "text")
    hits = brute_force.find_benchmark_hits(doc_deduped, benchmark_items, 10)
    assert (
        set(dict(decontaminated))
        == {row[0] for row in hits if not row[2]}
        != set(dict(doc_deduped))
    )

    assert {row[:2] for row in mixed} < set(decontaminated) < set(line_deduped)
    assert to_multiset((row.doc_id,) for row in mixed) == {
        (row.doc_id,): row.copies for row in mixed
    }
    assert all(row.n_chars == len(row.text) for row in mixed)


def test_edge_cases_and_extra_columns_pass_through_all_stages(
    spark, tmp_path, stage_inputs
):
    rng = Random(0)
    footer = "\n" + "a footer that many documents have in common"
    texts = [
        None,
        "",
        generate_text(rng, 300_000),
        "the planted item",
        *[generate_text(rng, 30)] * 2,
    ]
    texts += [generate_text(rng, 30) + footer for _ in range(5)]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[6], (None, None, "en", "web", 0), (-1, footer, None, None, None)]
    extra_columns = (
        "score",
        "n_lines",
        "row",
        "spans",
        "n_hit",
        "component_id",
        "rate",
    )
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(2), *extra_columns
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [99], "quality": [1]}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": ["Planted"]}), tmp_path / "benchmark.parquet"
    )

    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
        (n,) for n in (None, 0, 1, 2, 4, 6, 6, 7, 8, 9, 10)
    )
    assert {value for row in stage_inputs[-1] for value in row[5:]} == {"mine"}
    by_id = {row.doc_id: row for row in stage_inputs[-1]}
    assert (by_id[0].text, by_id[10].text, by_id[9].text + footer) == (
        None,
        texts[10],
        texts[9],
    )


def test_trained_models_handle_edge_cases(spark, tmp_path):
    rng = Random(1)
    # Synthetic data: prose in two languages, plus low-quality text.
    rows = [(n, generate_text(rng, 60, 40), "en", "web", 0) for n in range(12)]
    rows += [
        (n, generate_text(rng, 60, 40).replace("w", "v"), "de", None, 0)
        for n in range(12, 24)
    ]
    rows += [(n, "$$$ ### " * n, None, "web", 0) for n in range(24, 40)]
    labels = {"doc_id": range(40), "quality": [int(n < 24) for n in range(40)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    edge_cases = [
        (None, text, "??", None, None)
        for text in [*EDGE_CASE_TEXTS, generate_text(rng, 20_000, 40)]
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, *edge_cases, rows[0]], SCHEMA).coalesce(2),
        "score",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    filtered = corpus_pipeline.filter_quality(spark, docs_df, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in filtered if row.doc_id is not None) == [
        0,
        *range(24),
    ]
    assert edge_cases[-1] in {row[:5] for row in filtered} and {
        row.score for row in filtered
    } == {"mine"}
    mixed = corpus_pipeline.mix(spark, docs_df, str(tmp_path)).collect()
    assert {row.domain for row in mixed} == {"en", "de"} and {
        r.score for r in mixed
    } == {"mine"}
    assert all(row.totals[0] == pytest.approx(row.totals[1], rel=1e-3) for row in mixed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, sample, name, stage):
    docs_df = scratch.materialize(spark.createDataFrame([], SCHEMA))
    result_df = stage(spark, docs_df, sample)
    assert result_df.collect() == []
    assert result_df.columns == docs_df.columns or name == "mixing"
