"""Tests for the byte-level neural network and document quality scoring."""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlog.llm import quality, queries, recipes
from fleetlog.llm.byte_network import ByteNetwork, chunk_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)


def random_network() -> ByteNetwork:
    rng = np.random.default_rng(1)
    return ByteNetwork(
        *(w + rng.normal(0, 0.1, w.shape) for w in ByteNetwork.untrained())
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT").coalesce(1)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = random_network()
    texts = pa.array(
        [bytes(rng.integers(97, 123, size, np.uint8)) for size in (300, 900)]
    )
    gradients = network.gradients(texts, np.array([1, 0]))

    def compute_loss(model: ByteNetwork) -> float:
        return -np.log(np.abs(model.probabilities(texts) - [0, 1])).mean()

    for name, weights in network._asdict().items():
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_delta = compute_loss(
            network._replace(**{name: weights + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx(
            (getattr(gradients, name) * perturbation).sum(), rel=1e-3
        )


def test_strided_convolution_matches_naive_loop():
    network = random_network()
    text = np.random.default_rng(2).bytes(700)
    logits = []
    for chunk in chunk_texts(pa.array([text]))[0]:
        windows = [
            network.embedding[chunk[start : start + 8]].ravel() for start in range(192)
        ]
        pooled = np.max(
            [network.filters @ window + network.filter_bias for window in windows], 0
        )
        hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
        logits.append(hidden @ network.output + network.output_bias)
    expected = 1 / (1 + np.exp(-np.mean(logits)))
    assert network.probabilities(pa.array([text])) == pytest.approx([expected])


def test_training_uses_every_chunk_even_with_two_steps(spark):
    # Synthetic data: each letter appears in exactly one chunk of a long text.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = "".join(" " * 20 + letter * 150 + " " * 22 for letter in letters)
    docs_df = documents(spark, [(1, text)])
    model = quality.fit_quality_model(docs_df, labels(spark, [(1, 1)]), steps=2)
    is_updated = (model.embedding != ByteNetwork.untrained().embedding).any(axis=1)
    assert is_updated[list(letters.encode())].all() and not is_updated[ord("a")]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        recipes, "fit_quality_model", partial(quality.fit_quality_model, steps=2)
    )
    ids, models = list(range(60)), []
    is_held_out = np.array([zlib.crc32(str(n).encode()) % 5 == 0 for n in ids])
    docs_table = pa.table({"doc_id": ids, "text": [f"text {n} " * n for n in ids]})
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    for flip_mask in (0, is_held_out):
        labels_table = pa.table(
            {"doc_id": ids, "quality": (np.array(ids) + flip_mask) % 2}
        )
        pq.write_table(labels_table, tmp_path / "labels.parquet")
        models.append(recipes.build_quality_model(spark, str(tmp_path)).flat())
    assert np.array_equal(*models) and not np.array_equal(
        models[0], ByteNetwork.untrained().flat()
    )


@pytest.mark.parametrize("length", [1, 198, 199, 200, 201, 392, 1000])
def test_every_byte_affects_score(length):
    mutated_texts = ["a" * i + "#" + "a" * (length - i - 1) for i in range(length)]
    baseline, *mutated_scores = random_network().probabilities(
        pa.array(["a" * length, *mutated_texts])
    )
    assert np.abs(np.array(mutated_scores) - baseline).min() > 1e-9


def test_batch_scores_match_individual_scores():
    network = ByteNetwork(*(weights.astype(np.float32) for weights in random_network()))
    texts = [f"text {i} " * i for i in range(100)]
    individual_scores = [network.probabilities(pa.array([text]))[0] for text in texts]
    assert network.probabilities(pa.array(texts)).tolist() == pytest.approx(
        individual_scores, abs=1e-6
    )


def test_training_and_scoring_handle_edge_cases(spark, tmp_path):
    rows = [(n, "plain words " * n if n % 2 else "$$$ ### " * n) for n in range(10, 40)]
    rows += [*enumerate(EDGE_CASE_TEXTS), rows[0], (None, "plain words " * 200_000)]
    label_rows = [(n, n % 2) for n in range(30)] + [
        (None, 1),
        (11, None),
        (1, 0),
        (12, 7),
        (777, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "quality")
    model = quality.fit_quality_model(
        docs_df, labels(spark, label_rows), max_rows=25, steps=60
    )
    quality.save_model(spark, model, str(tmp_path / "model"))
    loaded_model = quality.load_model(spark, str(tmp_path / "model"))
    assert all(np.array_equal(a, b) for a, b in zip(model, loaded_model, strict=True))

    scores = (
        quality.score_quality(docs_df, loaded_model).select("doc_id", "score").collect()
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    filtered_df = quality.filter_by_quality(docs_df, loaded_model, 0.5).where(
        "doc_id IS NULL OR doc_id >= 30"
    )
    assert set(filtered_df.select("doc_id", "score").collect()) == {
        (doc_id, "mine") for doc_id in (None, 31, 33, 35, 37, 39)
    }


def test_model_learns_from_low_quality_chunks_throughout_long_text(spark):
    # Synthetic data: only every other one of the bad text's 16 chunks is low quality.
    clean_chunk = "plain words " * 16
    good_text, bad_text = (
        clean_chunk * 16,
        (clean_chunk[:24] + "$$$ ### " * 18 + clean_chunk[168:] + clean_chunk) * 8,
    )
    docs_df = documents(spark, [(0, bad_text), (1, good_text)])
    model = quality.fit_quality_model(
        docs_df, labels(spark, [(0, 0), (1, 1)]), steps=60
    )
    assert model.probabilities(pa.array([bad_text, good_text])) == pytest.approx(
        [0, 1], abs=0.2
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, [(1, "text"), (2, None)])
    model = quality.fit_quality_model(docs_df, labels(spark, []))
    assert [row.score for row in quality.score_quality(docs_df, model).collect()] == [
        0.5,
        0.5,
    ]
    assert quality.score_quality(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, large_sample):
    true_labels = dict(read_table_rows(large_sample, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, large_sample).collect()
    assert len(rows) == len(read_table_rows(large_sample, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in eval_rows]) > 0.97
    )
