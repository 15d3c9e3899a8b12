"""Train a text quality classifier on labelled documents and score a corpus with it."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm import tasks
from fleetlog.llm.byte_network import ByteNetwork, train, init_training_state
from fleetlog.llm.labels import sample_labelled_documents
from fleetlog.sources import scratch, storage
from fleetlog.sources.shipping import ship_package

_WEIGHTS_SCHEMA = ", ".join(f"{name} ARRAY<FLOAT>" for name in ByteNetwork._fields)
_TEXTS_PER_STEP = 4
# Default number of training shards, and the shard size in bytes above which more shards are used.
_SHARDS, _SHARD_BYTES = 4, 32 << 20
_AVERAGING_ROUNDS = 6


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, steps: int = 600
) -> ByteNetwork:
    """Train on the documents ``(doc_id, text)`` whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_rows`` ids are sampled by hash. Training runs enough full epochs over every chunk
    of their texts to reach at least ``steps`` steps. Each executor runs gradient descent on a
    shard of the texts, and the models are averaged up to six times during training.

    Null ids and other labels are ignored, multiple labels for an id are averaged, and duplicate
    rows count once. Without any labelled documents, the model scores every text 0.5.
    """
    ship_package(docs.sparkSession)
    valid_labels = labels.where("quality IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    with scratch.materialized(
        sample_labelled_documents(texts, mean_labels, max_rows).distinct()
    ) as sample:
        n_rows, n_bytes = sample.agg(F.count("*"), F.sum(F.length("text"))).first()
        if not n_rows or not steps:
            return ByteNetwork.untrained()
        n_shards = max(
            min(_SHARDS, n_rows // _TEXTS_PER_STEP), n_bytes // _SHARD_BYTES + 1
        )
        steps_per_epoch = math.ceil(n_rows / n_shards / _TEXTS_PER_STEP)
        n_rounds = min(math.ceil(steps / steps_per_epoch), _AVERAGING_ROUNDS)
        epochs_per_round = math.ceil(steps / steps_per_epoch / n_rounds)
        step_bounds = np.arange(n_rounds + 1) * epochs_per_round * steps_per_epoch

        shard_id = F.pmod(F.hash("doc_id", "text"), F.lit(n_shards))
        shards = (
            sample.withColumn("shard", shard_id)
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
        )
        state = init_training_state()
        for round_index in range(n_rounds):
            train_shard = _make_shard_trainer(
                state, epochs_per_round, step_bounds, round_index
            )
            results = shards.applyInArrow(train_shard, "rows BIGINT, state BINARY")
            row_counts, state_buffers = zip(*sorted(results.collect()), strict=True)
            shard_states = [
                np.frombuffer(buf, state.dtype).reshape(state.shape)
                for buf in state_buffers
            ]
            state = np.average(shard_states, axis=0, weights=row_counts).astype(
                state.dtype
            )
    return ByteNetwork.from_flat(state[0])


def score_quality(
    docs: DataFrame, model: ByteNetwork, column: str = "score"
) -> DataFrame:
    """Add the probability that each document is high quality, based only on its full ``text``.

    Identical texts get identical scores. Null text is treated as empty, long text is not truncated,
    and empty input returns no rows. Other columns are kept; one named ``column`` is overwritten.
    """
    return tasks.annotate(
        docs,
        "text",
        lambda texts: {column: model.probabilities(texts)},
        f"{column} DOUBLE",
    )


def filter_by_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    score_col = tasks.unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .where(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def save_model(spark: SparkSession, model: ByteNetwork, path: str) -> None:
    """Write the weights as a single Parquet row to a directory that must not already exist."""
    spark.createDataFrame(
        pa.table(_model_to_row(model)), _WEIGHTS_SCHEMA
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> ByteNetwork:
    """Load a model written by ``save_model``."""
    return _model_from_row(storage.read_parquet(spark, [path], _WEIGHTS_SCHEMA).first())


def _model_to_row(model: ByteNetwork) -> tasks.Columns:
    return {name: [weights.ravel()] for name, weights in model._asdict().items()}


def _model_from_row(row: Row) -> ByteNetwork:
    pairs = zip(row, ByteNetwork.untrained(), strict=True)
    return ByteNetwork(
        *(
            np.array(flat, np.float32).reshape(template.shape)
            for flat, template in pairs
        )
    )


def _make_shard_trainer(
    state: np.ndarray, n_epochs: int, step_bounds: np.ndarray, round_index: int
) -> Callable[[pa.Table], pa.Table]:
    """Build the function that trains a shard for one round of ``n_epochs`` shuffled epochs."""

    def train_shard(shard: pa.Table) -> pa.Table:
        # Sort first to make training deterministic.
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = shard["text"].combine_chunks()
        labels = shard["quality"].to_numpy()
        rng = np.random.default_rng(round_index)
        steps_per_epoch = math.ceil(len(shard) / _TEXTS_PER_STEP)
        permutations = (rng.permutation(len(shard)) for _ in range(n_epochs))
        batches = [
            batch
            for indices in permutations
            for batch in np.array_split(indices, steps_per_epoch)
        ]
        steps = np.linspace(
            step_bounds[round_index] + 1, step_bounds[round_index + 1], len(batches)
        )
        new_state = train(
            state, ((texts.take(b), labels[b]) for b in batches), steps, step_bounds[-1]
        )
        return pa.table({"rows": [len(shard)], "state": [new_state.tobytes()]})

    return train_shard
