"""Severity classifier trained on human-labelled events."""

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.clock import timestamp_ntz_literal
from fleetlog.functions.messages import message_shape
from fleetlog.functions.tags import SEVERITIES
from fleetlog.sources import scratch, storage
from fleetlog.sources.commits import CommitLog

logger = logging.getLogger(__name__)

# INFO comes first because ties (e.g. with no training data) resolve to the first class.
_CLASSES = list(reversed(SEVERITIES))

# Size of the hashed feature space, which limits the model to a few megabytes.
_NUM_FEATURES = 1 << 17
_SMOOTHING = 0.002


class SeverityModel:
    """Deterministic Naive Bayes classifier over the process name and message shape tokens."""

    def __init__(self, pipeline: PipelineModel):
        self._pipeline = pipeline

    @classmethod
    def fit(cls, labelled: DataFrame) -> "SeverityModel":
        """Train on ``process``, ``message`` and ``label``, summing ``weight`` over duplicates."""
        target = (F.array_position(F.lit(_CLASSES), F.col("label")) - 1).alias("target")
        examples = labelled.groupBy("process", message_shape(), target).agg(
            F.sum("weight").alias("weight")
        )
        # A near-zero-weight row per class keeps class indices stable when a label is missing.
        class_placeholders = labelled.sparkSession.range(0, len(_CLASSES), 1, 1).select(
            F.array().alias("tokens"),
            F.col("id").alias("target"),
            F.lit(1e-9).alias("weight"),
        )
        hasher = HashingTF(
            inputCol="tokens",
            outputCol="features",
            binary=True,
            numFeatures=_NUM_FEATURES,
        )
        tokens = examples.select(_feature_tokens(), "target", "weight").unionByName(
            class_placeholders
        )
        training = hasher.transform(scratch.checkpoint(tokens))
        classifier = NaiveBayes(
            labelCol="target", weightCol="weight", smoothing=_SMOOTHING
        )
        # Mask tokens not seen in training, which would bias predictions toward the rarest class.
        seen_features = training.select(Summarizer.max(F.col("features"))).first()[0]
        mask = ElementwiseProduct(
            scalingVec=seen_features, inputCol="features", outputCol="known"
        )
        return cls(
            PipelineModel(
                [hasher, mask, classifier.fit(training).setFeaturesCol("known")]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "SeverityModel":
        """Load the latest model saved at ``location`` by ``train_severity_model``."""
        return cls(PipelineModel.load(f"{_newest(spark, location)}/model"))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self._pipeline.save(path)

    def predict(self, events: DataFrame) -> DataFrame:
        """Add a ``predicted`` severity column based only on ``process`` and ``message``."""
        with_shape = events.select("*", message_shape())
        scored = self._pipeline.transform(with_shape.select("*", _feature_tokens()))
        predicted = F.get(F.lit(_CLASSES), F.col("prediction").cast("int"))
        return scored.select(*events.columns, predicted.alias("predicted"))

    def agreement(self, labelled: DataFrame) -> DataFrame:
        """Return one row with the label count and the accuracy of predicted and stored severity."""

        def weighted_accuracy(column: str) -> Column:
            matched_weight = F.when(
                F.col(column) == F.col("label"), F.col("weight")
            ).otherwise(0)
            return F.sum(matched_weight) / F.sum("weight")

        return self.predict(labelled).agg(
            F.zeroifnull(F.sum("weight")).alias("labels"),
            weighted_accuracy("predicted").alias("model_agreement"),
            weighted_accuracy("severity").alias("stored_agreement"),
        )


def train_severity_model(
    events: DataFrame, reviews: DataFrame, holdout_start: datetime, location: str
) -> SeverityModel:
    """Train on labelled events before ``holdout_start`` and evaluate on the rest.

    The model and its holdout agreement metrics are saved at ``location``. Duplicate and
    conflicting labels are all counted; undecided or unknown labels are ignored.
    """
    label_counts = (
        reviews.where(F.col("label").isin(*SEVERITIES))
        .groupBy(F.col("event_id").alias("id"), "label")
        .agg(F.count("*").alias("weight"))
    )
    is_held_out = (F.col("ts") >= timestamp_ntz_literal(holdout_start)).alias(
        "is_held_out"
    )
    joined = label_counts.join(
        events.select("id", "process", "message", "severity", is_held_out), "id"
    )
    with scratch.materialized(joined) as labelled:
        model = SeverityModel.fit(labelled.where(~F.col("is_held_out")))
        agreement = scratch.checkpoint(model.agreement(labelled.where("is_held_out")))

    def write_artifacts(path: str) -> None:
        model.save(f"{path}/model")
        agreement.write.parquet(f"{path}/agreement")

    CommitLog(events.sparkSession, location).commit_next(write_artifacts)
    logger.info("held-out agreement: %s", agreement.first().asDict())
    return model


def load_holdout_agreement(spark: SparkSession, location: str) -> DataFrame:
    """Load the holdout agreement metrics of the latest model saved at ``location``."""
    return storage.read_parquet(spark, [f"{_newest(spark, location)}/agreement"])


def _newest(spark: SparkSession, location: str) -> str:
    path = CommitLog(spark, location).newest()
    if path is None:
        raise FileNotFoundError(f"no severity model has been stored at {location}")
    return path


def _feature_tokens() -> Column:
    """Build tokens from the ``shape`` words, the ``process`` and word-process feature crosses."""
    words = F.split(F.lower("shape"), " ")
    crosses = F.transform(words, lambda word: F.concat_ws(" ", word, "process"))
    return F.concat(words, F.array(F.concat(F.lit("  "), "process")), crosses).alias(
        "tokens"
    )
