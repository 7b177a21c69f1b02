"""A fast text classifier distilled from the labels of the slower teacher model.

All words are feature-hashed, and L1 regularization handles feature selection.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import words
from moodwire.operators.engagement import sentiment_count_aggs
from moodwire.schemas import POLAR_LABELS, OPTIMISTIC, PESSIMISTIC
from moodwire.workspace import materialize

# Hold out one in N stories for testing. Splitting by id keeps a story's rows in the same split.
HOLD_OUT_EVERY = 5
DIMENSIONS = 1 << 18
# A word gets a nonzero weight only if its correlation with the label is at least roughly this many
# standard errors from zero.
SIGNIFICANCE = 2.5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DistillationResult:
    """Predictions for all rows, and test-set accuracy against the stored labels.

    `baseline` is the accuracy of always predicting the majority training class. Both metrics are
    None if the test set is empty.
    """

    predictions: DataFrame
    agreement: float | None
    baseline: float | None


def distill(
    classified_df: DataFrame, model_dir: str, num_features: int = DIMENSIONS
) -> DistillationResult:
    """Fit on the training split, save the model to a new directory and score all rows."""
    stories_df = classified_df.select(
        "id", "text", "sentiment_label", _assign_split().alias("role")
    )
    train_df = stories_df.filter(F.col("role") == "train")
    label_counts = train_df.agg(*sentiment_count_aggs()).first().asDict()
    hasher = _build_hasher(num_features)
    features_df = materialize(
        _with_features(stories_df, hasher).drop("text"), "word-features"
    )
    _fit(features_df, hasher, sum(label_counts.values())).save(
        f"{model_dir}/classifier"
    )

    # Reload the model: the one returned by `fit` references the session and cannot always be
    # serialized for the executors.
    predictions_df = _with_prediction(features_df, _load_model(model_dir))
    stored_label = F.col("sentiment_label")
    majority_label = max(POLAR_LABELS, key=label_counts.get)
    matches = (stored_label == F.col("predicted_label"), stored_label == majority_label)
    test_df = predictions_df.filter(F.col("role") == "test")
    agreement, baseline = test_df.agg(
        *(F.avg(match.cast("int")) for match in matches)
    ).first()
    log.info(
        "held-out agreement %s, against %s for always guessing", agreement, baseline
    )
    return DistillationResult(predictions_df, agreement, baseline)


def predict(model_dir: str, stories_df: DataFrame) -> DataFrame:
    """Score `text` with a saved model, adding `predicted_label` and the `optimism` probability."""
    classifier = _load_model(model_dir)
    return _with_prediction(
        _with_features(stories_df, _build_hasher(classifier.numFeatures)), classifier
    )


def _load_model(model_dir: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(f"{model_dir}/classifier")


def _build_hasher(num_features: int) -> HashingTF:
    return HashingTF(
        numFeatures=num_features, binary=True, inputCol="words", outputCol="features"
    )


def _with_features(stories_df: DataFrame, hasher: HashingTF) -> DataFrame:
    tokenized_df = stories_df.withColumn("words", words(F.coalesce("text", F.lit(""))))
    return hasher.transform(tokenized_df).drop("words")


def _with_prediction(
    features_df: DataFrame, classifier: LogisticRegressionModel
) -> DataFrame:
    optimism = vector_to_array(F.col("probability"))[1]
    label = F.when(optimism >= 0.5, OPTIMISTIC).otherwise(PESSIMISTIC)
    prediction_cols = [label.alias("predicted_label"), optimism.alias("optimism")]
    return (
        classifier.transform(features_df)
        .select(*features_df.columns, *prediction_cols)
        .drop("features")
    )


def _assign_split() -> Column:
    split = F.when(F.col("id") % HOLD_OUT_EVERY == 0, "test").otherwise("train")
    return F.when(F.col("sentiment_label").isin(*POLAR_LABELS), split).otherwise(
        "unlabelled"
    )


def _fit(
    features_df: DataFrame, hasher: HashingTF, train_count: int
) -> LogisticRegressionModel:
    is_optimistic = (
        (F.col("sentiment_label") == OPTIMISTIC).cast("bigint").alias("label")
    )
    train_df = features_df.filter(F.col("role") == "train").select(
        is_optimistic, "features"
    )
    # Add one empty text per class to smooth the prior and allow fitting when a class has no rows.
    empty_texts_df = features_df.sparkSession.range(2, numPartitions=1).withColumn(
        "text", F.lit("")
    )
    smoothing_df = _with_features(empty_texts_df, hasher).select("id", "features")
    # Roughly balanced binary labels have a standard deviation of 0.5.
    l1_penalty = SIGNIFICANCE / (2 * math.sqrt(train_count + 2))
    estimator = LogisticRegression(
        regParam=l1_penalty, elasticNetParam=1, maxIter=15, tol=1e-3
    )
    return estimator.fit(train_df.union(smoothing_df))
