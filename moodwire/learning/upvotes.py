"""Predict a story's upvotes from features available at submission time.

Host, author, title word, hour, weekday and sentiment are target encoded: each value is replaced by
its stories' average deviation from the mean log upvotes, smoothed toward zero for rare values
(Micci-Barreca, SIGKDD Explorations 2001). A linear regression then learns a weight per feature
type. Encodings are computed out of fold, with folds assigned by day, to prevent target leakage from
a story or its duplicates. They stay in a DataFrame, so feature cardinality is not limited.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.dates import epoch_hour, utc_date
from moodwire.functions.text import url_host, words
from moodwire.operators.skew import lookup
from moodwire.workspace import materialize

FOLDS = 5
# Smoothing strength: each encoding is computed as if this many average stories also had the value.
PRIOR_STORIES = {
    "host": 3,
    "author": 5,
    "hour": 50,
    "weekday": 50,
    "sentiment": 50,
    "word": 50,
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastResult:
    """Predictions for the held-out stories, with their root mean squared error (RMSE).

    `baseline_error` is the RMSE of the training mean. Both are None if the held-out set is empty.
    """

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def predict_upvotes(classified: DataFrame, train_before: datetime) -> ForecastResult:
    """Train on stories published before `train_before` and predict upvotes for the rest."""
    published = F.col("date_published")
    # Newer stories go into an extra held-out fold that is never used for training.
    fold = F.when(
        published < train_before, F.pmod(F.unix_date(utc_date(published)), FOLDS)
    )
    valid_stories = classified.filter(
        (F.col("score") >= 0) & published.isNotNull()
    ).select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.col("score").alias("upvotes"),
        fold.otherwise(FOLDS).alias("fold"),
        _extract_features().alias("traits"),
    )
    stories = materialize(valid_stories, "story-traits")
    is_training = F.col("fold") < FOLDS
    train_count, mean = (
        stories.filter(is_training).agg(F.count("*"), F.avg(_log_upvotes())).first()
    )
    mean = mean or 0.0

    encoded = materialize(_with_target_encoding(stories, mean), "story-effects")
    prediction = _fit(encoded.filter(is_training)) if train_count else F.lit(mean)
    predictions = encoded.filter(~is_training).select(
        "id", "upvotes", prediction.alias("predicted_log")
    )
    error, baseline = predictions.agg(
        _rmse(F.col("predicted_log")), _rmse(F.lit(mean))
    ).first()
    log.info("held-out error %s, against %s for the training mean", error, baseline)
    return ForecastResult(predictions, error, baseline)


def _extract_features() -> Column:
    """Return a story's features as (`kind`, `trait`) structs; `trait` hashes the kind and value."""

    def hash_feature(kind: str, *values: Column | str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), *values).alias("trait")
        )

    title_words = F.array_distinct(words(F.coalesce("title", F.lit(""))))
    return F.concat(
        F.array(
            hash_feature("host", url_host(F.col("url"))),
            hash_feature("author", "author"),
            hash_feature("hour", F.pmod(epoch_hour("date_published"), 24)),
            hash_feature("weekday", F.weekday(utc_date("date_published"))),
            hash_feature(
                "sentiment", "sentiment_label", F.floor(F.col("sentiment_score") * 10)
            ),
        ),
        F.transform(title_words, lambda word: hash_feature("word", word)),
    )


def _with_target_encoding(stories: DataFrame, mean: float) -> DataFrame:
    """Replace `traits` with a column per feature type holding its summed out-of-fold encodings."""
    story_columns = ["row", "id", "upvotes", "fold"]
    features = stories.select(*story_columns, F.inline("traits"))
    prior = F.create_map(
        *(F.lit(part) for entry in PRIOR_STORIES.items() for part in entry)
    )

    def encode_out_of_fold(fold: int) -> Column:
        deviation = F.when(F.col("fold") != fold, _log_upvotes() - mean)
        return F.sum(deviation) / (F.count(deviation) + prior[F.col("kind")])

    encodings = (
        features.filter(F.col("fold") < FOLDS)
        .groupBy("trait", "kind")
        .agg(F.array(*map(encode_out_of_fold, range(FOLDS + 1))).alias("effects"))
    )
    encoded = F.get("effects", F.col("fold"))
    return (
        lookup(features, encodings, ["trait", "kind"])
        .groupBy(*story_columns)
        .agg(
            *(
                F.sum(F.when(F.col("kind") == kind, encoded)).alias(kind)
                for kind in PRIOR_STORIES
            )
        )
        .fillna(0.0, list(PRIOR_STORIES))
    )


def _fit(training: DataFrame) -> Column:
    """Fit a linear regression on the encoded features and return its prediction expression."""
    features = array_to_vector(F.array(*PRIOR_STORIES)).alias("features")
    examples = training.select(_log_upvotes().alias("label"), features)
    model = LinearRegression(regParam=1e-3, solver="normal").fit(examples)
    weighted_features = (
        F.col(kind) * float(weight)
        for kind, weight in zip(PRIOR_STORIES, model.coefficients)
    )
    return sum(weighted_features, F.lit(model.intercept))


def _log_upvotes() -> Column:
    return F.log1p("upvotes")


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg((prediction - _log_upvotes()) ** 2))
