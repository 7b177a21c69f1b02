"""Labelling texts inside the job, with any scorer from `operators.scorers`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.columns import evaluate_once
from moodwire.functions.text import is_blank, passages, word_count
from moodwire.operators.scorers import Label, Scorer, cue_word_scorer
from moodwire.schemas import ERROR, OPTIMISTIC, PESSIMISTIC, UNKNOWN

PASSAGE_WORDS = 200


def label_to_sentiment(top_label: Column) -> Column:
    """Reduce the winning statement to a mood: optimistic if it speaks of optimism, else not."""
    return F.when(top_label.contains("optimism"), OPTIMISTIC).otherwise(PESSIMISTIC)


def with_sentiment(stories: DataFrame) -> DataFrame:
    """Replace `top_label` and `top_score` by `sentiment_label` and `sentiment_score`.

    Blank text is `unknown` and any other row without a top label is `error`; both score 0.
    """
    blank = is_blank(F.col("text"))
    label = (
        F.when(blank, UNKNOWN)
        .when(F.col("top_label").isNull(), ERROR)
        .otherwise(label_to_sentiment(F.col("top_label")))
    )
    score = F.coalesce(F.when(~blank, F.col("top_score")), F.lit(0.0))
    labelled = stories.withColumns({"sentiment_label": label, "sentiment_score": score})
    return labelled.drop("top_label", "top_score")


def with_weights(
    rows: DataFrame, labels: Sequence[Label], scorer: Scorer, unless: Column
) -> DataFrame:
    """Add the `weights` of each row's `text`; null where `unless` holds or the scorer failed."""
    texts = F.when(unless, F.array()).otherwise(F.array("text"))
    return rows.withColumn("weights", F.get(scorer(texts, labels), 0)).withColumn(
        "weights", evaluate_once(F.col("weights"))
    )


def get_top_label(weights: Column, labels: Sequence[Label]) -> Column:
    """Return the text of the label with the greatest weight, the earliest on a tie."""
    position = F.array_position(weights, F.array_max(weights)).cast("int")
    return F.when(weights.isNotNull(), F.element_at(_label_texts(labels), position))


def with_top_label(
    rows: DataFrame, labels: Sequence[Label], scorer: Scorer = cue_word_scorer
) -> DataFrame:
    """Add each text's `top_label` and its share of the weight, `top_score`.

    Blank text never reaches the scorer. It gets nulls, as does a text on which the scorer failed.
    """
    weights = F.col("weights")
    top = {
        "top_label": get_top_label(weights, labels),
        "top_score": F.array_max(weights) / _array_sum(weights),
    }
    weighed = with_weights(rows, labels, scorer, unless=is_blank(F.col("text")))
    return weighed.withColumns(top).drop("weights")


def classify(
    stories: DataFrame, labels: Sequence[Label], scorer: Scorer = cue_word_scorer
) -> DataFrame:
    """Add `sentiment_label` and `sentiment_score` to rows with a `text`, without a shuffle."""
    return with_sentiment(with_top_label(stories, labels, scorer))


def zero_shot_scores(
    rows: DataFrame, labels: Sequence[Label], scorer: Scorer = cue_word_scorer
) -> DataFrame:
    """Score every non-null text against every label, ranking the labels within their set.

    The scores of one text and set sum to 1. Where the scorer failed, rank and score are null.
    """
    weights = F.col("weights")
    label_sets = dict.fromkeys(label.label_set for label in labels)
    contests = F.inline(
        F.array(*(_rank_label_set(weights, labels, name) for name in label_sets))
    )
    texts = rows.filter(F.col("text").isNotNull())
    return (
        with_weights(texts, labels, scorer, unless=F.lit(False))
        .select("id", contests)
        .select(
            "id",
            "label_set",
            "total",
            F.posexplode("ranking").alias("position", "entry"),
        )
        .select(
            "id",
            "label_set",
            F.when(F.col("total").isNotNull(), F.col("position") + 1).alias(
                "label_rank"
            ),
            F.get(_label_texts(labels), F.col("entry.at")).alias("label_text"),
            F.try_divide(-F.col("entry.negated_weight"), "total").alias("label_score"),
        )
    )


def _rank_label_set(weights: Column, labels: Sequence[Label], label_set: str) -> Column:
    """Describe one set: its `total` weight, and its labels' positions from heaviest to lightest."""
    members = [at for at, label in enumerate(labels) if label.label_set == label_set]
    entries = (
        F.struct((-weights[at]).alias("negated_weight"), F.lit(at).alias("at"))
        for at in members
    )
    return F.struct(
        F.lit(label_set).alias("label_set"),
        _array_sum(F.array(*(weights[at] for at in members))).alias("total"),
        F.sort_array(F.array(*entries)).alias("ranking"),
    )


def score_by_passage(
    stories: DataFrame,
    labels: Sequence[Label],
    scorer: Scorer = cue_word_scorer,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Score whole texts passage by passage, giving one row per story and label.

    `first_score` is what a model that reads only the start would say; `mean_score` weighs every
    passage by its words. A story's passages stay in its row, so nothing is shuffled.
    """

    def shares(weights: Column) -> Column:
        return F.transform(weights, lambda weight: weight / _array_sum(weights))

    count = F.size("texts")
    last_length = word_count(F.try_element_at("texts", F.lit(-1)))
    lengths = F.array_append(
        F.array_repeat(F.lit(passage_words), count - 1), last_length
    )
    scored = (
        stories.select(
            "id", evaluate_once(passages(F.col("text"), passage_words)).alias("texts")
        )
        .filter(count > 0)
        .select(
            "id",
            lengths.alias("lengths"),
            scorer(F.col("texts"), labels).alias("weights"),
        )
        .withColumn("shares", F.transform("weights", shares))
    )
    label_ids = F.lit([label.label_id for label in labels]).cast("array<bigint>")
    per_label = scored.select(
        "*", F.posexplode(label_ids).alias("at", "label_id")
    ).withColumn("scores", F.transform("shares", lambda passage: F.get(passage, "at")))
    weighted = F.zip_with("scores", "lengths", lambda score, length: score * length)
    return per_label.select(
        "id",
        "label_id",
        F.size("scores").alias("passages"),
        F.get("scores", 0).alias("first_score"),
        F.array_max("scores").alias("max_score"),
        (_array_sum(weighted) / _array_sum(F.col("lengths"))).alias("mean_score"),
    )


def scorer_agreement(
    classified: DataFrame, labels: Sequence[Label], scorer: Scorer = cue_word_scorer
) -> DataFrame:
    """Label the classified table anew and cross-tabulate the stored labels with the new ones."""
    stored = classified.select(
        "text",
        F.col("sentiment_label").alias("stored_label"),
        F.col("sentiment_score").alias("stored_score"),
    )
    stored_total = F.sum(F.count("*")).over(Window.partitionBy("stored_label"))
    return (
        classify(stored, labels, scorer)
        .groupBy("stored_label", F.col("sentiment_label").alias("new_label"))
        .agg(
            F.count("*").alias("article_count"),
            (F.count("*") / stored_total).alias("share"),
            F.avg("stored_score").alias("avg_stored_score"),
            F.avg("sentiment_score").alias("avg_new_score"),
        )
    )


def _label_texts(labels: Sequence[Label]) -> Column:
    return F.lit([label.text for label in labels])


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)
