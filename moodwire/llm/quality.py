"""Quality filters with adaptive thresholds per language and source.

Typical rates of capitals, punctuation and repetition differ between German and English, and between
forums and source code. Each signal is therefore summarised in a mergeable quantile sketch per
language and source, and a document is rejected if it is an interquartile range (IQR) outlier within
its group. Unlike a fixed percentile cutoff, IQR bounds reject nothing from a clean group. However,
they shift towards the bad data once more than a quarter of a group has the same defect.

Only built-in Spark functions are used. Metrics are computed in one pass and text is never shuffled.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.columns import let
from moodwire.llm.corpus import text_hash, text_or_empty, exclude_documents
from moodwire.operators.skew import lookup, salted_lookup
from moodwire.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 30
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

_WORD = r"[^\x20\x09-\x0D]++"
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts that is flagged when too high or, if `two_sided`, too low.

    `least_spread` is a floor on the IQR, so that a group in which nearly every document has the
    same value does not reject small deviations.
    """

    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return F.try_divide(self.count, self.per)


SIGNALS = {
    "symbols": QualitySignal("n_symbols", "n_words", 0.05),
    "punctuation": QualitySignal("n_punctuation", "word_chars", 0.03),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.05),
    "word_length": QualitySignal("word_chars", "n_words", 0.75, two_sided=True),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.12),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.15),
}


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Compute the counts the signals use for each document (`doc_id`, `text`, `lang`, `source`).

    Words are delimited by ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines
    that duplicate an earlier line. `n_repeat_words` counts words in a trigram that occurs more than
    once in the text. Null text is treated as empty, so all its counts are 0.
    """
    text = F.col("text")
    texts = documents.select("doc_id", text_hash(), "lang", "source", text_or_empty())
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeat_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_punctuation": F.regexp_count(text, F.lit(r"\p{P}")),
    }
    count_cols = [count.cast("bigint").alias(name) for name, count in counts.items()]
    return tokenized.select("doc_id", "text_hash", "lang", "source", *count_cols)


def fails_base_rules() -> Column:
    """Return a predicate on the metrics for text that is too short or repetitive in any group."""
    word_count = F.col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def learn_thresholds(
    metrics: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute each signal's `low` and `high` `thresholds` per `lang` and `source`.

    Thresholds lie `iqr_multiplier` times the IQR beyond the quartiles of the documents that pass
    the base rules. Sketches are built per task and then merged, so a skewed source causes no raw
    rows to be shuffled. A group smaller than `min_group_size` falls back to the thresholds of its
    language, then to those of the corpus. If the corpus is also too small, they are null.
    """
    sketches = [
        F.percentile_approx(signal.value(), [0.25, 0.75], SKETCH_ACCURACY).alias(name)
        for name, signal in signals.items()
    ]
    quartiles = F.when(F.count("*") >= min_group_size, F.struct(*sketches))
    rolled_up = metrics.filter(~fails_base_rules()).rollup("lang", "source")
    levels = materialize(
        rolled_up.agg(F.grouping_id().alias("level"), quartiles.alias("quartiles")),
        "quartiles",
    )
    group_stats, lang_stats, corpus_stats = (
        levels.filter(F.col("level") == level) for level in (0, 1, 3)
    )
    joined = lookup(
        group_stats,
        lang_stats.select("lang", F.col("quartiles").alias("wider")),
        ["lang"],
    )
    joined = joined.withColumn("widest", corpus_stats.select("quartiles").scalar())
    resolved = F.coalesce("quartiles", "wider", "widest")
    bounds = [
        _compute_outlier_bounds(resolved[name], signal, iqr_multiplier).alias(name)
        for name, signal in signals.items()
    ]
    return joined.select("lang", "source", F.struct(*bounds).alias("thresholds"))


def evaluate_quality(
    documents: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return each document's counts, `base_failed`, the failing signals in `outliers`, and `kept`.

    A document is kept if it passes the base rules and no signal is outside its group's thresholds,
    which are inclusive. Null and empty texts fail the base rules. A null language or source forms
    its own group. All rows are counted and evaluated, including duplicates and rows with a null id.
    Empty input returns no rows.
    """
    metrics = materialize(compute_quality_metrics(documents), "quality-counts")
    thresholds = learn_thresholds(metrics, signals, iqr_multiplier, min_group_size)
    joined = salted_lookup(
        metrics, thresholds, ["lang", "source"], ["doc_id", "text_hash"]
    )
    outliers = []
    for name, signal in signals.items():
        bounds = F.col("thresholds")[name]
        outliers.append(
            F.when(~signal.value().between(bounds["low"], bounds["high"]), name)
        )
    return joined.select(
        *metrics.columns,
        fails_base_rules().alias("base_failed"),
        F.array_compact(F.array(*outliers)).alias("outliers"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def drop_low_quality(documents: DataFrame, **options: object) -> DataFrame:
    """Return the documents that pass `evaluate_quality` with `options`, preserving all columns."""
    return exclude_documents(
        documents, evaluate_quality(documents, **options).filter(~F.col("kept"))
    )


def _compute_outlier_bounds(
    quartiles: Column, signal: QualitySignal, iqr_multiplier: float
) -> Column:
    margin = iqr_multiplier * F.greatest(
        quartiles[1] - quartiles[0], F.lit(signal.least_spread)
    )
    low = quartiles[0] - margin if signal.two_sided else F.lit(0.0)
    return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high"))


def _count_repeat_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting to keep the cost at O(n log n) for long texts.

    Trigrams are first sorted as integers, with the hash in the high bits and the position in the
    low bits. Only those that share a hash are then converted to strings and compared exactly.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)]

    def encode_trigram(start: Column) -> Column:
        return F.shiftleft(
            F.hash(*get_trigram(start)).cast("bigint"), _POSITION_BITS
        ).bitwiseOR(start)

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("triple"), start.alias("start")
        )

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_trigram)
    candidates = _filter_repeated_keys(
        codes, lambda code: F.shiftright(code, _POSITION_BITS)
    )
    repeats = _filter_repeated_keys(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["triple"]
    )
    positions = F.transform(
        repeats["start"], lambda start: F.array(start, start + 1, start + 2)
    )
    return F.when(
        F.size(words) >= 3, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _filter_repeated_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep array elements with a duplicate `key`. Elements must sort by that key first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, index: Column) -> Column:
            prev_value = F.get(sorted_values, index - 1)
            next_value = F.get(sorted_values, index + 1)
            return (key(value) == key(prev_value)) | (key(value) == key(next_value))

        return F.filter(sorted_values, has_duplicate_key)

    return let(F.sort_array(values), keep_duplicates)
