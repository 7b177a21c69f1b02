"""Candidate labels and pluggable scorers for text classification.

A scorer takes an array column of texts and returns, for each text, an array with one positive
weight per label, or null if scoring that text failed. Only the ratios between the weights matter.
Pass an empty array to skip model inference for a row.
"""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import ascii_lower

# Capped because labels are embedded in the query plan, as they would be in a model's prompt.
MAX_LABELS = 1000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Label:
    """A hypothesis that a text may support, scored relative to the others in its `label_set`."""

    label_id: int
    label_set: str
    text: str
    cue_words: tuple[str, ...] = ()


# Articles are scored against these two hypotheses unless the caller provides other labels.
DEFAULT_SENTIMENT_LABELS = (
    Label(
        1, "sentiment", "The writer expresses optimism about artificial intelligence."
    ),
    Label(
        2, "sentiment", "The writer expresses pessimism about artificial intelligence."
    ),
)

Scorer = Callable[[Column, Sequence[Label]], Column]
# Takes texts and label texts, and returns one row of logits per text.
Model = Callable[[list[str], list[str]], np.ndarray]


def load_labels(
    candidate_labels: DataFrame,
    label_set: str | None = None,
    max_labels: int = MAX_LABELS,
) -> list[Label]:
    """Load one or all label sets in `label_id` order; raise if empty or over `max_labels`."""
    if label_set is not None:
        candidate_labels = candidate_labels.filter(F.col("label_set") == label_set)
    rows = candidate_labels.orderBy("label_id").take(max_labels + 1)
    if not 0 < len(rows) <= max_labels:
        raise ValueError(f"expected between 1 and {max_labels} candidate labels")
    return [
        Label(row.label_id, row.label_set, row.label_text, tuple(row.cue_words))
        for row in rows
    ]


def cue_word_scorer(texts: Column, labels: Sequence[Label]) -> Column:
    """Score each label as 1 plus the number of occurrences of its cue words in the text.

    Requires no model and scans each text once for all labels.
    """
    cues_per_label = [
        [word for word in label.cue_words if word and re.fullmatch("[a-z]+", word)]
        for label in labels
    ]
    pattern = F.lit(
        _any_word_pattern(sorted({word for words in cues_per_label for word in words}))
    )

    def extract_cue_words(text: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(F.concat(F.lit(" "), text), pattern), ascii_lower
        )

    def compute_weights(matches: Column) -> Column:
        return F.array(
            *(_count_matching_words(matches, words) + 1.0 for words in cues_per_label)
        )

    return F.transform(F.transform(texts, extract_cue_words), compute_weights)


def _any_word_pattern(sorted_words: Sequence[str]) -> str:
    """Build a regex matching a non-letter, then any of the words as group 1, ignoring ASCII case.

    A lookahead on the first few letters and grouping alternatives by first letter make this twice
    as fast as a flat alternation.
    """
    prefix_pattern = "".join(
        f"[{''.join(sorted(set(letters)))}]" for letters in zip(*sorted_words)
    )
    branches = "|".join(
        f"{initial}(?:{'|'.join(word[1:] for word in words)})"
        for initial, words in groupby(sorted_words, key=lambda word: word[0])
    )
    return rf"\P{{Alpha}}(?i:(?={prefix_pattern})({branches or '(?!)'}))(?!\p{{Alpha}})"


def _count_matching_words(matches: Column, words: Sequence[str]) -> Column:
    return F.array_size(F.filter(matches, lambda word: word.isin(*words)))


@dataclass(frozen=True)
class ModelScorer:
    """Scorer backed by a Python model that each task loads once by calling `load`.

    If inference fails on a batch, its texts are retried individually, so only the failing texts
    get null weights. A failure to load the model fails the job.
    """

    load: Callable[[], Model]
    batch_size: int = 32

    def __call__(self, texts: Column, labels: Sequence[Label]) -> Column:
        label_texts = [label.text for label in labels]

        def score_batches(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = self.load()
            for arrow_batch in arrow_batches:
                flat_texts, weights = arrow_batch.flatten(), []
                for start in range(0, len(flat_texts), self.batch_size):
                    text_batch = flat_texts.slice(start, self.batch_size).to_pylist()
                    weights += _predict_weights_with_fallback(
                        model, text_batch, label_texts
                    )
                offsets = arrow_batch.offsets.to_numpy()
                values = pa.array(weights, pa.list_(pa.float64()))
                yield pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), values)

        # Mark the UDF nondeterministic so Spark does not duplicate it in a downstream filter.
        return F.arrow_udf(score_batches, "array<array<double>>").asNondeterministic()(
            texts
        )


def _predict_weights_with_fallback(
    model: Model, texts: list[str], label_texts: list[str]
) -> list:
    try:
        logits = np.asarray(model(texts, label_texts), dtype=np.float64)
        if (
            logits.shape != (len(texts), len(label_texts))
            or not np.isfinite(logits).all()
        ):
            raise ValueError(
                "the model must return one finite logit per text and label"
            )
    except Exception:
        if len(texts) == 1:
            log.warning("the model failed on a text", exc_info=True)
            return [None]
        return [
            _predict_weights_with_fallback(model, [text], label_texts)[0]
            for text in texts
        ]
    return np.exp(logits - logits.max(axis=1, keepdims=True)).tolist()
