"""Test ONNX inference end to end, using a toy model whose logits can be computed by hand."""

import json
import math
import os
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, processors

from moodwire import cli
from moodwire.operators.classify import classify
from moodwire.operators.entailment import EntailmentModel, build_entailment_scorer
from moodwire.plans.serving import open_published_articles
from moodwire.queries import scratch
from moodwire.queries.classification import (
    classify_stories,
    load_sentiment_labels,
    zero_shot_entailment,
)
from tests.toy_model import CUE_LOGIT, write_model


def test_long_text_is_scored_without_truncation(spark, sample_data):
    labels = load_sentiment_labels(spark, sample_data)
    # 12 hypothesis tokens and 3 special tokens per pair leave 10 text tokens per window.
    scorer = build_entailment_scorer(spark, write_model(spark, labels, max_tokens=27))
    texts = [(1, "Promising progress"), (2, "word " * 30 + "risk " * 10), (3, " ")]

    labelled_df = classify(
        spark.createDataFrame(texts, "id int, text string"), labels, scorer
    )

    assert [row[2:] for row in sorted(labelled_df.collect())] == [
        ("optimistic", pytest.approx(1 / (1 + math.exp(-2 * CUE_LOGIT)))),
        ("pessimistic", pytest.approx(1 / (1 + math.exp(-10 * CUE_LOGIT / 4)))),
        ("unknown", 0.0),
    ]


def test_input_ids_match_byte_level_tokenizer_pair_encoding():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.post_processor = processors.RobertaProcessing(("</s>", 2), ("<s>", 0))
    input_ids = []

    def fake_run(_, inputs):
        input_ids.extend(inputs["input_ids"].tolist())
        return [np.zeros((len(inputs["input_ids"]), 3))]

    session = SimpleNamespace(
        run=fake_run, get_inputs=lambda: [SimpleNamespace(name="input_ids")]
    )

    EntailmentModel(session, tokenizer, entailment_index=2, max_tokens=64)(
        ["Café AI!"], ["hope"]
    )

    assert input_ids == [tokenizer.encode("Café AI!", "This example is hope.").ids]


def test_entailment_labels_mostly_match_cue_word_labels(spark, sample_data):
    model_dir = write_model(spark, load_sentiment_labels(spark, sample_data))

    model_df = zero_shot_entailment(spark, sample_data, model_dir).select(
        "id", "sentiment_label"
    )
    baseline_df = classify_stories(spark, sample_data).select("id", "sentiment_label")

    assert model_df.count() == baseline_df.count()
    assert model_df.intersectAll(baseline_df).count() >= 0.97 * baseline_df.count()


def test_cli_commands_classify_with_onnx_model(spark, sample_data, tmp_path):
    model_dir = write_model(spark, load_sentiment_labels(spark, sample_data))
    warehouse = scratch.warehouse(spark)
    args = f"--raw {tmp_path}/raw --model {model_dir}"
    (tmp_path / "raw").mkdir()

    for n, word in enumerate(["hopeful ", "bleak "]):
        story = {"id": n, "type": "story", "time": 0, "url": f"u{n}", "text": word * 30}
        (tmp_path / "raw" / f"{n}.jsonl").write_text(json.dumps(story))
        cli.main(f"classify-new {args} --database {warehouse.database}".split())
        cli.main(
            f"follow-stories {args} --published {tmp_path} --progress {tmp_path}/p".split()
        )

    for table in (
        warehouse.classified,
        open_published_articles(spark, f"{tmp_path}/articles"),
    ):
        sentiments = table.read().select("url", "sentiment_label").collect()
        assert sorted(sentiments) == [("u0", "optimistic"), ("u1", "pessimistic")]
