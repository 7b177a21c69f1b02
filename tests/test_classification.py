"""Test scorers, the model endpoint, and maintenance of the classified table."""

import json
import math
from types import SimpleNamespace

import numpy as np
import pytest

from moodwire.operators import classify, endpoint, scorers
from moodwire.operators.entailment import EntailmentModel
from moodwire.operators.scorers import DEFAULT_SENTIMENT_LABELS as LABELS
from moodwire.plans import classified
from moodwire.queries import classification as queries
from moodwire.queries import scratch
from moodwire.sources.dataset import read_table
from moodwire.sources.transports import LiveEndpoint
from tests.fake_web import FakeWeb
from tests.support import assert_same_rows, create_df, collect_records, run_duckdb

MODEL_URL = "http://model.example/classify"


def make_recording_scorer(log_path):
    """Build a scorer that logs every input, favours optimism 3:1 and fails on certain texts."""

    def model(texts, labels):
        with log_path.open("a") as file:
            file.write("".join(json.dumps(text) + "\n" for text in texts))
        if any("poison" in text for text in texts):
            raise ValueError("cannot score this")
        return [
            [math.nan if "murky" in text else 1000 + math.log(3), 1000]
            for text in texts
        ]

    log_path.touch()
    return scorers.ModelScorer(lambda: model, batch_size=3)


def read_recorded_calls(log_path):
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def create_texts_df(spark, *texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "id bigint, text string"
    ).coalesce(1)


def reply(optimism):
    return json.dumps(
        {"labels": [label.text for label in LABELS], "scores": [optimism, 1 - optimism]}
    )


def test_classify_isolates_failed_rows_and_skips_blank_text(spark, tmp_path):
    stories_df = create_texts_df(
        spark, "fine", "poison", None, "\t \x01", "murky", "good", "\xa0"
    )

    rows = classify.classify(
        stories_df, LABELS, make_recording_scorer(tmp_path / "notes")
    ).collect()

    optimistic = ("optimistic", pytest.approx(0.75))
    error, unknown = ("error", 0.0), ("unknown", 0.0)
    expected = [optimistic, error, unknown, unknown, error, optimistic, optimistic]
    assert [row[2:] for row in rows] == expected
    assert set(read_recorded_calls(tmp_path / "notes")) == {
        "fine",
        "poison",
        "murky",
        "good",
        "\xa0",
    }


def test_filtering_on_label_does_not_rescore(spark, tmp_path):
    labelled_df = classify.classify(
        create_texts_df(spark, "a", "b"), LABELS, make_recording_scorer(tmp_path / "n")
    )

    assert len(labelled_df.filter("sentiment_label = 'optimistic'").collect()) == 2
    assert read_recorded_calls(tmp_path / "n") == ["a", "b"]


def test_zero_shot_scores_ranks_labels_with_custom_scorer(spark, tmp_path):
    stories_df = create_texts_df(spark, "fine", "poison")

    scores_df = classify.zero_shot_scores(
        stories_df, LABELS, make_recording_scorer(tmp_path / "notes")
    )

    assert scores_df.drop("label_set").collect() == [
        (0, 1, LABELS[0].text, pytest.approx(0.75)),
        (0, 2, LABELS[1].text, pytest.approx(0.25)),
        (1, None, LABELS[0].text, None),
        (1, None, LABELS[1].text, None),
    ]


def test_each_passage_is_scored_once(spark, tmp_path):
    stories_df = create_texts_df(spark, "1. One, two. Three four five!", "42")
    scorer = make_recording_scorer(tmp_path / "n")

    scores = classify.score_by_passage(
        stories_df, LABELS, scorer, passage_words=2
    ).collect()

    assert read_recorded_calls(tmp_path / "n") == ["One, two. ", "Three four ", "five!"]
    assert [(row.passages, row.mean_score) for row in scores] == [
        (3, pytest.approx(0.75)),
        (3, pytest.approx(0.25)),
    ]


def test_classify_defaults_to_first_label_without_cue_words(spark):
    labelled_df = classify.classify(create_texts_df(spark, "some text"), LABELS)

    assert labelled_df.first()[2:] == ("optimistic", 0.5)


@pytest.mark.parametrize("count", [0, scorers.MAX_LABELS + 1])
def test_load_labels_rejects_invalid_label_count(spark, count):
    rows = [{"label_id": n, "cue_words": []} for n in range(count)]

    with pytest.raises(ValueError, match="candidate labels"):
        scorers.load_labels(create_df(spark, "candidate_labels", rows))


def test_entailment_model_splits_long_text_into_windows():
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {
        word: n for n, word in enumerate("[PAD] [CLS] [SEP] ? up down".split())
    }
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "?"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 2), ("[CLS]", 1)
    )
    calls = []

    def fake_run(_, inputs):
        calls.append({name: values.tolist() for name, values in inputs.items()})
        down_counts = (inputs["input_ids"] == vocabulary["down"]).sum(axis=1)
        return [np.column_stack([-down_counts, down_counts])]

    input_specs = [
        SimpleNamespace(name=name)
        for name in ("input_ids", "attention_mask", "token_type_ids")
    ]
    session = SimpleNamespace(run=fake_run, get_inputs=lambda: input_specs)
    model = EntailmentModel(
        session, tokenizer, entailment_index=1, max_tokens=7, template="{}"
    )

    assert model(["up up up down"], ["up"]).tolist() == [[0.25]]
    assert calls == [
        {
            "input_ids": [[1, 4, 4, 4, 2, 4, 2], [1, 5, 2, 4, 2, 0, 0]],
            "attention_mask": [[1, 1, 1, 1, 1, 1, 1], [1, 1, 1, 1, 1, 0, 0]],
            "token_type_ids": [[0, 0, 0, 0, 0, 1, 1], [0, 0, 0, 1, 1, 0, 0]],
        }
    ]


def test_live_endpoint_is_called_once_per_non_blank_row(spark, tmp_path):
    quoted = 'say "hi"\n\\ \U0001f680'
    responses = {
        quoted: [reply(0.25)],
        "down": [500],
        "slow": [TimeoutError()],
        "odd": ["{}"],
    }
    web = FakeWeb(tmp_path, responses)

    rows = endpoint.classify_remotely(
        create_texts_df(spark, *responses, quoted, " \t"), LiveEndpoint(MODEL_URL, web)
    ).collect()

    pessimistic = ("pessimistic", 0.75)
    error = ("error", 0.0)
    expected = [pessimistic, error, error, error, pessimistic, ("unknown", 0.0)]
    assert [row[2:] for row in sorted(rows)] == expected
    candidates = [label.text for label in LABELS]
    assert_same_rows(
        [json.loads(call["payload"]) for call in web.calls()],
        [
            {"text": text, "candidate_labels": candidates}
            for text in [*responses, quoted]
        ],
    )


def test_batch_run_overwrites_orc_table_and_returns_report(spark, tmp_path):
    optimistic, failing = "h" * 101, "b" * 101
    texts = [optimistic, optimistic, failing, "too short"]
    lines = [
        json.dumps({"type": "story", "text": text, "score": n})
        for n, text in enumerate(texts)
    ]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "stories.jsonl").write_text("\n".join(lines))
    web = FakeWeb(tmp_path, {optimistic: [reply(0.75)]})
    table = scratch.warehouse(spark).classified
    table.create(spark.range(9))

    report = classified.classify_folder(
        spark, f"{tmp_path}/raw", LiveEndpoint(MODEL_URL, web), table
    )

    assert (
        report.eligible
        == report.classified
        == table.read().count()
        == len(web.calls())
        == 3
    )
    assert report.distribution == [("error", 1, 0.0, 2.0), ("optimistic", 2, 0.75, 0.5)]
    assert all(path.endswith(".orc") for path in table.read().inputFiles())


def test_batch_run_requires_folder_and_endpoint(spark):
    for folder, service in (("", LiveEndpoint(MODEL_URL)), ("raw", None)):
        with pytest.raises(ValueError, match="required"):
            classified.classify_folder(
                spark, folder, service, scratch.table(spark, "t", ["id"])
            )


@pytest.fixture(params=["folder", "catalog"])
def stored(request, spark, awkward_data):
    """Return the classified table for each storage backend."""
    if request.param == "folder":
        return scratch.classified_stories(spark, awkward_data)
    table = scratch.warehouse(spark).classified
    classified.replace_table(
        read_table(spark, awkward_data, "classified_stories"), table
    )
    return table


def test_incremental_run_scores_only_new_stories_once(
    spark, awkward_data, stored, tmp_path
):
    raw_stories_df = read_table(spark, awkward_data, "raw_stories")
    scorer = make_recording_scorer(tmp_path / "n")

    for _ in range(2):
        classified.classify_new_stories(raw_stories_df, LABELS, stored, scorer)

    expected = run_duckdb(awkward_data, queries.CLASSIFY_INCREMENTAL_SQL).to_pylist()
    assert stored.read().count() == len(expected)
    to_score = [
        row for row in expected if row["is_new"] and row["sentiment_label"] != "unknown"
    ]
    assert len(read_recorded_calls(tmp_path / "n")) == len(to_score) > 0


def test_only_failed_rows_are_retried(stored, tmp_path):
    before = collect_records(stored.read())
    failed = [row["text"] for row in before if row["sentiment_label"] == "error"]
    retryable = sorted(text for text in failed if max(text, default="") > " ")
    web = FakeWeb(tmp_path, dict.fromkeys(retryable, [reply(0.9)]))

    classified.retry_failures(stored, LiveEndpoint(MODEL_URL, web))

    assert (
        sorted(json.loads(call["payload"])["text"] for call in web.calls()) == retryable
    )
    assert stored.read().count() == len(before)
    assert stored.read().filter("sentiment_label = 'error'").count() == len(
        failed
    ) - len(retryable)


def test_refresh_engagement_is_idempotent(spark, awkward_data, stored):
    api_items_df = read_table(spark, awkward_data, "api_items")
    classified.refresh_engagement(stored, api_items_df)
    first_run_rows = collect_records(stored.read())

    classified.refresh_engagement(stored, api_items_df)

    assert_same_rows(stored.read(), first_run_rows)
    assert len({row["run_id"] for row in first_run_rows}) == 2
