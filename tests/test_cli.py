"""Test the CLI, from raw ingestion through to lookups and the speed layer."""

import json
import os
import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest

from moodwire import cli
from moodwire.plans.serving import open_published_articles
from moodwire.queries import scratch
from moodwire.queries.catalogue import QUERIES
from moodwire.sources.transports import LiveEndpoint
from tests.fake_web import FakeWeb
from tests.support import at, create_df


@pytest.fixture
def run(spark, capsys):
    """Provide a command runner that returns the printed rows as field lists, without the header."""

    def run_command(line):
        cli.main(line.split())
        return [row.split("\t") for row in capsys.readouterr().out.splitlines()[1:]]

    return run_command


def test_pipeline_end_to_end(spark, run, tmp_path, monkeypatch):
    text = "x" * 101
    posted_at = int(at("2025-12-05").timestamp())
    story = {
        "id": 1,
        "type": "story",
        "time": posted_at,
        "url": "u",
        "text": text,
        "score": 10,
    }
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "stories.jsonl").write_text(json.dumps(story))
    web = FakeWeb(tmp_path, {text: [503, '{"labels": ["optimism"], "scores": [0.8]}']})
    monkeypatch.setattr(cli, "LiveEndpoint", partial(LiveEndpoint, client=web))
    fetches = [
        {"fetch_id": 1, "id": 1, "score": 20},
        {
            "fetch_id": 2,
            "id": 2,
            "score": 40,
            "item_type": "story",
            "url": "v",
            "unix_time": posted_at,
        },
    ]
    create_df(spark, "api_items", fetches).write.parquet(
        f"{tmp_path}/api_items.parquet"
    )
    database = f"--database {scratch.warehouse(spark).database} --classified-folder {tmp_path}/c"
    published = f"--published {tmp_path}/p"
    endpoint = "--endpoint http://model.example/"

    run(f"rebuild --raw {tmp_path}/raw {endpoint} {database} {published}")
    assert run(f"report {database}") == []

    run(f"retry-failed {endpoint} {database}")
    run(f"refresh-votes --data {tmp_path} {database}")
    run(f"publish {database} {published}")
    assert run(f"report {database}") == [["optimistic", "1", "0.8", "20.0", "", "20"]]
    assert run(f"articles {published} --day 2025-12-05") == [
        ["u", "2025-12-05", "", "", "20", "optimistic", "0.8"]
    ]

    run(f"announce-articles --data {tmp_path} --topic {tmp_path}/topic")
    run(f"follow --topic {tmp_path}/topic {published} --progress {tmp_path}/progress")
    assert run(f"stats {published} --day 2025-12-05") == [
        ["2025-12-05", "2", "30.0", "0.0"]
    ]
    assert run(f"stats {published} --day 2025-12-5") == []

    run(f"offload-text --raw {tmp_path}/raw --archive {tmp_path}/archive {database}")
    assert len(run(f"report {database}")) == 1
    run(f"retract-withdrawn --data {tmp_path} {database} {published}")
    assert (
        run(f"report {database}") == run(f"articles {published} --day 2025-12-05") == []
    )


def test_classified_table_persists_across_processes(spark, run, tmp_path, monkeypatch):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "1.jsonl").write_text(
        json.dumps({"type": "story", "text": "x" * 101})
    )
    web = FakeWeb(tmp_path, {"x" * 101: ['{"labels": ["optimism"], "scores": [0.8]}']})
    monkeypatch.setattr(cli, "LiveEndpoint", partial(LiveEndpoint, client=web))
    database = scratch.warehouse(spark, f"{tmp_path}/spark-warehouse").database
    run(
        f"classify --raw {tmp_path}/raw --endpoint http://model.example/ --database {database}"
    )

    env = os.environ | {"PYTHONPATH": str(Path(cli.__file__).parents[1])}
    command = [sys.executable, "-m", "moodwire", "report"]
    output = subprocess.check_output(command, cwd=tmp_path, env=env, text=True)

    assert "optimistic\t1\t0.8" in output


def test_articles_output_is_not_truncated_unless_limit_is_set(spark, run, tmp_path):
    urls = sorted(f"{'long' * 50}{n}" for n in range(150))
    articles_df = create_df(
        spark, "published_articles", [{"url": url, "day": "d"} for url in urls]
    )
    open_published_articles(spark, f"{tmp_path}/articles").replace(articles_df)

    assert [row[0] for row in run(f"articles --published {tmp_path} --day d")] == urls
    assert len(run(f"articles --published {tmp_path} --day d --limit 2")) == 2


def test_named_query_writes_all_rows(spark, run, sample_data, tmp_path):
    run(f"query --name stage_counts --data {sample_data} --output {tmp_path}/result")

    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


def test_every_query_is_documented():
    docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()

    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []


@pytest.mark.parametrize(
    "line",
    [
        "",
        "classify --raw folder",
        "stats --published p",
        "collect-feed --api-url u --raw r --feed x",
    ],
)
def test_missing_or_invalid_arguments_are_rejected(line):
    with pytest.raises(SystemExit):
        cli.main(line.split())
