"""Test the live transports with a scripted HTTP client in place of the network."""

import io
import json
import os
import time
import urllib.error
import urllib.request
import urllib.response
from email import message_from_string
from itertools import pairwise
from types import SimpleNamespace
from unittest import mock

import pytest

from moodwire.plans import collect, fetch
from moodwire.queries import scratch
from moodwire.queries.collection import collection_funnel
from moodwire.sources import http, jsonl
from moodwire.sources.transports import LivePages, LiveSite
from tests.fake_web import FakeWeb
from tests.support import get_physical_plan

API = "https://api.example/v0"


def item(**fields):
    return json.dumps({"type": "story", **fields})


def compute_intervals(timestamps):
    return [later - earlier for earlier, later in pairwise(timestamps)]


def test_request_uses_fixed_user_agent_and_timeout(monkeypatch):
    sent_requests = []

    def urlopen(request, timeout):
        sent_requests.append(
            (request.get_method(), request.full_url, request.data, timeout)
        )
        assert request.get_header("User-agent") == http.USER_AGENT
        headers = message_from_string("Content-Type: text/html; charset=latin-1")
        return urllib.response.addinfourl(
            io.BytesIO(b"caf\xe9"), headers, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)

    assert http.send("https://bücher.example:8443/ü x?a=%20") == (200, "café")
    assert http.send("http://model.example/", '{"text": "é"}') == (200, "café")
    assert sent_requests == [
        ("GET", "https://xn--bcher-kva.example:8443/%C3%BC%20x?a=%20", None, 30),
        ("POST", "http://model.example/", '{"text": "é"}'.encode(), 30),
    ]


def test_unbounded_response_fails_only_its_own_row(spark):
    def urlopen(request, timeout):
        def read1(size):
            time.sleep(0.01)
            return b"x" * (size if "flood" in request.full_url else 1)

        response = urllib.response.addinfourl(
            io.BytesIO(b"page"), message_from_string(""), "", 200
        )
        if "fine" not in request.full_url:
            response.read1 = read1
        return response

    def client(url, payload):
        with mock.patch("urllib.request.urlopen", urlopen):
            return http.send(url, payload, timeout=1, max_bytes=100_000)

    urls = [(f"https://{host}.example/",) for host in ("drip", "fine", "flood")]

    pages = LivePages(client, connections=1)(spark.createDataFrame(urls, "url string"))

    assert [
        (page.html, page.fetch_error) for page in pages.orderBy("url").collect()
    ] == [
        (None, "TimeoutError: the answer did not end in time"),
        ("page", None),
        (None, "ValueError: the answer has more than 100000 bytes"),
    ]


def test_downloads_are_written_before_any_shuffle(spark, tmp_path):
    written = []
    target = SimpleNamespace(replace=written.append, read=written.pop)
    stories = spark.createDataFrame([("https://a.example/",)], "url string")

    plan = get_physical_plan(
        fetch.fetch_pages(stories, LivePages(FakeWeb(tmp_path, {})), target)
    )

    assert plan.index("MapInArrow") < plan.index("Exchange")


def test_http_error_status_is_returned_without_raising(monkeypatch):
    def urlopen(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 503, "busy", None, io.BytesIO())

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)

    assert http.send("https://a.example/") == (503, None)


@pytest.mark.parametrize("url", ["file:///etc/hostname", "a.example/no-scheme"])
def test_rejects_non_http_urls(url):
    with pytest.raises(ValueError, match="not an http"):
        http.send(url)


def test_items_are_retried_with_backoff_and_not_refetched_on_read(spark, tmp_path):
    responses = {
        1: [item(title="at once", by="ann", time=5)],
        2: [TimeoutError("slow"), 503, item(title="third time")],
        3: [500, "{cut off", 429, item(title="too late")],
        4: ["null"],
    }
    web = FakeWeb(
        tmp_path,
        {f"{API}/item/{n}.json": sequence for n, sequence in responses.items()},
    )
    ids = spark.createDataFrame([(n,) for n in (1, 1, 2, 3, 4)], "id bigint")

    results = fetch.fetch_items(
        ids,
        LiveSite(API, web, connections=1).items,
        scratch.table(spark, "items", ["id"]),
    )

    actual = results.select("id", "attempts", "succeeded", "fetch_error", "title")
    assert sorted(actual.collect()) == [
        (1, 1, True, None, "at once"),
        (2, 3, True, None, "third time"),
        (3, 3, False, "HTTP 429", None),
        (4, 1, True, None, None),
    ]
    assert results.filter("id = 1").select("posted_by", "unix_time").first() == (
        "ann",
        5,
    )
    assert len(web.calls()) == 8
    assert min(compute_intervals(web.times(API))) >= 0.5
    first_delay, second_delay = compute_intervals(web.times("item/2"))
    assert first_delay >= 1
    assert second_delay >= 2


def test_max_attempts_is_configurable(spark, tmp_path):
    web, ids = FakeWeb(tmp_path, {}), spark.range(1)

    result = fetch.call_with_retry(ids, LiveSite(API, web).items, attempts=1).first()

    assert (result.attempts, result.fetch_error, len(web.calls())) == (1, "HTTP 404", 1)
    with pytest.raises(ValueError, match="at least one"):
        fetch.call_with_retry(ids, LiveSite(API, web).items, attempts=0)


def test_pages_are_fetched_once_and_rate_limited_per_host(spark, tmp_path):
    responses = {
        "https://a.example/1": ["<p>one"],
        "https://WWW.a.example/2": [""],
        "https://a.example:8443/3": [503, "never asked for"],
        "https://b.example/": [ConnectionError("reset")],
    }
    web = FakeWeb(tmp_path, responses)
    stories = spark.createDataFrame(
        [(url,) for url in [*responses, "https://a.example/1"]], "url string"
    )

    results = fetch.fetch_pages(
        stories, LivePages(web), scratch.table(spark, "pages", ["url"])
    )

    actual = results.select("url", "stories", "succeeded", "html", "fetch_error")
    assert sorted(actual.collect()) == [
        ("https://WWW.a.example/2", 1, True, "", None),
        ("https://a.example/1", 2, True, "<p>one", None),
        ("https://a.example:8443/3", 1, False, None, "HTTP 503"),
        ("https://b.example/", 1, False, None, "ConnectionError: reset"),
    ]
    assert len(web.calls()) == 4
    assert min(compute_intervals(web.times("a.example"))) >= 0.5


def test_worker_crash_does_not_lose_or_duplicate_pages(spark, tmp_path):
    urls = [f"https://host{n}.example/" for n in range(200)]
    web = FakeWeb(tmp_path, dict.fromkeys(urls, ["page"]))
    crash_marker = tmp_path / "died"

    def crash_once(url, payload):
        if len(web.calls()) > 100 and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return web(url, payload)

    stories = spark.createDataFrame([(url,) for url in urls], "url string")
    target = scratch.table(spark, "pages", ["url"])

    results = fetch.fetch_pages(stories, LivePages(crash_once, connections=2), target)

    assert crash_marker.exists()
    assert sorted(row.url for row in results.collect() if row.succeeded) == sorted(urls)


def test_crawl_ingests_feed_into_raw_directory(spark, tmp_path):
    web = FakeWeb(
        tmp_path,
        {
            f"{API}/beststories.json": [503, "[1, 2, 3, 4, 5]"],
            f"{API}/item/1.json": [
                item(url="https://a.example/", text="own", score=7, new=[1.0])
            ],
            f"{API}/item/2.json": [item(url="https://gone.example/")],
            f"{API}/item/3.json": [item(type="job", url="https://job.example/")],
            "https://a.example/": ["<article>The <b>page</b></article>"],
        },
    )
    site = LiveSite(API, web, pause=0, first_retry_wait=0)
    raw_dir = f"{tmp_path}/raw"

    count = collect.crawl(
        spark, site, LivePages(web), raw_dir, "best", 4, dataset=str(tmp_path)
    )

    (story,) = jsonl.read_stories(spark, raw_dir).collect()
    assert count == 1
    assert '"new":[1.0]' in jsonl.read_lines(spark, raw_dir).first().line
    assert (story.id, story.score, story.text, story.text_length) == (
        1,
        7,
        "The\npage",
        8,
    )
    assert not web.times("item/5") + web.times("job.example")
    funnel = (
        collection_funnel(spark, str(tmp_path))
        .select("outcome", "story_count")
        .collect()
    )
    assert dict(funnel) == {
        "too_short": 1,
        "fetch_failed": 1,
        "not_story": 1,
        "no_item": 2,
    }


def test_crawl_raises_on_unreadable_feed(spark, tmp_path):
    web = FakeWeb(tmp_path, {f"{API}/topstories.json": ['{"error": "slow down"}']})

    with pytest.raises(RuntimeError, match="could not read the top feed"):
        collect.crawl(
            spark, LiveSite(API, web, first_retry_wait=0), LivePages(web), str(tmp_path)
        )
