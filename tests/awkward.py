"""A small edge-case dataset with many nulls, ties, duplicates and malformed inputs.

All data, including the corrupted text, is synthetic. Rows are seeded random combinations of a few
edge-case values per column, so key collisions and ties are common.
"""

import json
import random
from datetime import timedelta

from tests.support import at

OPTIMISM = "The text shows optimism."
PESSIMISM = "The text shows pessimism."

LABELS = [
    dict(zip(("label_id", "label_set", "label_text", "cue_words"), row))
    for row in [
        (7, "sentiment", PESSIMISM, ["risk", "fear", "risk"]),
        (3, "sentiment", OPTIMISM, ["gain", "hope", "hopeful"]),
        (9, "topic", "Chips", ["chip", "risk"]),
        (8, "topic", "Code", ["code", "c++", "Upper"]),
        (2**40, "genre", "Report", []),
    ]
]

IDS = [*range(1, 40), 2**53 + 1, 2**62, -5]
URLS = [
    None,
    "",
    "https://a.example/1",
    "https://a.example/1 ",
    "https://A.example/1",
    "http://WWW.a.example:80/2?x=http://b.example",
    "https://www.www.b.example#top",
    "https://www./",
    "https://BÜCHER.example/ü",
    "no-scheme.example/3",
    "https://\U0001f680.example/",
    "https://\uffee.example/",
    *(f"https://c.example/{i}" for i in range(12)),
]
TITLE_VALUES = [
    None,
    "",
    " ",
    "Chip news",
    " chip NEWS ",
    "\tchip news",
    "É",
    "é",
    "Go, go!",
    "\u212a",
]
AUTHOR_VALUES = [None, "", "ann", "Ann", "bo", "\U0001f680", "\uffee"]
COUNT_VALUES = [None, 0, 1, 1, 7, 7, 250, -3, 2**40]
ITEM_TYPES = ["story"] * 7 + ["Story", "job", None]
TEXT_VALUES = [
    "",
    "short gain",
    "x" * 100,
    "\U0001f680" * 100,
    "\U0001f680" * 101,
    "\t\x00 \n" * 30,
    "\xa0" * 101,
    "GAIN,gain_gain2regain gains hopeful hope " * 4,
    'ris\u212a RISK "fear" \\ gai\u0130n chip\u2028code\r\n' * 5,
    "risk gain code chip " * 50,
    "fear " * 199 + "gain " * 2,
    "word " * 400 + "hope upper c++",
]
TIMESTAMPS = [
    at(text)
    for text in (
        "2025-10-31T23:59:59.999999",
        "2025-11-01T00:00:00",
        "2025-11-02T03:45:00.250000",
        "2025-11-02T04:45:00.250000",
        "2025-11-02T05:45:00.250001",
        "2025-11-26T23:59:59",
        "2025-11-27T00:00:00",
        "2025-11-27T00:10:00",
        "2025-11-27T00:10:00.000001",
        "2025-11-27T00:20:00",
        "2025-11-28T12:00:00",
        "2025-12-05T00:00:00",
    )
]
EPOCH_SECONDS = [None, -1, *(int(ts.timestamp()) for ts in TIMESTAMPS)]
DATE_STRINGS = [
    "2025-12-05",
    "2025-11-27",
    "2025-11-02",
    "2025-12-5",
    "2025-02-30",
    "2025-12-05 ",
    "a/b=c",
]

FEED_BODIES = [
    None,
    "",
    "null",
    "7",
    "[]",
    "[null]",
    "[1,2",
    "[1,2,]",
    "[1,2] x",
    "[1,2][3]",
    "[1 2]",
    "[01]",
    '[1,"2"]',
    '[1,""]',
    "[1,2.0]",
    "[1e1]",
    "[1,true]",
    "[[1]]",
    '{"ids":[1]}',
    " \n[ 4 ,\tnull, 4,-5 ]\r\n",
    json.dumps([None] * 999 + [38, 39, 1]),
]

HTML_PAGES = [
    None,
    "",
    "plain text & no markup",
    "<main>m</main><article>a <b>b</b></article>",
    "<article> <!-- x --> </article><article>x</article><MAIN id=m>&nbsp;m&amp;n </MAIN>",
    "<p>a <b>b</b></p><p>c<p>d<div>outside</div>",
    "<p></p><p></p><p></p>",
    "<p>one</p><script>'<p>two</p><p>three</p>'</script><p>four",
    "<div><article title='1 > 0'>in</div>out",
    f"<article><h1>Long</h1><p>{'gain and risk and hope ' * 8}</article>",
    f"<main>{'fear of the chip ' * 7000}</main>",
]

RESPONSE_BODIES = [
    None,
    "worker stopped",
    '{"labels": ["a"], "scores": [0.5]',
    '{"labels": ["a"], "scores": [0.5]} x',
    '{"labels": ["a"], "scores": [NaN]}',
    "{'labels': ['a'], 'scores': [0.5]}",
    *(
        json.dumps(body)
        for body in [
            {"labels": [OPTIMISM, PESSIMISM], "scores": [0.7, 0.3]},
            {"labels": [OPTIMISM, PESSIMISM], "scores": [1e-9, 1]},
            {"labels": [PESSIMISM, OPTIMISM], "scores": [0.5, 0.5]},
            {"labels": [None, OPTIMISM], "scores": [0.1, 0.9000000000000001]},
            {"labels": ["Optimism"], "scores": [0.6, 0.4]},
            {"labels": [OPTIMISM], "scores": [0.4, 0.6]},
            {"labels": [7, OPTIMISM], "scores": [0.9, 0.1]},
            {"labels": [OPTIMISM, PESSIMISM], "scores": [0.9, "0.1"]},
            {"labels": [OPTIMISM, PESSIMISM], "scores": [0.9, None]},
            {"labels": [OPTIMISM, PESSIMISM], "scores": [0.9, False]},
            {"labels": [OPTIMISM, PESSIMISM], "scores": [0.9, [0.1]]},
            {"labels": OPTIMISM, "scores": [0.9]},
            {"labels": [], "scores": []},
            {"labels": [OPTIMISM]},
            [{"labels": [OPTIMISM], "scores": [1]}],
        ]
    ),
]

MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "17",
    "{}",
    ' {"id": 1}\r',
    '{"id":\r2}',
    '{"id": 1',
    '{"id": 1,}',
    '{"id": 1} x',
    '{"id": 1},{"id": 2}',
    '{"id": 1}],"checksum":0}',
    '[{"id": 1}]',
    "{'id': 1}",
    '{"id": "12"}',
    '{"id": ""}',
    '{"id": 1, "score": 2.0}',
    '{"id": 1, "score": 1e2}',
    '{"id": 1, "score": true}',
    '{"id": 1, "score": NaN}',
    '{"id": 9223372036854775808}',
    '{"id": 1, "kids": [1, "2"]}',
    '{"id": 1, "kids": [[1]]}',
    '{"id": 1, "kids": [1, null], "type": "story", "text": "' + "x" * 101 + '"}',
    '{"id": 1, "kids": 5}',
    '{"id": 1, "kids": ""}',
    '{"id": 1, "kids": {}}',
    '{"ID": "x", "meta": {"id": "nested", "id": 2}, "note": "\\": 1", "": ":"}',
    '{"extra": 1, "extra": "last", "list": ["a", ":"], "text": "[1]"}',
]

METRIC_LITERALS = [
    *(
        "0",
        "12",
        "12",
        "-4",
        "3.7",
        "-3.7",
        "1e2",
        "9223372036854775807",
        '"12"',
        '"+5"',
        '"-007"',
    ),
    *(
        "9223372036854775808",
        "1e30",
        '"3.5"',
        '" 5"',
        '"5\\n"',
        '""',
        "null",
        "true",
        "[1]",
    ),
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b'{"day": "2025-12-05"',
    b'{"day": "2025-12-05"} x',
    b"{'day': '2025-12-05'}",
    b'[{"day": "2025-12-05"}]',
    b'{"day": "2025-12-05", "note": "\xff"}',
    b'{"origin": {"day": "2025-12-05"}}',
]

CELL_VALUES = [
    None,
    b"",
    b"2025-12-05",
    b"2025-12-05",
    b"2025-02-30",
    b"optimistic",
    b"0.75",
    b"1",
    b"1.5",
    b"-12",
    b" 12",
    b"NaN",
    b"0.5d",
    b"12345678",
    b"caf\xc3\xa9\xff",
    (42).to_bytes(8),
    (-2).to_bytes(8, signed=True),
    (42).to_bytes(8) + b"!",
]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(
        count: int, id_col: str | None = None, **choices: list
    ) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        if id_col is None:
            return rows + rows[:10]
        for offset, row in zip(rng.sample(range(count), count), rows):
            row[id_col] = 2**53 + offset
        return rows

    story_choices = {
        "id": IDS,
        "title": TITLE_VALUES,
        "url": URLS,
        "score": COUNT_VALUES,
        "descendants": COUNT_VALUES,
    }
    item_choices = {
        **story_choices,
        "posted_by": AUTHOR_VALUES,
        "unix_time": EPOCH_SECONDS,
        "kids": [None, [], [2**53 + 1, 2]],
    }
    errors = [None, None, None, "HTTP 503", "timeout", ""]
    raw_stories = generate_rows(
        160,
        **{**item_choices, "id": [*IDS[10:], *range(100, 130)]},
        item_type=ITEM_TYPES,
        text=[None, *TEXT_VALUES],
        text_length=[None, 5],
        scraped_at=[None, "2025-11-26T23:59:59", "2025-11-27T00:00:00"],
    )
    comment_ids = list(range(200, 260))
    api_items = generate_rows(
        160,
        **item_choices,
        item_type=ITEM_TYPES,
        fetched_at=TIMESTAMPS,
        fetch_error=errors,
    ) + generate_rows(
        110,
        id=comment_ids,
        item_type=["comment"],
        parent=[None, *IDS[:12], *comment_ids],
        posted_by=AUTHOR_VALUES,
        fetched_at=TIMESTAMPS,
        fetch_error=[None] * 9 + ["timeout"],
    )
    lines = MALFORMED_LINES + [_generate_story_line(rng, row) for row in raw_stories]
    listings = [
        json.dumps(rng.choices([None, 999, *IDS[:37]], k=35)) for _ in range(25)
    ]
    cell_fields = [
        "day",
        "day",
        "upvotes",
        "url",
        "sentiment_label",
        "classification_confidence",
    ]
    family_columns = [f"metrics:{field}" for field in cell_fields]
    legacy_columns = ["stats:article_count", "old_article_count", "daily:avg_upvotes"]
    cell_choices = {"written_at": TIMESTAMPS, "cell_value": CELL_VALUES}
    payloads = MALFORMED_PAYLOADS + [_generate_payload(rng) for _ in range(250)]
    messages = [
        {
            "partition_no": n % 3,
            "msg_offset": n // 3,
            "arrived_at": rng.choice(TIMESTAMPS),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    average_choices = {
        "avg_upvotes": [None, 0.0, 84.5, 1 / 3],
        "avg_comments": [None, 12.0, 1234567.125],
    }
    sentiments = ["optimistic", "pessimistic"] * 3 + ["unknown", "error", "Optimistic"]
    return {
        "feed_snapshots": _assign_ids(
            rng,
            "snapshot_id",
            generate_rows(
                60, feed=["top", "top", "new"], fetched_at=TIMESTAMPS, body=listings
            )
            + [
                {"feed": "top", "fetched_at": TIMESTAMPS[0], "body": body}
                for body in FEED_BODIES
            ],
        ),
        "api_items": _assign_ids(rng, "fetch_id", api_items),
        "page_fetches": generate_rows(
            70,
            "fetch_id",
            url=URLS[1:-2],
            fetched_at=TIMESTAMPS,
            html=HTML_PAGES,
            fetch_error=[None] * 6 + errors,
        ),
        "story_lines": _assign_ids(
            rng,
            "line_id",
            [{"file_name": rng.choice("abc"), "line": line} for line in lines],
        ),
        "raw_stories": raw_stories,
        "model_replies": generate_rows(
            150,
            "reply_id",
            story_id=[*IDS, *range(100, 130)],
            requested_at=TIMESTAMPS,
            latency_ms=COUNT_VALUES,
            status=[200] * 8 + [None, 199, 299, 300, 503],
            body=RESPONSE_BODIES + RESPONSE_BODIES[6:11] * 3,
        ),
        "candidate_labels": LABELS,
        "classified_stories": generate_rows(
            260,
            **story_choices,
            author=AUTHOR_VALUES,
            date_published=[None, *TIMESTAMPS],
            text=TEXT_VALUES,
            kids=[[], [1]],
            sentiment_label=sentiments,
            sentiment_score=[0.0, 0.5, 0.55, 0.6, 0.6, 0.8, 1.0, 1.5],
        ),
        "published_days": [
            {**row, "day": day}
            for day, row in zip(
                ["", *DATE_STRINGS],
                generate_rows(8, article_count=[0, 3], **average_choices),
            )
        ],
        "published_articles": [
            {**row, "url": url}
            for url, row in zip(
                [*URLS[1::2], "https://old.example/1", "https://old.example/2"],
                generate_rows(
                    20,
                    day=[None, *DATE_STRINGS],
                    author=AUTHOR_VALUES,
                    title=TITLE_VALUES,
                    upvotes=COUNT_VALUES,
                    sentiment_label=[None, *sentiments],
                    classification_confidence=[None, 0.1 + 0.2],
                ),
            )
        ],
        "store_cells": _assign_ids(
            rng,
            "cell_id",
            generate_rows(
                700,
                store_name=["articles"] * 9 + ["other"],
                row_key=URLS,
                column_name=[None, "author", *cell_fields, *family_columns * 3],
                **cell_choices,
            )
            + generate_rows(
                60,
                store_name=["days"],
                row_key=DATE_STRINGS[:2],
                column_name=["avg_upvotes", *legacy_columns],
                **cell_choices,
            )
            + generate_rows(
                120,
                store_name=["days"],
                row_key=DATE_STRINGS[:1],
                column_name=["metrics:avg_comments"],
                written_at=[
                    TIMESTAMPS[1] + timedelta(minutes=11 * step) for step in range(150)
                ],
                cell_value=[b"1.0"] * 3 + [b"2.0"],
            ),
        ),
        "article_messages": messages + messages[::7],
    }


def _assign_ids(rng: random.Random, id_col: str, rows: list[dict]) -> list[dict]:
    offsets = rng.sample(range(len(rows)), len(rows))
    return [{**row, id_col: 2**53 + offset} for offset, row in zip(offsets, rows)]


def _generate_story_line(rng: random.Random, story: dict) -> str:
    json_field_names = {"posted_by": "by", "unix_time": "time", "item_type": "type"}
    fields = rng.sample(list(story.items()), len(story) - rng.randrange(2))
    record = {json_field_names.get(name, name): value for name, value in fields}
    return json.dumps(record, ensure_ascii=rng.random() < 0.5)


def _generate_payload(rng: random.Random) -> bytes:
    choices = {
        "day": [*map(json.dumps, DATE_STRINGS * 2), '""', "null", "20251205", "[]"],
        "upvotes": METRIC_LITERALS,
        "comments": METRIC_LITERALS[:12],
    }
    fields = [f'"{name}": {rng.choice(literals)}' for name, literals in choices.items()]
    return (
        "{" + ", ".join(field for field in fields if rng.random() < 0.85) + "}"
    ).encode()
