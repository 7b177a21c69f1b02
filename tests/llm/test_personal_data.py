"""Test PII redaction against reference regexes and hand-computed examples. All PII is synthetic."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from moodwire.llm import personal_data, queries
from moodwire.llm.personal_data import RedactionPolicy
from moodwire.llm.spans import replace_spans
from tests.llm.support import make_document_rows, make_edge_case_documents, prose, table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    read_records,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    terms = (
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def sanitise_texts(spark, texts, **policy):
    redacted_df = personal_data.sanitise(
        table(spark, "documents", make_document_rows(texts)), RedactionPolicy(**policy)
    )
    return [row["text"] for row in collect_records(redacted_df.orderBy("doc_id"))]


def test_entity_spans_match_reference_regexes(spark):
    fragments = [
        *"a_@@..-- +(0129\U0001f680\n",
        "256",
        "1.2.",
        "b.c",
        "+1 555",
        "4111 1111 1111 1111",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "0001.2.3.4"]

    spans_df = personal_data.find_spans(
        table(spark, "documents", make_document_rows(texts)), RedactionPolicy(2)
    )

    assert "Python" not in get_physical_plan(spans_df)
    for row in collect_records(spans_df):
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        assert spans == find_reference_spans(row["document"]["text"])


def test_sample_corpus_spans_match_reference(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_data, "documents")
    }

    for row in collect_records(queries.personal_data_spans(spark, sample_data)):
        spans = find_reference_spans(texts.pop(row["doc_id"]))
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialised.encode()).hexdigest()
        assert row["spans"].startswith(serialised) and bool(row["spans"]) == bool(spans)
        assert all(
            row[f"n_{kind}"] == serialised.count(kind) for kind in REFERENCE_RULES
        )
    assert not texts


def test_keeps_generalises_or_removes_terms_by_disclosure_risk(spark):
    # The email address appears in 4 of 100 documents. "clinic" appears in 6, for a disclosure score
    # of ln(100/6) / ln(25) = 0.87; its stem appears in 30. "ward" appears in 10 and scores 0.72.
    private = [
        f"{n} The Zyx Quorvath clinic ward: ann@mail.example, clinic" for n in range(4)
    ]
    public = (
        ["the clinic"] * 2 + ["the climate"] * 24 + ["the ward"] * 6 + ["the rest"] * 64
    )

    texts = sanitise_texts(spark, private + public)

    assert texts[:4] == [
        f"{n} The [REMOVED] [REMOVED] cli* ward: [EMAIL], cli*" for n in range(4)
    ]
    assert texts[4:] == public


def test_ignores_duplicates_when_scoring_and_redacts_protected_names(spark):
    duplicates = ["Quorvath uses 10.0.0.1"] * 5
    name_mentions = [
        f"far {n} {n} beside Ann  LEE, ann lee {n} {n} ann leeway" for n in range(3)
    ]
    public = ["ann, lee"] * 40

    texts = sanitise_texts(
        spark, duplicates + name_mentions + public, protected=["Ann  Lee"]
    )

    assert texts[0] == "Quorvath uses [IP]"
    assert texts[5] == "[REMOVED] 0 0 [REMOVED] [PROTECTED], ann lee 0 0 ann [REMOVED]"


def test_scores_and_redacts_terms_at_any_distance_from_entity(spark):
    # The names and email addresses are synthetic.
    gap = "the " * 200
    always_distant = [f"Quorvath {gap}{n} ann@mail.example" for n in range(3)]
    mixed_distance = [
        f"Zyxmund {filler}bob@mail.example" for filler in ("", "the ", "the the ", gap)
    ]
    public = ["the mail example"] * 90 + ["Zyxmund"]

    texts = sanitise_texts(spark, always_distant + mixed_distance + public)

    assert texts[:3] == [f"[REMOVED] {gap}{n} [EMAIL]" for n in range(3)]
    assert texts[6] == f"[REMOVED] {gap}[EMAIL]"
    assert texts[7:] == public


def test_flagged_terms_match_brute_force(spark):
    # The email addresses are synthetic. Those at a.example and b.example always co-occur.
    addresses = [[f"u{n % 9}@a.example", f"u{n % 9}@b.example"] for n in range(40)]
    addresses = [[*pair, f"v{n % 7}@c.example"] for n, pair in enumerate(addresses)] + [
        []
    ] * 20
    texts = [
        " ".join([prose(n, 400), *doc_addresses])
        for n, doc_addresses in enumerate(addresses)
    ]
    terms = [set(re.findall(r"\w+", text)) for text in texts]
    term_counts, entity_counts = (
        Counter(itertools.chain(*values)) for values in (terms, addresses)
    )
    cooccurrence_counts = Counter(
        itertools.chain(*map(itertools.product, addresses, terms))
    )

    def is_disclosure_risk(entity, term):
        prior = entity_counts[entity] / len(texts)
        support = cooccurrence_counts[entity, term]
        return (
            support >= 3
            and math.log(support / term_counts[term] / prior) / -math.log(prior) >= 0.8
        )

    actual = collect_records(
        personal_data.find_spans(table(spark, "documents", make_document_rows(texts)))
    )

    assert len(actual) == len(texts)
    for row in actual:
        n = row["document"]["doc_id"]
        flagged_terms = {
            texts[n][span["start"] : span["end"]]
            for span in row["spans"]
            if span["kind"] == "term"
        }
        pairs = itertools.product(addresses[n], terms[n])
        assert flagged_terms == {
            term for entity, term in pairs if is_disclosure_risk(entity, term)
        }


def test_fully_replaces_overlapping_spans(spark):
    spans = [(2, 4, "<inner>"), (2, 6, "<a>"), (5, 8, "<b>"), (0, 1, "<c>")]
    schema = (
        "text string, spans array<struct<start: int, end: int, replacement: string>>"
    )
    df = spark.createDataFrame([("\U0001f680é23456789", spans)], schema)

    assert (
        df.select(replace_spans(F.col("text"), F.col("spans"))).first()[0]
        == "<c>é<a><b>89"
    )


def test_handles_pathological_input_without_slowdown(spark):
    pathological = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "x@" + "b." * 100_000 + "c",
    ]

    texts = sanitise_texts(spark, [*pathological, "to 10.0.0.1, " * 5000])

    assert texts == [*pathological[:3], "[EMAIL]", "to [IP], " * 5000]


def test_preserves_edge_case_rows_and_columns(spark):
    rows = [*make_edge_case_documents(), {"text": f"{prose(1, 5)} +1 (555) 010-0199"}]
    redacted_rows = [*rows[:-1], {"text": f"{prose(1, 5)} [PHONE]"}]
    expected = table(spark, "documents", redacted_rows).withColumn(
        "n_chars", F.length("text")
    )

    assert_same_rows(personal_data.sanitise(table(spark, "documents", rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert sanitise_texts(spark, []) == []
