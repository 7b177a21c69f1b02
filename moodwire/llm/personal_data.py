"""Redact personal data (PII) and the terms from which it could be inferred.

Regexes detect the protected entities: email and IP addresses, card and phone numbers, and any names
the caller lists. Masking them is not enough if they co-occur with a term that is rare elsewhere.
Following C-sanitisation (Sánchez and Batet, 2016), corpus statistics measure how much a term `t`
discloses about an entity `c`:

    disclosure = PMI(c, t) / IC(c) = ln(p(c | t) / p(c)) / -ln p(c)

The score is 0 for a term that is independent of the entity and 1 for one that fully identifies it.
Probabilities are fractions of all documents, and co-occurrence is counted per document, regardless
of distance. A term at or above the threshold is generalised, or removed if its generalisation also
reaches the threshold. Documents that mention no entity are unchanged.

Only built-in Spark functions are used.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.columns import let
from moodwire.llm.corpus import beside, text_hash, text_or_empty
from moodwire.llm.spans import find_matches, replace_spans
from moodwire.operators.skew import semi_join_by_keys, salted_lookup
from moodwire.workspace import ScratchTables

REDACTION_PLACEHOLDER = "[REMOVED]"
TERM_KIND = "term"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_TERM_CHARACTER}++"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
# Tolerance so that floating-point error does not exclude a term exactly at the threshold.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class EntityType:
    """An entity type with its regex, match validator and a substring (`cue`) all matches contain."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    cue: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Quantifiers are possessive, and matching never restarts inside a run that already failed. This
# gives the same matches as the naive patterns, but in linear time and without recursion.
ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
    ),
    EntityType("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    EntityType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, cue="+"),
)


def stem(term: Column) -> Column:
    """Generalise a term to its first three characters plus `*`, or null if it has three or fewer."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for which entities to protect and how much a term may disclose.

    `protected` lists additional entities, matched case-insensitively as whole words. Entity-term
    pairs found in fewer than `min_texts` distinct texts are ignored. `generalise` maps a lowercase
    term to a broader one, or to null.
    """

    max_disclosure: float = 0.8
    min_texts: int = 3
    protected: Sequence[str] = ()
    generalise: Callable[[Column], Column] = stem

    def kinds(self) -> tuple[EntityType, ...]:
        """Return the entity types in the order their spans are listed."""
        names = sorted(filter(None, self.protected), key=len, reverse=True)
        alternation = "|".join(map(re.escape, names))
        pattern = f"(?iu)(?<!{_TERM_CHARACTER})(?:{alternation})(?!{_TERM_CHARACTER})"
        return (
            (*ENTITY_TYPES, EntityType("protected", pattern)) if names else ENTITY_TYPES
        )


def find_spans(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each `document` (`doc_id`, `text`, ...) as a struct, with the `spans` to redact.

    A span has `start`, `end`, `kind` and `replacement`. Spans are ordered by kind and then by
    start, with disclosing terms last. Spans of different kinds may overlap. A term that discloses
    an entity is flagged at every occurrence in every document that mentions the entity.

    Null or empty text has no spans. All rows are preserved, including those with a null id.
    Duplicate rows count towards the probabilities, but only once towards `min_texts`. Empty input
    returns no rows.
    """
    with ScratchTables(documents.sparkSession) as scratch:
        doc_count = max(documents.count(), 1)
        pairs = scratch.store(
            _build_entity_term_pairs(documents, doc_count, policy, scratch), "pairs"
        )
        scores = _compute_disclosure_scores(pairs, doc_count, policy)
        disclosing_pairs = scores.filter(F.col("disclosure") >= policy.max_disclosure)
        flagged = salted_lookup(
            pairs, disclosing_pairs, ["entity", "term"], ["doc_id"], "left_semi"
        )
        terms = flagged.groupBy("doc_id", "text_hash").agg(
            F.collect_set("term").alias("revealing")
        )
        joined = beside(documents, terms, "left")
    text = F.coalesce("document.text", F.lit(""))
    entities = F.transform(
        _find_entity_mentions(text, policy),
        lambda mention: mention.dropFields("entity"),
    )
    terms = _find_term_spans(text, F.col("revealing"), policy)
    spans = F.concat(
        entities, F.when(F.col("revealing").isNotNull(), terms).otherwise(F.array())
    )
    return joined.select("document", spans.alias("spans"))


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return all documents with their spans redacted, updating `n_chars` if the column exists."""
    text = replace_spans(F.col("document.text"), F.col("spans"))
    document = F.col("document").withField("text", text)
    redacted = find_spans(documents, policy).select(F.inline(F.array(document)))
    if "n_chars" not in documents.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def _find_entity_mentions(text: Column, policy: RedactionPolicy) -> Column:
    """Return the spans of all entity mentions, each with a hash that identifies the `entity`."""

    def find_by_type(entity_type: EntityType) -> Column:
        def to_mention(match: Column) -> Column:
            entity_hash = F.xxhash64(F.lit(entity_type.name), F.lower(match["value"]))
            span = _make_span(
                match, entity_type.name, F.lit(f"[{entity_type.name.upper()}]")
            )
            return span.withField("entity", entity_hash)

        valid = F.filter(
            find_matches(text, entity_type.pattern),
            lambda match: entity_type.is_valid(match["value"]),
        )
        return F.when(
            text.contains(entity_type.cue), F.transform(valid, to_mention)
        ).otherwise(F.array())

    return F.concat(*map(find_by_type, policy.kinds()))


def _make_span(match: Column, kind: str, replacement: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _extract_terms(text: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct lowercase terms in a text, plus their generalisations."""

    def add_generalisations(terms: Column) -> Column:
        generalised = F.transform(terms, lambda term: policy.generalise(term))
        return F.array_union(
            terms, F.filter(generalised, lambda term: term.isNotNull())
        )

    lowercased = F.transform(
        F.regexp_extract_all(text, F.lit(_TERM), 0), lambda term: F.lower(term)
    )
    return let(F.array_distinct(lowercased), add_generalisations)


def _aggregate_with_min_support(
    df: DataFrame, keys: Sequence[str], policy: RedactionPolicy, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by `keys`, keeping groups with at least `policy.min_texts` distinct texts."""
    aggregated = df.groupBy(*keys).agg(
        F.count_distinct("text_hash").alias("texts"), *agg_exprs
    )
    return aggregated.filter(F.col("texts") >= policy.min_texts).drop("texts")


def _find_frequent_entities(
    docs_with_entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Pair each `row` with its frequent entities and their document frequency (`with_entity`).

    Entities that occur in exactly the same documents are disclosed by the same terms, so they are
    deduplicated to one representative. An address list repeated across texts therefore costs the
    same as a single address.
    """
    mentions = docs_with_entities.select(
        "row", "text_hash", F.explode("entities").alias("entity")
    )
    agg_exprs = F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("row")).alias(
        "rows_hash"
    )
    entities = _aggregate_with_min_support(mentions, ["entity"], policy, *agg_exprs)
    representatives = entities.groupBy("rows_hash", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    frequent_mentions = salted_lookup(
        mentions, representatives, ["entity"], ["row"], "inner"
    )
    return frequent_mentions.select("row", "entity", "with_entity")


def _build_entity_term_pairs(
    documents: DataFrame,
    doc_count: int,
    policy: RedactionPolicy,
    scratch: ScratchTables,
) -> DataFrame:
    """Return one row per candidate (`entity`, `term`) pair in each document.

    A term co-occurs with an entity at most `with_entity` times, so it can reach the threshold only
    if `with_term <= with_entity / prior ** (1 - max_disclosure)`. All other pairs are pruned.
    """
    text = F.col("text")
    entities = F.array_distinct(_find_entity_mentions(text, policy)["entity"])
    non_empty_entities = F.explode(
        F.filter(F.array(entities), lambda arr: F.size(arr) > 0)
    )
    texts = documents.select("doc_id", text_hash(), text_or_empty())
    indexed = texts.withColumn("entities", non_empty_entities).withColumn(
        "row", F.monotonically_increasing_id()
    )
    docs_with_entities = scratch.store(indexed, "mentioning")
    frequent_entities = scratch.store(
        _find_frequent_entities(docs_with_entities, policy), "recurring"
    )

    term = F.explode(_extract_terms(text, policy)).alias("term")
    candidate_docs = semi_join_by_keys(
        docs_with_entities, frequent_entities.select("row").distinct()
    )
    terms = scratch.store(
        candidate_docs.select("doc_id", "text_hash", "row", term), "terms"
    )
    doc_frequencies = (
        texts.select(term).groupBy("term").agg(F.count("*").alias("with_term"))
    )
    frequent_terms = doc_frequencies.filter(F.col("with_term") >= policy.min_texts)
    terms_with_freq = salted_lookup(terms, frequent_terms, ["term"], ["row"], "inner")
    max_freq = F.col("with_entity") / F.pow(
        F.col("with_entity") / doc_count, 1 - policy.max_disclosure
    )
    pairs = terms_with_freq.join(frequent_entities, "row").filter(
        F.col("with_term") <= max_freq * (1 + _ROUNDING)
    )
    return pairs.drop("row")


def _compute_disclosure_scores(
    pairs: DataFrame, doc_count: int, policy: RedactionPolicy
) -> DataFrame:
    """Compute `disclosure` per (`entity`, `term`); null if every document mentions the entity."""
    keys = ["entity", "term", "with_entity", "with_term"]
    pair_counts = _aggregate_with_min_support(
        pairs, keys, policy, F.count("*").alias("with_both")
    )
    prior = F.col("with_entity") / doc_count
    posterior = F.col("with_both") / F.col("with_term")
    disclosure = F.try_divide(F.log(posterior) - F.log(prior), -F.log(prior))
    return pair_counts.select("entity", "term", disclosure.alias("disclosure"))


def _find_term_spans(
    text: Column, disclosing_terms: Column, policy: RedactionPolicy
) -> Column:
    """Return the spans of `disclosing_terms` in a text, using hash buckets for fast lookup."""
    num_buckets = F.sqrt(F.size(disclosing_terms)).cast("int")

    def get_bucket_id(term: Column) -> Column:
        return F.pmod(F.hash(term), num_buckets)

    def build_bucket(bucket_id: Column) -> Column:
        return F.filter(disclosing_terms, lambda term: get_bucket_id(term) == bucket_id)

    def match_terms(buckets: Column) -> Column:
        def is_disclosing(term: Column) -> Column:
            return F.array_contains(F.get(buckets, get_bucket_id(term)), term)

        def to_span(match: Column) -> Column:
            generalised = policy.generalise(F.lower(match["value"]))
            return _make_span(
                match,
                TERM_KIND,
                F.when(~is_disclosing(generalised), generalised).otherwise(
                    REDACTION_PLACEHOLDER
                ),
            )

        matches = F.filter(
            find_matches(text, _TERM),
            lambda match: is_disclosing(F.lower(match["value"])),
        )
        return F.transform(matches, to_span)

    return let(
        F.transform(F.sequence(F.lit(0), num_buckets - 1), build_bucket), match_terms
    )
