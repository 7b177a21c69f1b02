"""DuckDB expressions and subqueries shared by the `_SQL` statements."""

HOST = r"""nullif(
    regexp_replace(lower(regexp_extract(url, '://([^/?#:]*)', 1)), '^www\.', ''), ''
)"""

HAS_POLAR_SENTIMENT = "sentiment_label IN ('optimistic', 'pessimistic')"
IS_ELIGIBLE = "item_type = 'story' AND length(text) > 100"
IS_LINKED_STORY = "item_type = 'story' AND url <> ''"
HAS_CONTENT = r"regexp_matches(text, '[^\x00-\x20]')"
IS_INTEGER = "IN ('BIGINT', 'UBIGINT')"
IS_NUMBER = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

LISTING_ORDER = """day DESC NULLS LAST, upvotes DESC NULLS LAST, author NULLS LAST,
    title NULLS LAST, sentiment_label NULLS LAST, classification_confidence NULLS LAST"""


def words(expr: str) -> str:
    """Return SQL that tokenizes `expr` into lowercase words."""
    return (
        f"list_transform(regexp_extract_all({expr}, '[A-Za-z]+'), lambda w: lower(w))"
    )


def strict_json_sql(expr: str) -> str:
    """Parse strict JSON, or null if invalid. DuckDB's cast accepts trailing commas and `NaN`."""
    masked_expr = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN NOT regexp_matches({masked_expr}, '(?i),\s*[\]}}]|nan|inf')
        THEN TRY_CAST({expr} AS JSON) END"""


def strict_date_sql(expr: str) -> str:
    """Parse a date in strict `YYYY-MM-DD` format, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN TRY_CAST({expr} AS DATE) END"""


def label_weights_sql(relation: str, join_condition: str = "true") -> str:
    """Compute each label's cue-word `weight` and `share` per input row, identified by `row_no`."""
    return f"""(
        SELECT *, weight / sum(weight) OVER own AS share,
               row_number() OVER (own ORDER BY weight DESC, label_id) AS label_rank
        FROM (
            SELECT *, 1 + len(list_filter(words, lambda w: list_contains(cue_words, w))) AS weight
            FROM (SELECT *, row_number() OVER () AS row_no, {words("text")} AS words FROM {relation})
            JOIN candidate_labels ON {join_condition}
        )
        WINDOW own AS (PARTITION BY row_no, label_set)
    )"""


def new_sentiment_sql(relation: str) -> str:
    """Add `new_label` and `new_score` columns based on cue-word matches."""
    return f"""(
        SELECT *,
               CASE WHEN NOT {HAS_CONTENT} THEN 'unknown'
                    WHEN contains(label_text, 'optimism') THEN 'optimistic'
                    ELSE 'pessimistic' END AS new_label,
               CASE WHEN {HAS_CONTENT} THEN share ELSE 0 END AS new_score
        FROM {label_weights_sql(relation, "label_set = 'sentiment'")} WHERE label_rank = 1
    )"""


def daily_stats_sql(relation: str) -> str:
    """Aggregate classified stories into daily stats, with `day` as a string."""
    return f"""(
        SELECT date_published::DATE::VARCHAR AS day, count(*) AS article_count,
               avg(score) AS avg_upvotes, avg(descendants) AS avg_comments
        FROM {relation} WHERE date_published IS NOT NULL GROUP BY 1
    )"""


def incremental_stats_sql(base_stats: str, new_articles: str) -> str:
    """Merge new (`day`, `upvotes`, `comments`) rows into existing daily stats."""
    return f"""
        SELECT day, coalesce(n, 0) + coalesce(k, 0) AS article_count,
               CASE WHEN k IS NULL THEN u
                    ELSE (coalesce(u * n, 0) + upvotes) / article_count END AS avg_upvotes,
               CASE WHEN k IS NULL THEN c
                    ELSE (coalesce(c * n, 0) + comments) / article_count END AS avg_comments
        FROM {base_stats} AS base(day, n, u, c)
        FULL JOIN (
            SELECT day, count(*) AS k, coalesce(sum(upvotes), 0) AS upvotes,
                   coalesce(sum(comments), 0) AS comments
            FROM {new_articles} GROUP BY day
        ) USING (day)
    """


LATEST_ITEMS = """(
    SELECT * FROM api_items WHERE fetch_error IS NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY id)
)"""

ELIGIBLE_STORIES = f"""(
    SELECT id, posted_by AS author, to_timestamp(unix_time) AS date_published, title, url, text,
           score, descendants, coalesce(kids, []) AS kids
    FROM raw_stories WHERE {IS_ELIGIBLE}
)"""

FEED_ENTRIES = r"""(
    SELECT * FROM (
        SELECT snapshot_id, feed, fetched_at,
               (generate_subscripts(ids, 1) - 1)::INTEGER AS feed_rank, unnest(ids) AS id
        FROM (
            SELECT *, list_transform(
                regexp_extract_all(body, 'null|-?\d+'), lambda entry: TRY_CAST(entry AS BIGINT)
            ) AS ids
            FROM feed_snapshots
            WHERE regexp_full_match(
                body, '\s*\[\s*((null|-?(0|[1-9]\d*))\s*,\s*)*(null|-?(0|[1-9]\d*))\s*\]\s*'
            )
        )
    ) WHERE id IS NOT NULL
)"""

FEED_SIGHTINGS = f"""(
    SELECT snapshot_id, feed, fetched_at, id, min(feed_rank) AS feed_rank
    FROM {FEED_ENTRIES} GROUP BY ALL
)"""

# Latest model response per story; `top_label` and `top_score` are null if it is invalid.
LATEST_REPLIES = f"""(
    SELECT story_id AS id, status,
           CASE WHEN usable THEN labels[best] ->> '$' END AS top_label,
           CASE WHEN usable THEN numbers[best] END AS top_score
    FROM (
        SELECT *, list_position(numbers, list_max(numbers)) AS best,
               status BETWEEN 200 AND 299 AND list_count(numbers) = len(numbers)
                   AND json_type(labels[best]) = 'VARCHAR' AS usable
        FROM (
            SELECT story_id, status, json_extract(reply, '$.labels[*]') AS labels,
                   list_transform(
                       json_extract(reply, '$.scores[*]'),
                       lambda s: CASE WHEN json_type(s) {IS_NUMBER} THEN s::DOUBLE END
                   ) AS numbers
            FROM (
                SELECT *, {strict_json_sql("body")} AS reply FROM model_replies
                QUALIFY reply_id = max(reply_id) OVER (PARTITION BY story_id)
            )
        )
    )
)"""


def parsed_lines_sql(allow_null_kids: bool) -> str:
    """Parse each non-blank raw line into a story, keeping invalid lines in `rejected_line`."""
    return rf"""(
        SELECT (story ->> 'id')::BIGINT AS id, story ->> 'by' AS posted_by,
               (story ->> 'time')::BIGINT AS unix_time, story ->> 'type' AS item_type,
               story ->> 'title' AS title, story ->> 'url' AS url, story ->> 'text' AS text,
               (story ->> 'score')::BIGINT AS score,
               (story ->> 'descendants')::BIGINT AS descendants,
               (story -> 'kids')::BIGINT[] AS kids,
               (story ->> 'text_length')::BIGINT AS text_length,
               story ->> 'scraped_at' AS scraped_at,
               CASE WHEN story IS NULL THEN line END AS rejected_line
        FROM (
            SELECT line, CASE WHEN json_type(parsed) = 'OBJECT'
                AND coalesce(json_type(parsed, '$.kids'), 'NULL') IN ('ARRAY', 'NULL')
                AND ({allow_null_kids} OR NOT list_contains(json_type(parsed, '$.kids[*]'), 'NULL'))
                AND len(list_filter(
                    json_extract(parsed, ['id', 'time', 'score', 'descendants', 'text_length'])
                        || json_extract(parsed, '$.kids[*]'),
                    lambda v: json_type(v) <> 'NULL'
                        AND (json_type(v) NOT {IS_INTEGER} OR TRY_CAST(v AS BIGINT) IS NULL)
                )) = 0 THEN parsed END AS story
            FROM (SELECT line, {strict_json_sql("line")} AS parsed FROM story_lines)
            WHERE regexp_matches(line, '\S')
        )
    )"""


MESSAGE_OBJECTS = f"""(
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS message
    FROM (SELECT *, {strict_json_sql("try(decode(payload))")} AS parsed FROM article_messages)
)"""


def _metric_sql(field: str) -> str:
    type_expr = f"json_type(message, '$.{field}')"
    value_expr = f"(message ->> '{field}')"
    return rf"""CASE WHEN {type_expr} IS NULL THEN 0
        WHEN {type_expr} = 'DOUBLE' THEN TRY_CAST(trunc({value_expr}::DOUBLE) AS BIGINT)
        WHEN regexp_full_match({value_expr}, '[+-]?\d+') THEN TRY_CAST({value_expr} AS BIGINT) END"""


DECODED_MESSAGES = f"""(
    SELECT partition_no, msg_offset, arrived_at, status,
           CASE WHEN status = 'event' THEN d END AS day,
           CASE WHEN status = 'event' THEN u END AS upvotes,
           CASE WHEN status = 'event' THEN c END AS comments
    FROM (
        SELECT *, message ->> 'day' AS d, {_metric_sql("upvotes")} AS u, {_metric_sql("comments")} AS c,
               CASE WHEN message IS NULL OR u IS NULL OR c IS NULL THEN 'rejected'
                    WHEN coalesce(d, '') = '' THEN 'skipped'
                    WHEN json_type(message, '$.day') <> 'VARCHAR' THEN 'rejected'
                    ELSE 'event' END AS status
        FROM {MESSAGE_OBJECTS}
    )
)"""

EVENTS = f"(SELECT * FROM {DECODED_MESSAGES} WHERE status = 'event')"
