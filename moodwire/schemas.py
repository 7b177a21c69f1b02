"""Table schemas and sentiment label values shared across jobs."""

OPTIMISTIC = "optimistic"
PESSIMISTIC = "pessimistic"
UNKNOWN = "unknown"
ERROR = "error"

# Polar labels are model predictions; the full set also covers blank and failed rows.
POLAR_LABELS = (OPTIMISTIC, PESSIMISTIC)
SENTIMENT_LABELS = (OPTIMISTIC, PESSIMISTIC, UNKNOWN, ERROR)

# One row per poll of a ranked feed; `body` is a JSON array of story IDs.
FEED_SNAPSHOTS = "snapshot_id bigint, feed string, fetched_at timestamp, body string"

# One row per item API call; `score` is upvotes and `descendants` is the reported comment count.
API_ITEMS = (
    "fetch_id bigint, id bigint, fetched_at timestamp, fetch_error string, posted_by string, "
    "unix_time bigint, item_type string, title string, url string, text string, score bigint, "
    "descendants bigint, kids array<bigint>, parent bigint"
)

# One row per download of a linked page; `site_pages` uses this schema for a site's other pages.
PAGE_FETCHES = (
    "fetch_id bigint, url string, fetched_at timestamp, html string, fetch_error string"
)

# One row per line in the raw JSON Lines folder.
STORY_LINES = "line_id bigint, file_name string, line string"

# One row per ingested story; `text` is the text of the linked page.
RAW_STORIES = (
    "id bigint, posted_by string, unix_time bigint, item_type string, title string, url string, "
    "text string, score bigint, descendants bigint, kids array<bigint>, text_length bigint, "
    "scraped_at string"
)

# One row per recorded model endpoint response; `status` is null after a timeout.
MODEL_REPLIES = (
    "reply_id bigint, story_id bigint, requested_at timestamp, latency_ms bigint, status int, "
    "body string"
)

# One row per candidate label for text classification.
CANDIDATE_LABELS = (
    "label_id bigint, label_set string, label_text string, cue_words array<string>"
)

# Stories with their sentiment labels. IDs and URLs are not necessarily unique.
CLASSIFIED_STORIES = (
    "id bigint, author string, date_published timestamp, title string, url string, text string, "
    "score bigint, descendants bigint, kids array<bigint>, sentiment_label string, "
    "sentiment_score double"
)

# Published daily stats, keyed by day.
PUBLISHED_DAYS = (
    "day string, article_count bigint, avg_upvotes double, avg_comments double"
)

# Published article listing, keyed by URL.
PUBLISHED_ARTICLES = (
    "url string, day string, author string, title string, upvotes bigint, "
    "sentiment_label string, classification_confidence double"
)

# One row per cell version in the wide-column serving store.
STORE_CELLS = (
    "cell_id bigint, store_name string, row_key string, column_name string, "
    "written_at timestamp, cell_value binary"
)

# One row per message delivery from the new-article topic.
ARTICLE_MESSAGES = (
    "msg_offset bigint, partition_no int, arrived_at timestamp, payload binary"
)

TABLES = {
    "feed_snapshots": FEED_SNAPSHOTS,
    "api_items": API_ITEMS,
    "page_fetches": PAGE_FETCHES,
    "site_pages": PAGE_FETCHES,
    "story_lines": STORY_LINES,
    "raw_stories": RAW_STORIES,
    "model_replies": MODEL_REPLIES,
    "candidate_labels": CANDIDATE_LABELS,
    "classified_stories": CLASSIFIED_STORIES,
    "published_days": PUBLISHED_DAYS,
    "published_articles": PUBLISHED_ARTICLES,
    "store_cells": STORE_CELLS,
    "article_messages": ARTICLE_MESSAGES,
}

# Maps source JSON field names that conflict with SQL keywords to their column names.
FIELD_TO_COLUMN = {"by": "posted_by", "time": "unix_time", "type": "item_type"}
