"""Offload article text from the classified table without data loss.

Text accounts for most of the table's size, and no report needs it. Nearly all of it also exists in
the raw stories. The rest is saved to an archive keyed by `text_digest`, and each row records where
its text is stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.operators.skew import first_per_key, lookup, anti_join_by_keys
from moodwire.sources.targets import Target
from moodwire.workspace import ScratchTables

RAW, ARCHIVE = "raw", "archive"
ARCHIVE_KEY = ["text_digest"]

_TEXT_METADATA_COLUMNS = ["text_digest", "text_length", "text_home"]
_RAW_KEY = ["id", "text_digest"]


def with_text_metadata(stories: DataFrame, location: Column) -> DataFrame:
    """Add `text_digest` (SHA-256), `text_length` and `text_home` (storage location) for `text`."""
    length = F.length("text").cast("bigint")
    return stories.withColumns(
        dict(zip(_TEXT_METADATA_COLUMNS, [_text_digest(), length, location]))
    )


def offload_texts(table: Target, raw_stories: DataFrame, archive: Target) -> None:
    """Replace the table's `text` with metadata, archiving any text missing from the raw stories.

    A text is considered present in the raw stories if one has the same id and identical text. The
    table is overwritten last, and only after reading the archive back to verify that it holds all
    other texts. An interrupted job can therefore be rerun, and rerunning a finished one is a no-op.
    """
    existing = table.read()
    if "text" not in existing.columns:
        return
    with ScratchTables(existing.sparkSession) as scratch:
        raw_keys = (
            raw_stories.select("id", _text_digest())
            .distinct()
            .withColumn("text_home", F.lit(RAW))
        )
        with_metadata = with_text_metadata(existing, F.lit(None)).drop(
            "text", "text_home"
        )
        offloaded = lookup(with_metadata, raw_keys, _RAW_KEY).fillna(
            {"text_home": ARCHIVE}
        )
        offloaded = scratch.store(offloaded, "without-text")
        required_keys = (
            offloaded.filter(F.col("text_home") == ARCHIVE)
            .select("text_digest")
            .distinct()
        )
        archived = archive.read() if archive.exists() else required_keys.limit(0)
        new_keys = scratch.store(
            anti_join_by_keys(required_keys, archived, ARCHIVE_KEY), "unsaved"
        )
        texts = lookup(
            existing.select(_text_digest(), "text"), new_keys, ARCHIVE_KEY, "left_semi"
        )
        archive.upsert(_deduplicate_by_key(texts, ARCHIVE_KEY))

        restorable_keys = archive.read().select(_text_digest())
        if missing_row := anti_join_by_keys(
            required_keys, restorable_keys, ARCHIVE_KEY
        ).first():
            raise RuntimeError(
                f"the archive cannot restore the text {missing_row.text_digest}"
            )
        table.replace(offloaded)


def restore_texts(
    stories: DataFrame, raw_stories: DataFrame, archive: Target
) -> DataFrame:
    """Restore offloaded `text` from the raw stories or the archive, according to `text_home`."""
    raw_texts = _deduplicate_by_key(
        raw_stories.select("id", _text_digest(), "text"), _RAW_KEY
    )
    from_raw = lookup(stories.filter(F.col("text_home") == RAW), raw_texts, _RAW_KEY)
    from_archive = lookup(
        stories.filter(F.col("text_home") == ARCHIVE), archive.read(), ARCHIVE_KEY
    )
    return from_raw.unionByName(from_archive).drop(*_TEXT_METADATA_COLUMNS)


def _text_digest() -> Column:
    return F.sha2("text", 256).alias("text_digest")


def _deduplicate_by_key(texts: DataFrame, key_columns: list[str]) -> DataFrame:
    return first_per_key(texts, key_columns, [F.col("text_digest")])
