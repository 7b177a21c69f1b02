"""Corpus table schemas and helpers for joining per-document results back to documents.

The join key is (`doc_id`, `text_hash`), so a null or duplicate id does not attach one text's result
to a different text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.workspace import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string, answer string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema; columns missing from the files are null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, preserving the column name."""
    return F.coalesce(column, F.lit("")).alias(column)


def text_hash() -> Column:
    """Return a 64-bit hash of the text, sufficient to distinguish texts that share an id."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def text_digest() -> Column:
    """Return a SHA-256 digest that identifies the text across a corpus of any size."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def beside(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `results` (at most one row per document) to documents nested in a `document` struct.

    The results are materialized first so that Spark knows their size and can broadcast them when
    they are small enough, which avoids shuffling the texts.
    """
    nested = documents.select(
        F.struct("*").alias("document"), F.struct("doc_id", text_hash()).alias("key")
    )
    keyed = materialize(results, "verdicts").withColumn(
        "key", F.struct("doc_id", "text_hash")
    )
    return nested.join(keyed.drop("doc_id", "text_hash"), "key", how)


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents with no match in `rejected`, preserving all columns."""
    remaining = beside(documents, rejected.select("doc_id", "text_hash"), "left_anti")
    return remaining.select("document.*")
