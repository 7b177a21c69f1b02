"""Queries that run the corpus operators with production settings.

Each query takes a Spark session and a dataset directory containing the tables in
`corpus.TABLE_SCHEMAS`. Operators that write files get a new subdirectory of the shared checkpoint
directory, and the query summarises the data it reads back. Token ids and spans are returned as
checksums so that runs can be compared cheaply.

A `*_SQL` constant after a function is the DuckDB equivalent of part of that function's result.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm import (
    decontamination,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    token_files,
    warc,
)
from moodwire.llm.corpus import read_table, text_or_empty
from moodwire.llm.example_pages import generate_example_pages
from moodwire.llm.tokens import tokenizer_path
from moodwire.workspace import new_folder

SHARDS = 16
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 1


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences that each follow the corpus's source mix."""
    documents = read_table(spark, sf_dir, "documents")
    chunks = packing.pack_documents(
        documents, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII and disclosing-term spans, formatted as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    type_names = [entity_type.name for entity_type in personal_data.ENTITY_TYPES]
    return personal_data.find_spans(read_table(spark, sf_dir, "documents")).select(
        "document.doc_id",
        *(
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in type_names
        ),
        F.sha2(format_spans(filter_spans(*type_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(personal_data.TERM_KIND)).cast("bigint").alias("n_terms"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    documents = read_table(spark, sf_dir, "documents")
    return sharding.assign_shards(documents, SHARDS, carry=[checksum]).select(
        "doc_id",
        "size",
        "carried.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and its language and source thresholds."""
    return quality.evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later
           AS triple
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and summarise each document."""
    documents = read_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "token-files")
    token_files.write_token_files(
        documents, output_dir, tokenizer_path(FILE_TOKENIZER), FILE_END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page using a decision tree trained on the example pages."""
    tree = main_text.train_tree(generate_example_pages(spark))
    return main_text.extract_main_text(read_table(spark, sf_dir, "pages"), tree)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise each page."""
    output_dir = new_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, sf_dir, "pages"), output_dir, datetime.now(UTC)
    )
    return warc.describe_pages(warc.read_archives(spark, output_dir))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, verbatim or paraphrased."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark).drop("text_hash")


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, sf_dir, "documents")
    ).drop("text_hash")
