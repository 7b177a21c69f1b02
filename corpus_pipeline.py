"""Pipeline that turns raw documents into packed training windows.

Each stage takes a Spark session, the previous stage's output and the dataset directory. Every stage
except the last returns documents. Run it with `spark-submit corpus_pipeline.py DATASET OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from moodwire.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
)
from moodwire.llm.corpus import read_table
from moodwire.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from moodwire.llm.tokens import tokenizer_path
from moodwire.session import build_session
from moodwire.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or their language and source thresholds."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with items from the dataset's benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and any terms that could reveal it."""
    return personal_data.sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training windows and return the segments with their token ids."""
    return packing.pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", sanitise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as shared Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed windows")
    arguments = parser.parse_args()
    pieces = run(build_session(), arguments.dataset)
    packing.assemble_windows(pieces, PACKING_END_ID).write.parquet(arguments.output)
