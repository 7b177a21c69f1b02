"""Read and write raw stories as UTF-8 JSON Lines, using the source API's field names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions.columns import evaluate_once, let
from moodwire.functions.json_edit import with_fields
from moodwire.functions.strict_json import (
    parse_field_type_hints,
    json_type,
    parse_object,
)
from moodwire.schemas import FIELD_TO_COLUMN

RECORDS_PER_FILE = 100
# Pass as `records_per_file` on large runs to avoid the small files problem.
ONE_FILE_PER_TASK = 0
# Fields that the collector adds to an item.
PAGE_FIELDS = ("text", "text_length", "scraped_at")

_STORY_FIELDS = (
    "id bigint, `by` string, `time` bigint, `type` string, title string, url string, text string, "
    "score bigint, descendants bigint, kids array<bigint>, text_length bigint, scraped_at string"
)


def append_stories(
    raw_stories: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Append stories to the raw folder as new files, preserving files from earlier runs.

    If `body` holds the original API response, it is written with the page fields merged in, so
    that fields outside the known schema are preserved.
    """
    column_to_field = {column: field for field, column in FIELD_TO_COLUMN.items()}
    records = raw_stories.withColumnsRenamed(column_to_field)
    if "body" not in records.columns:
        records.write.option("maxRecordsPerFile", records_per_file).json(
            path, mode="append"
        )
        return
    fallback_json = F.to_json(F.struct(*records.drop("body").columns))
    line = F.coalesce(
        with_fields(F.col("body"), F.struct("id", *PAGE_FIELDS)), fallback_json
    )
    write_lines(records.select(line), path, records_per_file, "append")


def write_lines(
    lines: DataFrame,
    path: str,
    records_per_file: int = RECORDS_PER_FILE,
    mode: str = "error",
) -> None:
    """Write a single string column as text lines. By default, fail if the path already exists."""
    lines.write.mode(mode).option("maxRecordsPerFile", records_per_file).text(
        path, lineSep="\n"
    )


def read_lines(spark: SparkSession, path: str, as_stream: bool = False) -> DataFrame:
    """Recursively read all files under `path` into a `line` column, splitting on LF only."""
    reader = spark.readStream if as_stream else spark.read
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).toDF("line")


def parse_lines(lines: DataFrame, allow_null_kids: bool = True) -> DataFrame:
    """Parse non-blank lines into raw stories; invalid lines populate only `rejected_line`.

    A line is rejected unless it is one JSON object whose counts, ids and times are integers.
    """
    story = parse_object(F.col("line"), _STORY_FIELDS)
    if not allow_null_kids:
        story = let(
            story, lambda x: F.when(F.exists(x["kids"], F.isnull), None).otherwise(x)
        )
    parsed = lines.filter(F.col("line").rlike(r"(?U)\S")).withColumn(
        "story", evaluate_once(story)
    )
    rejected_line = F.when(F.col("story").isNull(), F.col("line")).alias(
        "rejected_line"
    )
    return parsed.select("story.*", rejected_line).withColumnsRenamed(FIELD_TO_COLUMN)


def read_stories(spark: SparkSession, path: str, as_stream: bool = False) -> DataFrame:
    """Read raw stories from `path`, skipping invalid lines."""
    parsed = parse_lines(read_lines(spark, path, as_stream))
    return parsed.filter(F.col("rejected_line").isNull()).drop("rejected_line")


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read records with all their fields. Schema inference costs an extra pass over the data."""
    return spark.read.json(path, lineSep="\n", recursiveFileLookup=True)


def validate_folder(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Parse the raw folder once, write it to a new `output_path` and return all written rows.

    Valid stories go to `verdict=accepted` and invalid lines, unchanged, to `verdict=quarantined`.
    Unlike `read_stories`, this also rejects stories whose `kids` array contains a null.
    """
    verdict = F.when(F.col("rejected_line").isNull(), "accepted").otherwise(
        "quarantined"
    )
    lines = read_lines(spark, input_path)
    parsed = parse_lines(lines, allow_null_kids=False).withColumn("verdict", verdict)
    parsed.write.parquet(output_path, partitionBy="verdict")
    return spark.read.schema(parsed.schema).parquet(output_path).drop("verdict")


def profile_json_fields(story_lines: DataFrame) -> DataFrame:
    """Count lines and files for each combination of top-level field and JSON type.

    A field is `conflicting` if it has more than one non-null type.
    """
    line = F.col("line")
    is_object = parse_object(line, "id string").isNotNull()
    fields = F.explode(F.when(is_object, parse_field_type_hints(line))).alias(
        "field_name", "outline"
    )
    non_null_type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("field_name")
    )
    return (
        story_lines.select("line_id", "file_name", fields)
        .groupBy("field_name", json_type(F.col("outline")).alias("json_type"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("line_id").alias("first_line_id"),
        )
        .withColumn("conflicting", non_null_type_count > 1)
    )
