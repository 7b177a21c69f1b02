"""Re-extract the article text in the raw folder, for example after improving the extractor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.columns import evaluate_once, let
from moodwire.functions.dates import utc_iso
from moodwire.functions.json_edit import with_fields
from moodwire.functions.strict_json import (
    as_string,
    parse_field_type_hints,
    parse_object,
)
from moodwire.operators import pages
from moodwire.sources import jsonl
from moodwire.workspace import ScratchTables, materialize


def reextract_stories(
    lines: DataFrame,
    page_fetches: DataFrame,
    output_folder: str,
    extractor: pages.Extractor = pages.extract_text,
    records_per_file: int = jsonl.RECORDS_PER_FILE,
) -> DataFrame:
    """Write one `record` per raw `line` to a new folder and return the written records.

    A linked story is marked `renewed` if the latest download of its URL yields any text. Its three
    page fields are then overwritten and all other fields, including unknown ones, are preserved.
    Other lines, even malformed ones, are copied unchanged. Extra columns in `lines` pass through.
    """
    fields = parse_object(F.col("line"), "`type` string, url variant")
    url = let(fields, lambda obj: F.when(obj["type"] == "story", as_string(obj["url"])))
    is_linked = F.col("url") != ""
    is_reextracted = F.col("renewed")
    with ScratchTables(lines.sparkSession) as scratch:
        parsed = scratch.store(lines.withColumn("url", evaluate_once(url)), "lines")
        with_pages = pages.attach_pages(
            parsed.filter(is_linked), page_fetches, extractor
        )
        page = F.struct(
            "text", "text_length", utc_iso("scraped_at").alias("scraped_at")
        )
        linked = with_pages.select(
            *lines.columns, F.when(F.col("text") != "", page).alias("page")
        )
        updated = linked.withColumn("edited", with_fields(F.col("line"), F.col("page")))
        unlinked = parsed.filter(~is_linked.eqNullSafe(True)).select(*lines.columns)
        records = updated.unionByName(unlinked, allowMissingColumns=True).select(
            *lines.drop("line").columns,
            F.col("page").isNotNull().alias("renewed"),
            F.coalesce("edited", "line").alias("record"),
            "page.*",
        )
        records = materialize(records, "renewed-records")
    jsonl.write_lines(records.select("record"), output_folder, records_per_file)
    field_names = F.sort_array(F.map_keys(parse_field_type_hints(F.col("record"))))
    return records.withColumn("field_names", F.when(is_reextracted, field_names))
