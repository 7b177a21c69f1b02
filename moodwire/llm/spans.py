"""Find and replace text spans using built-in Spark functions.

A span is a struct whose first fields are `start` (inclusive) and `end` (exclusive), as zero-based
code point offsets. All operations are O(n log n) in the number of spans, so long texts are safe.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.columns import let


def find_matches(text: Column, pattern: str) -> Column:
    """Return the non-empty regex matches as spans with their matched `value`.

    Spark does not expose match offsets, so they are derived from cumulative gap and match lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(matches, _prefix_scan(lengths, operator.add), build_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`, skipping spans contained in another."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(span["start"], -span["end"], span.alias("span"))

    def rebuild_text(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, length), "")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, span["start"]), span["replacement"])
            return F.when(span["end"] > prev_end, segment)

        suffix = slice_text(F.array_max(max_ends), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        bindings = F.struct(
            F.split(text, "").alias("characters"),
            _prefix_scan(sorted_spans["end"], F.greatest).alias("covered"),
        )
        return let(
            bindings,
            lambda x: rebuild_text(x["characters"], sorted_spans, x["covered"]),
        )

    replaced = let(
        F.sort_array(F.transform(spans, with_sort_key))["span"], apply_replacements
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers, doubling the stride each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, scan_step
        )

    return let(numbers, scan)
