"""Split an ordered corpus into contiguous shards, minimizing the size of the largest shard.

Documents with identical text form a group that is never split, and groups are ordered by their
minimum id. A capacity is feasible if greedy packing fits the corpus into the requested number of
shards. Binary search finds the minimum feasible capacity, whose split points define the shards.

Rows are processed only with built-in Spark functions. The driver collects a few thousand group
boundaries at a time: it starts from an evenly spaced sample and refines only the ranges that
contain a split point.
"""

import bisect
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.corpus import text_digest, text_hash, text_or_empty
from moodwire.operators.ordered import with_preceding_sums
from moodwire.operators.skew import salted_lookup
from moodwire.workspace import materialize

# Number of bins per refined byte range. Four levels resolve 100 TB to the byte.
HISTOGRAM_BINS = 4096
RANGES_PER_PASS = 64


@dataclass
class _BoundarySearchState:
    """Group boundaries collected so far, as byte offsets in the ordered corpus.

    `rows_before` maps each known boundary to its row offset. `blurred` maps the start of each
    unresolved range (one that still contains unknown boundaries) to its end.
    """

    total: int
    rows_before: dict[int, int]
    blurred: dict[int, int]

    def best_cuts(self, num_shards: int) -> list[int]:
        """Return each shard's end offset at the minimum feasible capacity.

        Unresolved ranges are assumed to be splittable anywhere, which gives a lower bound on the
        capacity. The bound is exact if every split point falls on a known boundary.
        """
        boundaries = sorted(self.rows_before)

        def get_greedy_splits(capacity: int) -> list[int]:
            splits = [0]
            for _ in range(num_shards):
                limit = splits[-1] + capacity
                boundary = boundaries[bisect.bisect_right(boundaries, limit) - 1]
                splits.append(limit if boundary in self.blurred else boundary)
            return splits[1:]

        def is_feasible(capacity: int) -> bool:
            return get_greedy_splits(capacity)[-1] == self.total

        return get_greedy_splits(
            bisect.bisect_left(range(self.total), True, key=is_feasible)
        )

    def sharpen(self, groups: DataFrame, splits: Sequence[int], cells: int) -> None:
        """Bin the unresolved ranges at `splits` and collect each bin's first and last boundary."""
        starts = sorted(self.blurred)
        starts_to_refine = sorted(
            {starts[bisect.bisect_right(starts, split) - 1] for split in splits}
        )
        offset = F.col("bytes_before")
        conditions, bin_starts = [], []
        for start in starts_to_refine:
            end = self.blurred.pop(start)
            bin_width = (end - start) // cells + 1
            conditions.append(offset.between(start, end))
            bin_starts.append(
                F.when(conditions[-1], offset - (offset - start) % bin_width)
            )
        boundary = F.struct("bytes_before", "rows_before")
        by_bin = groups.filter(reduce(operator.or_, conditions)).groupBy(
            F.coalesce(*bin_starts)
        )
        bin_stats = by_bin.agg(F.min(boundary), F.max(boundary), F.count("*"))
        for _, first, last, count in bin_stats.collect():
            self.rows_before.update([tuple(first), tuple(last)])
            if count > 2:
                self.blurred[first.bytes_before] = last.bytes_before


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    carry: Sequence[Column | str] = (),
    cells: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute the `size` and zero-based `shard` and `slot` of each document (`doc_id`, `text`).

    The size is the text's UTF-8 byte length plus one for a separator. Columns in `carry`, which
    should be small, are passed through in the `carried` struct. Slots within a shard are ordered by
    group, then by id. If one group is larger than the average shard, it determines the capacity and
    the trailing shards may be empty.

    Null text is treated as empty. Null ids sort first, duplicate rows each get a slot, and empty
    input returns no rows.
    """
    if num_shards < 1 or cells < 2:
        raise ValueError("at least one shard and two cells are needed")
    size = (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    carry_cols = [F.struct(*carry).alias("carried")] if carry else []
    doc_sizes = materialize(
        documents.select("doc_id", text_digest(), size, *carry_cols), "shard-sizes"
    )
    first_ids = doc_sizes.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    grouped = salted_lookup(doc_sizes, first_ids, ["digest"], ["doc_id"])
    sum_cols = {"bytes_before": F.col("size"), "rows_before": F.lit(1)}
    ordered = with_preceding_sums(
        grouped, [], ["first_id", "digest", "doc_id"], sum_cols
    )
    doc_offsets = materialize(ordered.drop("first_id"), "shard-order")

    shard_offsets = F.lit(_find_shard_offsets(doc_offsets, num_shards, cells)).cast(
        "array<bigint>"
    )
    shard = (
        F.size(F.filter(shard_offsets, lambda offset: offset <= F.col("rows_before")))
        - 1
    )
    slot = F.col("rows_before") - F.get(shard_offsets, F.col("shard"))
    assigned = doc_offsets.withColumn("shard", shard).withColumn("slot", slot)
    return assigned.drop("digest", *sum_cols)


def write_shards(documents: DataFrame, folder: str, num_shards: int) -> None:
    """Write `slot` and the full `document` to a new folder as Parquet, partitioned by `shard`.

    Each shard is written by multiple tasks, and each file holds a sorted, contiguous range of
    slots. Rows with the same id and text are written as copies of an arbitrary one of them.
    """
    assignments = assign_shards(documents, num_shards, carry=["doc_id", text_hash()])
    join_key = F.struct("doc_id", text_hash()).alias("carried")
    deduped = documents.select(
        join_key, F.struct("*").alias("document")
    ).dropDuplicates(["carried"])
    joined = assignments.join(deduped, "carried").select("shard", "slot", "document")
    ordered = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _find_shard_offsets(
    doc_offsets: DataFrame, num_shards: int, cells: int
) -> list[int]:
    """Return the starting row offset of each shard."""
    group_offsets = doc_offsets.groupBy("digest").agg(
        F.min("bytes_before").alias("bytes_before"),
        F.min("rows_before").alias("rows_before"),
    )
    groups = materialize(group_offsets.drop("digest"), "shard-groups")
    n_bytes, n_rows = doc_offsets.agg(F.zeroifnull(F.sum("size")), F.count("*")).first()
    state = _BoundarySearchState(
        n_bytes, {0: 0, n_bytes: n_rows}, {0: n_bytes} if n_bytes else {}
    )
    while True:
        splits = state.best_cuts(num_shards)
        unresolved = [split for split in splits if split not in state.rows_before]
        if not unresolved:
            return [state.rows_before[split] for split in [0, *splits[:-1]]]
        state.sharpen(groups, unresolved[:RANGES_PER_PASS], cells)
