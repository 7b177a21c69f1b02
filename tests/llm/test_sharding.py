"""Test shard assignment against the optimal contiguous partitioning."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from moodwire.llm import queries, sharding
from tests.llm.support import make_document_rows, make_edge_case_documents, table
from tests.support import collect_records, read_records


def find_min_capacity(sizes, num_shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in ends
        )

    return min_capacity(0, num_shards)


def collect_groups(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        groups[row["text"]].append(row["doc_id"])
    return groups


def compute_shard_loads(assignments):
    loads, next_slot = Counter(), Counter()
    for row in assignments:
        assert row["slot"] == next_slot[row["shard"]]
        next_slot[row["shard"]] += 1
        loads[row["shard"]] += row["size"]
    return loads


@pytest.mark.parametrize(
    ("shards", "cells", "copies"), [(5, 4, 0), (7, 4096, 25), (1, 2, 3)]
)
def test_minimises_max_shard_size_over_contiguous_partitions(
    spark, many_partitions, shards, cells, copies
):
    rng = random.Random(shards)
    texts = ["é" * int(rng.paretovariate(1) * 20) for _ in range(60)] + [
        "copy" * 30
    ] * copies
    rows = make_document_rows(rng.sample(texts, len(texts)))

    assignments_df = sharding.assign_shards(
        table(spark, "documents", rows), shards, cells=cells
    )

    assignments = collect_records(assignments_df.orderBy("shard", "slot"))
    groups = collect_groups(rows)
    sizes = [len(ids) * (len(text.encode()) + 1) for text, ids in groups.items()]
    shard_by_doc = {row["doc_id"]: row["shard"] for row in assignments}
    assert list(shard_by_doc) == [doc_id for ids in groups.values() for doc_id in ids]
    assert all(shard_by_doc[ids[0]] == shard_by_doc[ids[-1]] for ids in groups.values())
    assert max(compute_shard_loads(assignments).values()) == find_min_capacity(
        sizes, shards
    )
    assert set(shard_by_doc.values()) <= set(range(shards))


def test_sample_corpus_shard_capacity_is_minimal(spark, sample_data):
    assignments = collect_records(
        queries.balanced_shards(spark, sample_data).orderBy("shard", "slot")
    )

    capacity = max(compute_shard_loads(assignments).values()) - 1
    shards_needed = 1
    load = 0
    for text, ids in collect_groups(read_records(sample_data, "documents")).items():
        size = len(ids) * (len(text.encode()) + 1)
        shards_needed, load = (
            (shards_needed, load + size)
            if load + size <= capacity
            else (shards_needed + 1, size)
        )
    assert shards_needed > queries.SHARDS == len(compute_shard_loads(assignments))


def test_writes_each_edge_case_row_to_a_unique_slot(spark, tmp_path):
    documents = table(spark, "documents", make_edge_case_documents())

    sharding.write_shards(documents, f"{tmp_path}/shards", 16)

    output_df = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(output_df.select("document.*").collect()) == Counter(
        documents.collect()
    )
    assert output_df.select("shard", "slot").distinct().count() == documents.count()


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_shards(table(spark, "documents", []), 4).count() == 0
