"""Near-duplicate document clustering with weighted MinHash.

Exact duplicates are collapsed first, so document frequencies count them once. Each distinct text
becomes a set of TF-IDF weighted shingles, from which consistent weighted samples are drawn and
hashed in LSH bands. Two texts share an edge if they match in a band and their exact weighted
Jaccard similarity meets the threshold. A cluster is a connected component of that graph. Small
edits get the same weight as the surrounding passage, so two near duplicates are as similar among
thousands of variants as they are on their own.

Candidate pairs are never materialized. A bucket's texts are grouped into a tile of bounded size,
where a task compares those not yet connected and emits a spanning forest. An oversized bucket is
split across many tiles, with its first text, the pivot, replicated to each, which connects most of
a large cluster in linear time. Texts left outside that cluster are then compared with all the rest,
tile by tile, so no edge is missed; only that step scales with the product of those two counts.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire.llm.batches import in_portions, share
from moodwire.llm.corpus import beside, text_digest, text_hash, text_or_empty
from moodwire.llm.shingles import (
    SHINGLE_WORDS,
    DocumentFrequencies,
    Shingler,
    count_shared_shingles,
    assign_groups,
    smooth_frequency_dips,
    compute_shingle_weights,
)
from moodwire.llm.weighted_sampling import WeightedSampler
from moodwire.llm.words import CHUNK_BYTES
from moodwire.operators.graphs import connected_components
from moodwire.operators.skew import semi_join_by_keys, salted_lookup
from moodwire.workspace import ScratchTables, materialize

# A text uses one of a tile's `tile_size` slots per this many shingles, rounded up.
SHINGLES_PER_SLOT = 4096
# When comparing unmatched texts with all their neighbours, up to this many short ones share a slot.
TEXTS_PER_SLOT = 8

_EDGE_BATCH_SIZE = 10_000
# Floating-point tolerance, so that a pair exactly at the threshold is not rejected.
_EPSILON = 1e-12
# Shingles in over this fraction of a tile's texts get a dense matrix column. Only affects speed.
_DENSITY_THRESHOLD = 1 / 8
_SIGNATURE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "load": pa.float64(),
        "packed_load": pa.float64(),
        "buckets": pa.list_(pa.int64()),
        "frequencies": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With 20 bands of 6 samples, a pair at 0.8 shares a band with probability 0.998, and one at 0.85
    with 0.9999. `tile_size` bounds the work per task and has no effect on the result.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 20
    band_samples: int = 6
    tile_size: int = 128


def find_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document (`doc_id`, `text`) with its `class_id`, `class_size` and `kept` flag.

    `class_id` is the smallest id in the cluster, and that document is the one kept. Null text is
    treated as empty, and a text without words matches only its exact duplicates. A null id sorts
    first. Duplicate rows get identical results, and empty input returns no rows.
    """
    with ScratchTables(documents.sparkSession) as scratch:
        hashed_df = documents.select(
            "doc_id", text_hash(), text_digest(), text_or_empty()
        )
        distinct_df = hashed_df.groupBy("digest").agg(
            F.min(F.struct("doc_id", "text_hash")).alias("first"),
            F.count("*").alias("copies"),
            F.any_value("text").alias("text"),
        )
        extra_columns = {
            "node": F.monotonically_increasing_id(),
            "bytes": F.octet_length("text"),
        }
        texts_df = scratch.store(distinct_df.withColumns(extra_columns), "texts")
        clustered_df = _with_component(
            texts_df.drop("text", "bytes"), _find_components(texts_df, config, scratch)
        )
        clustered_df = scratch.store(clustered_df, "grouped-texts")
        clusters_df = clustered_df.groupBy("component").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("class_size")
        )
        duplicate_clusters_df = clusters_df.where(F.col("class_size") > 1)
        cluster_lookup_df = salted_lookup(
            clustered_df, duplicate_clusters_df, ["component"], ["node"], "inner"
        )
        members_df = scratch.store(hashed_df.drop("text"), "members")
        doc_key = F.struct("doc_id", "text_hash")
        canonical_key = F.coalesce("leader", doc_key)
        labelled_df = salted_lookup(
            members_df, cluster_lookup_df, ["digest"], ["doc_id"]
        ).select(
            "doc_id",
            "text_hash",
            canonical_key["doc_id"].alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            (canonical_key == doc_key).alias("kept"),
        )
        return materialize(labelled_df, "duplicate-classes")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one document per cluster, with all its columns; repeated rows are deduplicated."""
    canonical_df = (
        find_duplicate_clusters(documents, config)
        .where("kept")
        .select("doc_id", "text_hash")
    )
    return (
        beside(documents, canonical_df, "left_semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def _find_components(
    texts_df: DataFrame, config: SimilarityConfig, scratch: ScratchTables
) -> DataFrame:
    """Map the `node` of each text that has an edge to its connected `component`."""
    num_texts, corpus_bytes = texts_df.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    grouped_df = assign_groups(texts_df, num_texts, corpus_bytes)
    shingle_counts_df = count_shared_shingles(
        grouped_df, config.shingle_words, corpus_bytes
    )
    shingle_counts_df = scratch.store(shingle_counts_df, "shared-shingles")
    signatures_df = scratch.store(
        _compute_signatures(grouped_df, shingle_counts_df, num_texts, config),
        "signatures",
    )
    neighbours_df = scratch.store(_pair_with_pivots(signatures_df), "neighbours")
    candidate_texts_df = semi_join_by_keys(
        texts_df.select("node", "text"), neighbours_df.select("node").distinct()
    )
    signature_lookup_df = signatures_df.select("node", "buckets", "frequencies")
    candidates_df = scratch.store(
        candidate_texts_df.join(signature_lookup_df, "node"), "candidates"
    )

    def find_edges(assignments_df: DataFrame) -> DataFrame:
        tiled_df = salted_lookup(
            assignments_df, candidates_df, ["node"], ["tile"], "inner"
        )
        return scratch.store(_verify_candidates(tiled_df, num_texts, config), "links")

    tile_counts_df = neighbours_df.groupBy("pivot").agg(
        F.ceil(F.sum("load")).alias("tiles")
    )
    neighbourhoods_df = scratch.store(
        salted_lookup(neighbours_df, tile_counts_df, ["pivot"], ["node"]),
        "neighbourhoods",
    )
    components_df = connected_components(
        find_edges(_assign_pivot_tiles(neighbourhoods_df))
    )

    oversized_df = neighbourhoods_df.where(F.col("tiles") > 1)
    if oversized_df.isEmpty():
        return components_df
    extra_edges_df = find_edges(
        _assign_unmatched_tiles(oversized_df, components_df, scratch)
    )
    if extra_edges_df.isEmpty():
        return components_df
    return connected_components(
        components_df.toDF("source", "target").unionByName(extra_edges_df)
    )


def _compute_signatures(
    grouped_df: DataFrame,
    shingle_counts_df: DataFrame,
    num_texts: int,
    config: SimilarityConfig,
) -> DataFrame:
    """Compute the LSH `buckets`, one per band, and tile `load` of each text that could match.

    A text's similarity to any other is bounded by the fraction of its weight that occurs elsewhere.
    Shingle `frequencies` are stored so that verification uses the same weights.
    """
    shingler = share(grouped_df.sparkSession, Shingler(config.shingle_words))
    sampler = WeightedSampler(config.bands * config.band_samples)

    def compute_group_signatures(texts: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        frequency_lookup = DocumentFrequencies(shingle_counts)
        rows = []
        for node, hashes in shingler().read_rows(texts.to_batches(), "node"):
            if not len(hashes):
                continue
            shingles, first_idx, inverse_idx, counts = np.unique(
                hashes, return_index=True, return_inverse=True, return_counts=True
            )
            raw_frequencies = frequency_lookup.of(shingles)
            frequencies = smooth_frequency_dips(
                raw_frequencies[inverse_idx], config.shingle_words
            )[first_idx]
            weights = compute_shingle_weights(counts, frequencies, num_texts)
            if (
                weights[raw_frequencies > 1].sum() / weights.sum()
                < config.threshold - _EPSILON
            ):
                continue
            samples = sampler.draw(shingles, weights)
            slots = len(shingles) / SHINGLES_PER_SLOT
            rows.append(
                {
                    "node": node,
                    "load": math.ceil(slots) / config.tile_size,
                    "packed_load": max(slots, 1 / TEXTS_PER_SLOT) / config.tile_size,
                    "buckets": samples.reshape(config.bands, -1)
                    .sum(axis=1)
                    .view(np.int64),
                    "frequencies": frequencies.tobytes(),
                }
            )
        return pa.Table.from_pylist(rows, _SIGNATURE_SCHEMA)

    cogrouped = grouped_df.groupBy("group").cogroup(shingle_counts_df.groupBy("group"))
    return cogrouped.applyInArrow(
        compute_group_signatures, from_arrow_schema(_SIGNATURE_SCHEMA)
    )


def _pair_with_pivots(signatures_df: DataFrame) -> DataFrame:
    """Pair each text with the `pivot` (possibly itself) of each of its non-singleton buckets."""
    exploded_df = signatures_df.select(
        F.explode("buckets").alias("bucket"), "node", "load", "packed_load"
    )
    aggregations = F.min("node").alias("pivot"), F.count("*").alias("size")
    pivots_df = (
        exploded_df.groupBy("bucket").agg(*aggregations).where(F.col("size") > 1)
    )
    paired_df = salted_lookup(exploded_df, pivots_df, ["bucket"], ["node"], "inner")
    return paired_df.select("pivot", "node", "load", "packed_load").distinct()


def _assign_pivot_tiles(neighbourhoods_df: DataFrame) -> DataFrame:
    """Assign each text to one `tile` of its pivot, and replicate the pivot to all of them."""
    hashed_tile = F.array(F.pmod(F.xxhash64("pivot", "node"), F.col("tiles")))
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    tile_numbers = F.when(F.col("node") == F.col("pivot"), all_tiles).otherwise(
        hashed_tile
    )
    assignments_df = neighbourhoods_df.withColumn(
        "number", F.explode(tile_numbers)
    ).withColumn("component", F.col("node"))
    return assignments_df.select(
        "node", F.xxhash64("pivot", "number").alias("tile"), "component"
    )


def _assign_unmatched_tiles(
    oversized_df: DataFrame, components_df: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Assign tiles pairing texts outside a pivot's largest component with all its other neighbours.

    Unmatched and matched texts are hashed into separate blocks, with the unmatched blocks numbered
    first. A tile is a pair of blocks, at least one of which holds unmatched texts.
    """
    clustered_df = scratch.store(
        _with_component(oversized_df, components_df), "crowded"
    )
    loads_df = clustered_df.groupBy("pivot", "component").agg(
        F.sum("packed_load").alias("load")
    )
    block_counts_df = loads_df.groupBy("pivot").agg(
        F.max(F.struct("load", "component"))["component"].alias("home"),
        F.ceil(F.max("load")).alias("settled"),
        F.ceil(F.sum("load") - F.max("load")).alias("strays"),
    )
    is_unmatched = F.col("component") != F.col("home")
    unmatched_blocks = F.col("strays")
    matched_blocks = F.col("settled")
    node_hash = F.xxhash64("node")
    block = F.when(is_unmatched, F.pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + F.pmod(node_hash, matched_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
            unmatched_blocks
        )
        - 1,
    )
    unresolved_df = salted_lookup(
        clustered_df,
        block_counts_df.where(unmatched_blocks > 0),
        ["pivot"],
        ["node"],
        "inner",
    )
    paired_df = unresolved_df.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tile = F.xxhash64(
        "pivot", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return scratch.store(
        paired_df.select("node", tile.alias("tile"), "component"), "seats"
    )


def _verify_candidates(
    tiled_df: DataFrame, num_texts: int, config: SimilarityConfig
) -> DataFrame:
    """Return the edges (`source`, `target`) of a spanning forest of each tile's near duplicates."""

    def add_shingle_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shingler = Shingler(config.shingle_words)
        for batch in in_portions(batches, "text", CHUNK_BYTES):
            shingled_texts = shingler.read(batch["text"].to_pylist())
            for row, (shingles, counts) in zip(
                batch.drop_columns("text").to_pylist(), shingled_texts
            ):
                frequency_bytes = row.pop("frequencies")
                frequencies = np.frombuffer(
                    frequency_bytes, f"u{len(frequency_bytes) // len(shingles)}"
                )
                yield row | {
                    "shingles": shingles,
                    "weights": compute_shingle_weights(counts, frequencies, num_texts),
                }

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            list(tile)
            for _, tile in itertools.groupby(
                add_shingle_weights(batches), itemgetter("tile")
            )
        )
        edges = (
            edge
            for tile in tiles
            for edge in _find_spanning_edges(tile, config.threshold)
        )
        while edge_batch := list(itertools.islice(edges, _EDGE_BATCH_SIZE)):
            yield pa.record_batch(
                list(np.array(edge_batch).T), names=["source", "target"]
            )

    partitioned_df = tiled_df.repartition("tile").sortWithinPartitions("tile")
    return partitioned_df.mapInArrow(verify_partition, "source bigint, target bigint")


def _find_spanning_edges(
    tile: list[dict], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield edges between a tile's similar texts that share a bucket and are not yet connected."""
    buckets = np.array([row["buckets"] for row in tile])
    components = np.array([row["component"] for row in tile])
    total_weights = np.array([row["weights"].sum() for row in tile])
    shingles = [row["shingles"] for row in tile]
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingles), return_inverse=True
    )
    ids_by_text = np.split(
        shingle_ids, np.cumsum([len(text_shingles) for text_shingles in shingles])
    )
    current_weights = np.zeros(len(unique_shingles))
    for i, (row, max_overlap) in enumerate(
        zip(tile, _overlap_upper_bounds(tile, shingle_ids))
    ):
        may_match = (
            max_overlap / (total_weights[i] + total_weights[:i] - max_overlap)
            >= threshold - 2 * _EPSILON
        )
        candidates = np.flatnonzero(may_match & (components[:i] != components[i]))
        current_weights[ids_by_text[i]] = row["weights"]
        for j in candidates[(buckets[candidates] == buckets[i]).any(axis=1)].tolist():
            if components[j] == components[i]:
                continue
            overlap = np.minimum(
                current_weights[ids_by_text[j]], tile[j]["weights"]
            ).sum()
            if (
                overlap / (total_weights[i] + total_weights[j] - overlap)
                >= threshold - _EPSILON
            ):
                components[components == components[j]] = components[i]
                yield row["node"], tile[j]["node"]
        current_weights[ids_by_text[i]] = 0


def _overlap_upper_bounds(
    tile: list[dict], shingle_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """For each text, yield an upper bound on its weighted overlap with each preceding text.

    `shingle_ids` holds the concatenated shingle ids of all texts. Frequent shingles are matched by
    a matrix product; overlap on the rest is bounded by the smaller of the two texts' weights there.
    """
    weights = np.concatenate([row["weights"] for row in tile])
    text_idx = np.repeat(np.arange(len(tile)), [len(row["weights"]) for row in tile])
    frequencies = np.bincount(shingle_ids)
    is_frequent = frequencies > max(_DENSITY_THRESHOLD * len(tile), 1)
    is_dense = is_frequent[shingle_ids]
    dense = np.zeros((len(tile), is_frequent.sum()))
    dense[text_idx[is_dense], is_frequent.cumsum()[shingle_ids[is_dense]] - 1] = (
        weights[is_dense]
    )
    sparse_weights = np.bincount(
        text_idx, weights * (~is_dense & (frequencies[shingle_ids] > 1))
    )
    for i, dense_overlap in enumerate(dense @ np.sign(dense).T):
        yield dense_overlap[:i] + np.minimum(sparse_weights[:i], sparse_weights[i])


def _with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`; an isolated node is its own component."""
    joined_df = df.join(components_df, "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))
