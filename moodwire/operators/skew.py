"""Skew-resistant top-N selection, deduplication and joins."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.session import get_shuffle_partitions
from moodwire.workspace import materialize

# Salt buckets (slices) are hash-partitioned, so several small ones balance better than a large one.
SLICES_PER_PARTITION = 4


def repartition_evenly(df: DataFrame, tasks: int | None) -> DataFrame:
    """Repartition round-robin into `tasks` partitions before an expensive step; no-op if None.

    Spark sizes partitions by bytes, which gives too little parallelism when per-row cost is high.
    """
    return df if tasks is None else df.repartition(tasks)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, with a 1-based rank in `place`.

    Spark also applies row-number limits of up to 1000 on the map side, so each task shuffles at
    most `limit` rows per key, even for hot keys.
    """
    # Sort by a hash first: Spark compares eight-byte prefixes, which are nearly identical for URLs.
    hash_prefix = [F.xxhash64(*keys)] if dict(df.dtypes)[keys[0]] != "bigint" else []
    window = Window.partitionBy(*hash_prefix, *keys).orderBy(*order_by)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= limit
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by `order_by`."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side step, so it sends all copies of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which must have at most one row per key.

    The join is null-safe. Adaptive query execution (AQE) broadcasts `lookup_df` if it is small, and
    otherwise splits skewed partitions of `df`. Splitting requires both sides to come directly from
    a shuffle, which Spark would skip for a side that was just grouped by the join key. Adding the
    key's hash to the join condition forces a shuffle on both sides.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"{list(keys)} must have the same types on both sides to hash alike"
        )
    right_keys = [f"_lookup_{key}" for key in keys]
    key_conditions = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in zip(keys, right_keys)
    ]
    right_df = lookup_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*right_keys)
    return df.join(right_df, [hash_condition, *key_conditions], how).drop(*right_keys)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "left",
    hint: str | None = None,
) -> DataFrame:
    """Join like `lookup`, but salt hot keys by row count instead of relying on AQE skew detection.

    A first pass over `df` finds the hot keys and assigns each a number of salt buckets proportional
    to its row count. Rows are bucketed by the hash of `salt_by`, and the matching lookup row is
    replicated to every bucket. This limits each bucket or unsalted key to about a quarter of an
    average partition. Only the hot keys are broadcast, at most four per shuffle partition.

    `hint` optionally sets the join strategy; by default Spark chooses one.
    """
    target_buckets = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    required_buckets = F.ceil(
        F.col("_rows") / counts.agg(F.sum("_rows")).scalar() * target_buckets
    ).alias("_slices")
    hot_keys = F.broadcast(
        counts.select(*keys, required_buckets).filter(F.col("_slices") > 1)
    )
    num_buckets = F.coalesce("_slices", F.lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return lookup(side_df, hot_keys, keys).withColumn("_salt", salt).drop("_slices")

    salted = with_salt(df, F.pmod(F.xxhash64(*salt_by), num_buckets))
    replicated = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    hinted = replicated.hint(hint) if hint else replicated
    return lookup(salted, hinted, [*keys, "_salt"], how).drop("_salt")


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys and rows with hot keys.

    A key is hot if it exceeds a quarter of an average partition. A first pass counts rows by key
    hash, then each output rescans `df`. Only hot key hashes are broadcast, at most four per shuffle
    partition.
    """
    target_buckets = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    counts = df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(
        F.count("*").alias("_rows")
    )
    hot_key_counts = counts.filter(
        F.col("_rows") > counts.agg(F.sum("_rows")).scalar() / target_buckets
    )
    hot_keys = F.broadcast(materialize(hot_key_counts.select("_hash"), "hot-keys"))
    is_hot_key = F.xxhash64(*keys) == F.col("_hash")
    return df.join(hot_keys, is_hot_key, "left_anti"), df.join(
        hot_keys, is_hot_key, "left_semi"
    )


def semi_join_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a wide `df` to the distinct keys in `keys_df`, on all columns of `keys_df`.

    The keys are materialized first so Spark knows their actual size before starting a shuffle.
    If they are small enough to broadcast, the wide rows are never shuffled.
    """
    return lookup(df, materialize(keys_df, "picked-keys"), keys_df.columns, "left_semi")


def anti_join_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in `other_df`; either side may be skewed."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_anti")
