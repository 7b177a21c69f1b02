"""Skew-resistant ordered scans per key: prefix sums, previous values and as-of joins.

A window partitioned by key would send all rows of a hot key to one task. Instead, the input is
range-partitioned by key and sort order into ranges of similar row count. Each range is scanned
independently, with state carried over from earlier ranges. Only that state, at most one row per
range, is combined across ranges.

`order_by` lists columns sorted ascending, nulls first. Rows that tie on all of them share a range,
so it should end with a tie-breaker. The input is evaluated twice, first to sample the range bounds.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from moodwire.operators.skew import lookup
from moodwire.workspace import materialize


def assign_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the range partition ID as `_range`, materialized so resampling cannot shift bounds."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return materialize(partitioned, "ranges")


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in `amounts`, holding its sum over the key's preceding rows."""
    partitioned = assign_range_partitions(df, [*keys, *order_by])
    range_totals = partitioned.groupBy("_range", *keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_ranges = _preceding_rows_window(keys, ["_range"])
    prior_sums = F.struct(
        *(F.sum(name).over(preceding_ranges).alias(name) for name in amounts)
    )
    # Only the first key in a range can also have rows in earlier ranges.
    has_prior_range = F.count("*").over(preceding_ranges) > 0
    offsets = range_totals.select(
        "_range", *keys, F.when(has_prior_range, prior_sums).alias("_carried")
    )
    with_offsets = lookup(
        partitioned, F.broadcast(offsets.dropna(subset="_carried")), ["_range", *keys]
    )
    preceding_rows = _preceding_rows_window(["_range", *keys], order_by)
    prefix_sums = {
        name: F.zeroifnull(F.col("_carried")[name])
        + F.zeroifnull(F.sum(amount).over(preceding_rows))
        for name, amount in amounts.items()
    }
    return with_offsets.withColumns(prefix_sums).drop("_range", "_carried")


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `previous`, the last non-null `value` among the key's preceding rows."""
    partitioned = assign_range_partitions(df, [*keys, *order_by]).withColumn(
        "_value", value
    )
    sort_key = F.when(F.col("_value").isNotNull(), F.struct(*keys, *order_by))
    carried_state = F.last("_closing", ignorenulls=True).over(
        _preceding_rows_window([], ["_range"])
    )
    # Seed each range with the carried value, as an extra row that sorts first within its key.
    seed_rows = (
        partitioned.groupBy("_range")
        .agg(F.max_by(F.struct(*keys, "_value"), sort_key).alias("_closing"))
        .select("_range", carried_state.alias("_carried"))
        .select("_range", "_carried.*", F.lit(True).alias("_opens"))
    )
    preceding_rows = _preceding_rows_window(
        ["_range", *keys], [F.desc("_opens"), *order_by]
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("previous", F.last("_value", ignorenulls=True).over(preceding_rows))
        .filter(F.col("_opens").isNull())
        .select(*df.columns, "previous")
    )


def as_of_join(
    probes: DataFrame, readings: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Join each probe row to its key's latest `reading` at or before its timestamp, if any.

    `readings` must contain `key_col`, `time_col` and a `reading` struct that sorts by recency.
    """
    # Readings have a null tie-breaker, so they sort before probes with the same timestamp.
    tagged_probes = probes.withColumn("_probe", F.xxhash64(*probes.columns))
    combined = tagged_probes.unionByName(readings, allowMissingColumns=True)
    filled = with_previous_value(
        combined, [key_col], [time_col, "_probe", "reading"], F.col("reading")
    )
    probe_rows = filled.dropna(subset="_probe")
    return probe_rows.select(*probes.columns, F.col("previous").alias("reading"))


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
