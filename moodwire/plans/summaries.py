"""Materialized summaries of large tables that make downstream queries cheap."""

from pyspark.sql import DataFrame

from moodwire.operators import cells, estimates
from moodwire.sources.targets import Target


def compact_store(store_cells: DataFrame, target: Target) -> DataFrame:
    """Overwrite `target` with the latest version of each cell and return its contents."""
    target.replace(cells.compact(store_cells))
    return target.read()


def update_reach_sketches(classified: DataFrame, sketches: Target) -> DataFrame:
    """Upsert the reach sketches for each `day` in `classified` and return the full sketch table.

    Days absent from `classified` keep their sketches, so after the initial run it is enough to
    pass the stories for the days that changed.
    """
    sketches.upsert(estimates.build_daily_reach_sketches(classified))
    return sketches.read()
