"""General-purpose column helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter condition that references
    it. Filters on a generator's output are not pushed below it, and this generator emits exactly
    one row per input row.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.get(F.transform(F.array(value), body), 0)
