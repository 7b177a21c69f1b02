"""Registry of queries by name: functions that require only a Spark session and a dataset folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodwire.queries import (
    activity,
    classification,
    collection,
    estimates,
    reports,
    serving,
    streams,
)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return required == ["spark", "sf_dir"] and signature.return_annotation is DataFrame


QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        collection,
        classification,
        serving,
        streams,
        reports,
        activity,
        estimates,
    )
    for name, query in inspect.getmembers(module, _is_query)
}
