import os
import sys

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from moodwire.schemas import TABLES
from moodwire.session import build_session
from tests import awkward
from tests.support import create_arrow_table

# Pickle by value so that fake clients and models defined in tests can run in Python workers.
cloudpickle.register_pickle_by_value(sys.modules["tests"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # A zone far from UTC with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return _write_dataset(tmp_path_factory.mktemp("awkward"), awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return _write_dataset(
        tmp_path_factory.mktemp("empty"), {"candidate_labels": awkward.LABELS}
    )


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def dataset(request):
    return request.getfixturevalue(request.param)


def _write_dataset(output_dir, tables):
    for name in TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
