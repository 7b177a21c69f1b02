import pytest

from moodwire.session import fallback_settings
from tests.llm.support import MANY_PARTITIONS


@pytest.fixture
def many_partitions(spark):
    with fallback_settings(spark, MANY_PARTITIONS):
        yield
