"""Fixtures that run all corpus tests with the query plans used for large tables."""

import pytest

from salesmill.session import temporary_settings
from tests.support import LARGE_SCALE_SETTINGS


@pytest.fixture
def spark(spark):
    with temporary_settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
    ):
        yield spark
