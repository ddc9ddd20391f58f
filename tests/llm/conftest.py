"""Spark settings that distribute small test tables across tasks, as happens with large tables."""

from collections.abc import Iterator

import pytest

from larder.session import session_settings


@pytest.fixture(autouse=True)
def many_small_tasks(spark) -> Iterator[None]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield
