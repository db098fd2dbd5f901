import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.helpers import EMPTY, NOTE
from vectorload import ObjectTable, configure


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # This time zone has a DST gap in the test data's month, which must not affect any result.
    # Allow one retry per task so that tests can inject a task failure.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing the test tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def target(spark, tmp_path):
    """Create an empty object table with the test classes, at a path that needs escaping."""
    table = ObjectTable(spark, str(tmp_path / "target é+%20"))
    table.create_classes(NOTE, EMPTY)
    return table
