import tempfile

import pytest
from pyspark.sql import SparkSession

from rankclean.llm.storage import Workspace


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("training-data-tests")
               .config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="training-data-tests-"))
    return session


@pytest.fixture
def workspace(spark):
    return Workspace(spark, "tests")
