import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from termledger.session import RECOMMENDED_CONF

    builder = (
        SparkSession.builder.master("local[*]")
        .appName("termledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="termledger-ckpt-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """The folder holding the sample tables (sf0.001, sf0.01, sf0.1 and odd)."""
    return os.environ["TEST_DATA_DIR"]
