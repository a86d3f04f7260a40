import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


def tables(scale: str) -> str:
    """Folder of the test tables at one scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    return str(DATA_DIR / scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    os.environ.setdefault("PYTHONPATH", str(REPO))
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.executorEnv.PYTHONPATH", str(REPO))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's output."""
    return tempfile.mkdtemp(prefix="quire-test-")
