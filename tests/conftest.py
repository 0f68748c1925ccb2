import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))



def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from hiregrid.session import build_session
    checkpoints = tempfile.mkdtemp(prefix="hiregrid-tests-")
    session = build_session("local[4]", app_name="hiregrid-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.checkpoint.dir": checkpoints,
                                   "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sample():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
