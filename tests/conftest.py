import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tablesync.operators.slices import MIN_ROWS_SETTING
from tablesync.session import build_session
from tablesync.sinks.files import Folder
from tests.rough_data import write_empty_copy, write_dirty_copy


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="rough",
        help="comma-separated inputs for the query tests: folders in TEST_DATA_DIR, empty, rough or rough-SEED",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize("dataset", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # The inputs are too small to justify the overhead of the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A large UTC offset exposes any expression that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
        # Use tiny slices so that small inputs exercise the code paths for skewed keys and long logs.
        MIN_ROWS_SETTING: "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tablesync-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dataset(request, data_root, tmp_path_factory) -> str:
    """Return the folder containing the requested dataset's landed tables."""
    kind, _, seed = request.param.partition("-")
    if kind not in ("rough", "empty"):
        return str(data_root / request.param)
    folder = tmp_path_factory.mktemp(kind)
    if kind == "rough":
        write_dirty_copy(data_root / "sf0.01", folder, int(seed or 1))
    else:
        write_empty_copy(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that fails the job after a table's files are written but before they are committed."""
    original_publish = Folder.publish_text

    @contextmanager
    def inject_failure(table: str):
        def publish_or_fail(folder, name, text):
            if folder.path.endswith(table):
                raise OSError("stopped by the test")
            return original_publish(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "publish_text", publish_or_fail)
            yield

    return inject_failure
