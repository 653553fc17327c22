import os
from pathlib import Path

import pytest

from tests.support.tables import write_edge_case_tables
from tillroll.session import local_session
from tillroll.storage.workspace import create_temp_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("tangled"))


@pytest.fixture
def database(spark):
    return create_temp_database(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})
