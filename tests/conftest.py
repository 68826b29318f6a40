import os
import threading
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardveil.operators.tokenizer import Tokenizer
from cardveil.services.configured import register_services
from cardveil.services.rehearsal import REHEARSAL_SERVICE
from cardveil.session import get_session
from cardveil.sources.reports import Reports
from cardveil.sources.token_store import TokenStore
from tests import awkward_tables
from tests.support import LARGE_INPUT_CONF, make_fake_services, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    local_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, all too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.stage.maxConsecutiveAttempts": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = get_session("tests", local_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    register_services(make_fake_services())
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test with both the small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def losses(spark) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output, as local mode has no executor to kill."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        # Back off exponentially so that every stage eventually completes, even on a slow machine.
        delay = 0.2
        while not stop_event.wait(delay := delay * 1.04):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def store(spark, tmp_path) -> TokenStore:
    return TokenStore(spark, str(tmp_path / "state" / "token_map"), create=True)


@pytest.fixture
def tokenizer(store) -> Tokenizer:
    return Tokenizer(store, REHEARSAL_SERVICE)


@pytest.fixture
def reports(spark, tmp_path) -> Reports:
    return Reports(spark, str(tmp_path / "state" / "reports"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(data_dir, like=Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    return str(data_dir)
