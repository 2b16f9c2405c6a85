import inspect
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shopwake.operators.timeline import MIN_SLICE_ROWS_SETTING
from shopwake.session import build_session
from tests.messy import generate_messy_data
from tests.shop import ShopDataFolder

pytest.register_assert_rewrite("tests.comparison")

_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all cases of a test marked ``side_by_side`` concurrently, since a small Spark job leaves most cores idle.

    All cases share the first case's fixtures but pass or fail independently.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(max_workers=5) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[_FUTURE_KEY] = pool.submit(
                        test_func, **fixtures | item.callspec.params
                    )
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedStages": "5000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample data at three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def shop(tmp_path: Path) -> ShopDataFolder:
    """Return an empty data folder."""
    return ShopDataFolder(tmp_path / "data")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return (
        ShopDataFolder(tmp_path_factory.mktemp("messy"))
        .deliver(generate_messy_data())
        .path
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-data code paths (hot key slicing and shuffle joins) on small inputs, in a non-UTC time zone."""
    configure(
        {
            MIN_SLICE_ROWS_SETTING: "4",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
