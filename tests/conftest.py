import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from formbook.operators.skew import MIN_ROWS_SETTING
from formbook.session import build_session
from tests.support import made_up
from tests.support.tables import collect_rows, write_tables

# The inputs are tiny, so full JIT optimization of generated code would cost more than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


def get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write a synthetic season with data quality issues and heavily skewed keys."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_season()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Override session config for one test and restore it afterwards."""
    originals = {}

    def override(name, value):
        originals.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override
    for name, value in originals.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def split_hot_keys(set_conf):
    """Lower the skew threshold so that small tables exercise the hot-key code paths."""
    set_conf(MIN_ROWS_SETTING, "4")


@pytest.fixture(scope="module")
def finished_queries():
    return {}


@pytest.fixture
def result_of(spark, request, finished_queries):
    """Return a function that collects a query's rows, for tests parametrized by ``query``.

    On tiny tables, single-threaded query planning dominates the run time. The first case of a test
    therefore runs the queries of all its selected cases concurrently, and each case then retrieves
    its own cached result or exception.
    """
    test_func = request.function

    def get_result(query, data_dir, settings=None):
        if (test_func, data_dir, query) not in finished_queries:
            session = spark.newSession()
            for name, value in (settings or {}).items():
                session.conf.set(name, value)
            cases = (
                case for case in request.session.items if case.function is test_func
            )
            with ThreadPoolExecutor(4) as pool:
                for case_query in dict.fromkeys(
                    case.callspec.params["query"] for case in cases
                ):
                    future = pool.submit(
                        lambda q: collect_rows(q(session, data_dir)), case_query
                    )
                    finished_queries[test_func, data_dir, case_query] = future
        return finished_queries[test_func, data_dir, query].result()

    return get_result
