from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt import Warehouse
from forecourt.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_INPUT_CONF, get_physical_plan, settings, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "forecourt-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample tables with the default config, or the edge-case tables with the large-input config."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse_with(spark, tmp_path):
    """Return a factory that builds a warehouse from the rows given for each source table."""
    return lambda **tables: Warehouse(
        spark, write_exports(tmp_path / "warehouse", tables)
    )


@pytest.fixture
def drop(tmp_path):
    """Create an empty landing directory."""
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture(scope="module")
def plans_that_scale(spark):
    """Fail a test if it uses ``write`` or ``toArrow`` on a DataFrame whose physical plan cannot scale."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    original_to_arrow = dataframe_cls.toArrow

    def validate_plan(df):
        plan = get_physical_plan(df)
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
        ), plan
        assert not re.search(
            r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specified)", plan
        ), plan
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "write",
            property(lambda df: original_write(validate_plan(df))),
        )
        patch.setattr(
            dataframe_cls, "toArrow", lambda df: original_to_arrow(validate_plan(df))
        )
        yield


@pytest.fixture(scope="module")
def results(request, spark, plans_that_scale):
    """Yield result futures for the module's selected tests, keyed by their ``tables`` and ``query`` parameters.

    The queries run concurrently because each uses at most one core on tables this small.
    """
    sessions = {"awkward": spark.newSession()}
    for key, value in LARGE_INPUT_CONF.items():
        sessions["awkward"].conf.set(key, value)

    def run_query(dataset, query, input_dir):
        return query(sessions.get(dataset, spark), input_dir).toArrow()

    cases = [
        (test.callspec.params["tables"], test.callspec.params["query"])
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(f"{case[0]}_dir"))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
