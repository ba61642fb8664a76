import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from chartlake.plans.catalog import all_plans
from chartlake.session import build_session
from chartlake.sources.datasets import TABLES
from chartlake.sources.storage import Location
from tests.odd_tables import generate_edge_case_tables
from tests.support import to_multiset, write_data_folder

# Each Hypothesis example runs a Spark job, so use a few examples that each hold a table of cases.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return a session in a time zone far from UTC to expose time zone dependencies."""
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                f"-XX:+UseParallelGC -Dderby.stream.error.file={derby_log}"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def frugal_spark(spark):
    """Return a session with a broadcast threshold low enough for thousands of rows to exceed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "512k")
    return session


@pytest.fixture
def place(spark, tmp_path):
    """Return an empty location whose name contains URI and glob special characters."""
    return Location(spark, str(tmp_path)) / "a b+c [é]"


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), generate_edge_case_tables(seed=1, size=0)
    )


@pytest.fixture
def run_plan(spark, tmp_path):
    """Return a function that collects a plan's rows for the given tables; all others are empty."""

    def run(plan_name, **tables):
        data_dir = write_data_folder(tmp_path, dict.fromkeys(TABLES, []) | tables)
        result = all_plans()[plan_name].run(spark, data_dir).toArrow()
        return to_multiset(*(tuple(row.values()) for row in result.to_pylist()))

    return run
