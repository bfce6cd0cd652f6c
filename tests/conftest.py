import os
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from tillhouse.session import get_spark_session
from tillhouse.sources.release import DraftRelease
from tillhouse.sources.target import Target


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs that finish before the optimizing JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Reduce Spark overhead that would otherwise cost more than the jobs themselves.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "1",
    }
    session = get_spark_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture
def target(spark, tmp_path) -> Target:
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopping_after():
    """Return a context manager that simulates a crash right after the given table is written and expects the job to fail."""

    @contextmanager
    def fail_after_write(table_name):
        original_write = DraftRelease._write

        def write_then_fail(draft, table, *args, **kwargs):
            output_dirs = original_write(draft, table, *args, **kwargs)
            if table.name == table_name:
                raise InterruptedError("stopped by the test")
            return output_dirs

        with patch.object(DraftRelease, "_write", write_then_fail), pytest.raises(
            Exception, match="stopped by the test"
        ):
            yield

    return fail_after_write
