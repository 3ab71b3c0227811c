import os
import uuid
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from claimsieve.operators.skew import MIN_HOT_ROWS_SETTING
from claimsieve.schemas import CLAIMS_RAW
from claimsieve.session import build_session, session_settings
from claimsieve.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_data_folder, write_table


@pytest.fixture(scope="session")
def spark():
    options = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("claimsieve tests", options)


@pytest.fixture
def at_scale(spark):
    """Force large-input code paths: disable auto-broadcast and lower the hot key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_HOT_ROWS_SETTING: "25",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_route(request):
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["medium_dir", "awkward_dir"])
def either_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table_of(spark, tmp_path):
    """Return a factory for Parquet-backed DataFrames, using the raw claims schema by default."""
    table_ids = count()

    def create_table(rows, schema=CLAIMS_RAW):
        path = tmp_path / f"table-{next(table_ids)}.parquet"
        write_table(path, rows, schema)
        return spark.read.schema(schema).parquet(str(path))

    return create_table


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def dying_writers(spark, monkeypatch):
    """Make the first attempt of every Parquet write task fail after its last row."""
    original_write = DataFrameWriter.parquet

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def write_with_failures(writer, path, **options):
        df = writer._df
        original_write(
            df.mapInArrow(fail_first_attempt, df.schema).write, path, **options
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_failures)
