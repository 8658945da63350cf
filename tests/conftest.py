import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ.get("TEST_DATA_DIR")
if not DATA_ROOT:
    pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", returncode=2)


def data_dir(sf: str) -> str:
    return os.path.join(DATA_ROOT, sf)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("trackfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="trackfold-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trackfold-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


TABLES = ["shipment_snapshot", "shipment_journal", "geo", "facility_hub", "source_facility", "volumetric",
          "logistics_request", "shipment_notes", "event_minor", "event_major"]


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duck_views(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_by_folder():
    """DuckDB connections with the tables of a named test-data folder as views."""
    cons = {}

    def get(name: str):
        if name not in cons:
            cons[name] = duck_views(data_dir(name))
        return cons[name]

    yield get
    for con in cons.values():
        con.close()
