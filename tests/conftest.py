import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from riskloom.schema import FIELDS, LOGGED_FIELDS
from riskloom.session import local_session
from tests.awkward import write_edge_case_tables
from tests.support import LARGE_DATA_CONFIG, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        cores=4,
        options={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(small_tables, data_dir)
    return data_dir


@pytest.fixture(scope="session")
def narrow_tables(tables, tmp_path_factory):
    """Copy the tables with all rows but only a few columns, to speed up the jobs."""
    data_dir = str(tmp_path_factory.mktemp("narrow"))
    drop_cols = set(FIELDS) - {*LOGGED_FIELDS, "id_01", "devicetype", "deviceinfo"}
    for name in (
        "train_transaction",
        "train_identity",
        "test_transaction",
        "test_identity",
        "predict_requests",
    ):
        table = pq.read_table(f"{tables}/{name}.parquet")
        pq.write_table(
            table.drop_columns(list(drop_cols & set(table.column_names))),
            f"{data_dir}/{name}.parquet",
        )
    return data_dir


@pytest.fixture(scope="class")
def run_ahead(request):
    """Run the queries of a class's selected tests concurrently, since one small query leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    yield lambda compute: {
        case["query"]: pool.submit(compute, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
