import os
from collections import Counter
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from cardwatch.catalogue import all_queries
from cardwatch.operators import skew
from cardwatch.session import get_local_session
from cardwatch.storage.warehouse import Warehouse
from tests.support.frames import to_multiset, settings, write_tables
from tests.support.messy_bank import generate_messy_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_hot_keys(spark) -> Iterator[None]:
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    with settings(
        spark, {skew.SAMPLE_FRACTION_SETTING: "1", skew.MIN_ROWS_SETTING: "40"}
    ):
        yield


@pytest.fixture
def result_of(spark, tmp_path) -> Callable[..., Counter]:
    """Return a function that runs a named query on the given table rows and collects the result as a multiset."""
    return lambda name, **tables: to_multiset(
        all_queries()[name](spark, write_tables(tmp_path / name, **tables))
    )
