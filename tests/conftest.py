from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tamiz.models.dataset import Dataset
from tamiz.plans.preprocessing import load_encoded
from tamiz.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import sample_folder, force_large_input_mode


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the sample tables at the smallest scale factor."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small synthetic tables with skewed keys and a range of data quality issues."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def dataset(spark: SparkSession) -> Dataset:
    """Encoded splits with enough patients to evaluate model quality."""
    return load_encoded(spark, sample_folder("sf0.01")).dataset()


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both the small-input and large-input query plans."""
    if request.param == "small":
        yield
    else:
        with force_large_input_mode(spark):
            yield
