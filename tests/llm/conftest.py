import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_data(fleet_data):
    """Return the sample corpus directory, which is shared with the sample fleet data."""
    return fleet_data


@pytest.fixture(scope="session")
def large_corpus_data(large_fleet_data):
    """Return a corpus directory with enough confirmed examples per toxicity class to evaluate a model."""
    return large_fleet_data


@pytest.fixture(scope="session")
def sample_table(corpus_data):
    return lambda name, folder=corpus_data: pq.read_table(
        f"{folder}/{name}.parquet"
    ).to_pylist()
