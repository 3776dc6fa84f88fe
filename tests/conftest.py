import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.made_up import (
    make_edge_case_tables,
    write_parquet_dataset,
    write_raw_dataset,
)
from tests.sessions import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory)


@pytest.fixture(scope="session")
def small() -> Path:
    """Path to a dataset of about 100 patients."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def medium() -> Path:
    """Path to a dataset of about 1,000 patients, large enough to train models on."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def deliver(spark, small, tmp_path_factory):
    """Factory that writes a dataset of the given rows and saved models; other tables are empty."""

    def write_dataset(**tables: list[tuple]) -> Path:
        data_dir = tmp_path_factory.mktemp("delivery")
        return write_parquet_dataset(data_dir, tables, small)

    return write_dataset


@pytest.fixture(scope="session")
def awkward(deliver) -> Path:
    return deliver(**make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(deliver) -> Path:
    return deliver()


@pytest.fixture(scope="session")
def awkward_raw(awkward, tmp_path_factory) -> Path:
    return write_raw_dataset(awkward, tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="session")
def saved(small) -> dict[str, np.ndarray]:
    """Saved model tensors, keyed by fully qualified name."""
    rows = pq.read_table(small / "saved_models.parquet").to_pylist()
    return {row["tensor_name"]: np.reshape(row["weights"], row["dims"]) for row in rows}
