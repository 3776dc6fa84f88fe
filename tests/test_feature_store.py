"""Tests that incrementally refreshing deep features matches a full recompute with less work."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from tests.made_up import encode_bmp
from tests.test_networks import build_onnx_matmul_model
from wardlens.plans import feature_store
from wardlens.plans.feature_store import refresh_deep_features

pytest.importorskip("onnxruntime")


def make_xray(seed: int) -> bytes:
    return encode_bmp(
        np.random.default_rng(seed).integers(256, size=(8, 8, 3), dtype=np.uint8)
    )


@pytest.fixture
def delivery(deliver):
    return lambda files: deliver(
        image_files=[(path, 0, content) for path, content in files.items()]
    )


def count_stored_rows(output_dir) -> int:
    committed_batches = (
        marker.parent for marker in output_dir.glob("feature_store/*/batch=*/_SUCCESS")
    )
    return sum(pq.read_table(batch).num_rows for batch in committed_batches)


def collect_reuse_flags(result_df) -> dict[str, bool]:
    return dict(rows(result_df.select("image_path", "reused")))


def test_different_model_does_not_reuse_stored_features(spark, delivery, tmp_path):
    data_dir = delivery({"a.jpg": make_xray(0)})
    model_path = tmp_path / "own.onnx"
    model_path.write_bytes(build_onnx_matmul_model(np.ones((3 * 224**2, 2))))
    refresh_deep_features(spark, data_dir, tmp_path)
    (row,) = refresh_deep_features(spark, data_dir, tmp_path, str(model_path)).collect()
    assert len(row.features) == 2 and not row.reused


def test_empty_input_stores_no_features(spark, empty, tmp_path):
    assert refresh_deep_features(
        spark, empty, tmp_path
    ).isEmpty() and not count_stored_rows(tmp_path)
