"""Test saved network inference against per-patient reference implementations."""

import os
import tracemalloc

import numpy as np
import pytest

from tests.compare import rows, run_sql
from tests.made_up import make_edge_case_tables
from wardlens.clinical import LABELS
from wardlens.models import inference, tensors
from wardlens.models.inference import OnnxModel, embed_batch
from wardlens.operators.joins import MissingMembersError
from wardlens.plans import scoring, series_sql
from wardlens.session import create_small_df
from wardlens.sources.schemas import columns_ddl


def sigmoid(values):
    return 1 / (1 + np.exp(-values))


def reference_sequence_embedding(sequence, weights):
    for layer in (1, 2):
        states = {}
        for direction, order in [("fwd", range(24)), ("bwd", range(23, -1, -1))]:
            prefix = f"sequence.l{layer}.{direction}"
            h = np.zeros(128)
            for hour in order:
                gates_x = np.split(
                    weights[f"{prefix}.wi"] @ sequence[hour] + weights[f"{prefix}.bi"],
                    3,
                )
                gates_h = np.split(
                    weights[f"{prefix}.wh"] @ h + weights[f"{prefix}.bh"], 3
                )
                r = sigmoid(gates_x[0] + gates_h[0])
                z = sigmoid(gates_x[1] + gates_h[1])
                h = states[hour, direction] = (1 - z) * np.tanh(
                    gates_x[2] + r * gates_h[2]
                ) + z * h
        sequence = np.array(
            [[*states[hour, "fwd"], *states[hour, "bwd"]] for hour in range(24)]
        )
    return np.concatenate([sequence.mean(axis=0), sequence.max(axis=0)])


@pytest.mark.parametrize("delivery", ["small", "awkward", "empty"])
def test_recurrent_network_matches_reference(spark, request, saved, delivery):
    data_dir = request.getfixturevalue(delivery)
    cells = (
        run_sql(data_dir, series_sql.COHORT_CELLS)
        .to_pandas()
        .sort_values(["hour", "channel"])
    )
    embeddings = dict(rows(scoring.embed_sequences(spark, data_dir)))
    scores = {
        row[:2]: row[2] for row in rows(scoring.score_sequence_network(spark, data_dir))
    }
    assert set(embeddings) == set(cells.subject_id) and len(scores) == 4 * len(
        embeddings
    )
    for subject_id, series in cells.groupby("subject_id"):
        values = reference_sequence_embedding(
            series.value.to_numpy().reshape(24, 8), saved
        )
        np.testing.assert_allclose(embeddings[subject_id], values, atol=1e-9)
        for layer in (1, 2, 3):
            values = saved[f"sequence.w{layer}"] @ values + saved[f"sequence.b{layer}"]
            values = sigmoid(values) if layer == 3 else np.maximum(values, 0)
        np.testing.assert_allclose(
            [scores[subject_id, label] for label in LABELS], values, atol=1e-9
        )


def test_embed_batch_preserves_row_alignment_across_batches_and_nulls(spark):
    records = [(n, None if n in (1, 3, 4, 5) else [float(n), 1.0]) for n in range(8)]
    df = create_small_df(spark, records, "id int, x array<double>").coalesce(1)
    result_df = embed_batch(
        df, lambda batch: batch.cumsum(axis=1), "x", "y", block_rows=3
    )
    assert rows(result_df) == [(n, x and [n, n + 1]) for n, x in records]


def build_onnx_matmul_model(weights: np.ndarray, input_shape: tuple = ()) -> bytes:
    """Hand-encode an ONNX protobuf that flattens each input and multiplies it by the weights."""

    def varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + varint(value >> 7)
        )

    def field(number, value):
        if isinstance(value, int):
            return varint(number << 3) + varint(value)
        return varint(number << 3 | 2) + varint(len(value)) + value

    def float_value_info(name, dims=()):
        static_shape = (
            field(2, b"".join(field(1, field(1, dim)) for dim in dims)) if dims else b""
        )
        return field(1, name) + field(2, field(1, field(1, 1) + static_shape))

    flatten = field(1, b"x") + field(2, b"flat") + field(4, b"Flatten")
    matmul = field(1, b"flat") + field(1, b"w") + field(2, b"y") + field(4, b"MatMul")
    shape = b"".join(field(1, dim) for dim in weights.shape)
    initializer = (
        shape + field(2, 1) + field(8, b"w") + field(9, weights.astype("<f4").tobytes())
    )
    graph = (
        field(1, flatten) + field(1, matmul) + field(2, b"g") + field(5, initializer)
    )
    graph += field(11, float_value_info(b"x", input_shape)) + field(
        12, float_value_info(b"y")
    )
    return field(1, 8) + field(7, graph) + field(8, field(2, 13))


def test_onnx_model_scores_sequences(spark, awkward, tmp_path):
    pytest.importorskip("onnxruntime")
    weights = np.random.default_rng(0).normal(0, 0.1, (192, 4))
    path = tmp_path / "network.onnx"
    path.write_bytes(build_onnx_matmul_model(weights))
    scoring.score_sequence_network(spark, awkward, tmp_path, onnx_file=str(path))
    cells = run_sql(awkward, f"FROM ({series_sql.COHORT_CELLS}) ORDER BY ALL")[
        "value"
    ].to_numpy()
    scores = np.array(rows(spark.read.parquet(f"{tmp_path}/sequence_scores")))[:, 1:]
    np.testing.assert_allclose(
        scores, sigmoid(cells.reshape(5, 192) @ weights), atol=1e-5
    )


def test_onnx_model_with_fixed_batch_size_accepts_any_row_count(spark):
    pytest.importorskip("onnxruntime")
    weights = np.arange(6.0).reshape(3, 2)
    inputs = np.arange(21.0).reshape(7, 3)
    model = OnnxModel(spark, build_onnx_matmul_model(weights, input_shape=(4, 3)))
    np.testing.assert_allclose(model(inputs), inputs @ weights)


def test_onnx_model_is_loaded_once_per_worker(spark, monkeypatch):
    pytest.importorskip("onnxruntime")
    load_count = spark.sparkContext.accumulator(0)
    start_session = inference._start_session
    monkeypatch.setattr(
        inference,
        "_start_session",
        lambda file: load_count.add(1) or start_session(file),
    )
    model = OnnxModel(spark, build_onnx_matmul_model(np.zeros((1, 1))))
    df = spark.range(60, numPartitions=60).selectExpr("array(id) AS x")
    results = embed_batch(
        df, lambda batch: model(batch) + os.getpid(), "x", "worker"
    ).collect()
    assert load_count.value == len({row.worker[0] for row in results}) < 40


def test_tensor_table_round_trip_and_size_limit(spark, monkeypatch):
    original = {"w": np.arange(6.0).reshape(2, 3), "scalar": np.asarray(2.5)}
    df = tensors.build_tensor_table(spark, "tiny", original)
    np.testing.assert_equal(tensors.load_tensors(df, "tiny"), original)
    with pytest.raises(ValueError, match="no saved tensors"):
        tensors.load_tensors(df, "tin")
    monkeypatch.setattr(tensors, "MAX_WEIGHTS", 6)
    with pytest.raises(ValueError, match="has 7 weights"):
        tensors.load_tensors(df, "tiny")


def test_strict_alignment_reports_missing_cohort_members(spark, awkward, deliver):
    assert scoring.align_scores(spark, awkward, strict=True).count() == 6 * 3
    tables = make_edge_case_tables()
    scores = [
        row
        for row in tables["model_scores"]
        if row[:2] not in [(2, "image"), (7, "static")]
    ]
    incomplete_dir = deliver(stays=tables["stays"], model_scores=scores)
    with pytest.raises(
        MissingMembersError, match="2 cohort members .* among them 2, 7"
    ):
        scoring.align_scores(spark, incomplete_dir, strict=True)


def test_persisted_scores_are_validated_against_persisted_cohort(
    spark, awkward, tmp_path
):
    valid_scores = [0.5] * 4
    schema = f"subject_id bigint, {columns_ddl(LABELS, 'double')}"
    tables = {
        "sequence": [
            (1, *valid_scores),
            (2, *valid_scores),
            (3, *valid_scores),
            (9, *[None] * 4),
        ],
        "static": [
            (1, *valid_scores),
            (2, *valid_scores[:3], np.nan),
            (3, *valid_scores),
        ],
        "image": [(1, *valid_scores), (2, *valid_scores), (8, *valid_scores)],
    }
    for name, records in tables.items():
        create_small_df(spark, records, schema).write.parquet(
            f"{tmp_path}/{name}_scores"
        )
    cohort_df = create_small_df(
        spark, enumerate([3, 1, 2, 4]), "row_idx bigint, subject_id bigint"
    )
    cohort_df.write.parquet(f"{tmp_path}/subject_ids")
    paths = [
        f"{tmp_path}/subject_ids",
        *(f"{tmp_path}/{name}_scores" for name in tables),
    ]

    assert rows(scoring.check_cohort_scores(spark, awkward, *paths)) == [
        (1, 1, True, True, True, "ready"),
        (2, 2, True, False, True, "incomplete"),
        (3, 0, True, True, False, "incomplete"),
        (4, 3, False, False, False, "incomplete"),
        (8, None, False, False, True, "outsider"),
        (9, None, False, False, False, "outsider"),
    ]
    with pytest.raises(MissingMembersError, match="among them 2, 3, 4"):
        scoring.check_cohort_scores(spark, awkward, *paths, strict=True)
    with pytest.raises(MissingMembersError, match="among them 2, 3, 4"):
        scoring.align_scores(
            spark, awkward, strict=True, scores_dir=tmp_path, cohort=cohort_df
        )


def test_check_cohort_scores_builds_inputs_when_paths_are_omitted(spark, awkward):
    result = (
        scoring.check_cohort_scores(spark, awkward).toPandas().set_index("subject_id")
    )
    assert set(result.index) == {1, 2, 3, 4, 6, 7} and result.row_idx.count() == 4
    assert set(result.index[result.has_static]) == {1, 7}
    assert set(result.index[~result.has_image]) == {4}
    assert list(result.status[[1, 2, 6]]) == ["ready", "incomplete", "outsider"]
