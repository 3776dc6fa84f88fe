"""Batch inference: networks run on Arrow batches, and single-layer models run in the JVM."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.clinical import LABELS
from wardlens.functions.arrays import array_literal, let
from wardlens.functions.batches import to_matrix, to_vectors
from wardlens.functions.numbers import sigmoid
from wardlens.models.layers import dense_log_odds
from wardlens.models.tensors import Tensors
from wardlens.operators.columns import extended_schema
from wardlens.session import cache_per_worker

Model = Callable[[np.ndarray], np.ndarray]


def embed_batch(
    df: DataFrame,
    model: Model,
    input_column: str,
    output_column: str,
    block_rows: int = 256,
) -> DataFrame:
    """Replace an array column with the output vector of ``model``, preserving nulls.

    ``model`` is any picklable function that maps a block of inputs to a block of outputs. Blocks
    are padded to ``block_rows``, so a row's result does not depend on the other rows in its block.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                block = batch.slice(start, block_rows)
                outputs = _run_block(model, block[input_column], block_rows)
                yield block.drop_columns(input_column).append_column(
                    output_column, outputs
                )

    schema = extended_schema(df.drop(input_column), f"{output_column} array<double>")
    return df.mapInArrow(predict_batches, schema)


def _run_block(model: Model, inputs: pa.Array, block_rows: int) -> pa.Array:
    valid_idx = np.flatnonzero(inputs.is_valid())
    results = []
    if len(valid_idx):
        matrix = to_matrix(inputs.take(valid_idx)).astype(np.float64)
        padded = np.resize(matrix, (block_rows, *matrix.shape[1:]))
        results.append(
            (valid_idx, np.reshape(model(padded), (block_rows, -1))[: len(valid_idx)])
        )
    return to_vectors(results, len(inputs), np.float64)


def to_probabilities(df: DataFrame, log_odds_column: str = "log_odds") -> DataFrame:
    """Replace a vector of log-odds with one probability column per label."""
    vector = F.col(log_odds_column).cast("array<double>")
    scores = [sigmoid(vector[i]).alias(label) for i, label in enumerate(LABELS)]
    return df.select(*df.drop(log_odds_column).columns, *scores)


def score_batch(
    df: DataFrame, model: Model, input_column: str, block_rows: int = 256
) -> DataFrame:
    """Replace an array column with per-label probabilities from a model that outputs log-odds."""
    return to_probabilities(
        embed_batch(df, model, input_column, "log_odds", block_rows)
    )


def linear_log_odds(inputs: Column, weights: np.ndarray, biases: np.ndarray) -> Column:
    """Return ``weights @ inputs + biases`` as a column. Null inputs produce null elements."""

    def weighted_sum(values: Column, weight_row: Column, bias: Column) -> Column:
        products = F.zip_with(values, weight_row, lambda value, weight: value * weight)
        return F.aggregate(products, bias, lambda acc, product: acc + product)

    weight_lit = array_literal(weights.tolist(), "array<array<double>>")
    bias_lit = array_literal(biases.tolist(), "array<double>")
    return let(
        inputs,
        lambda values: F.zip_with(weight_lit, bias_lit, partial(weighted_sum, values)),
    )


def score_dense(df: DataFrame, tensors: Tensors, input_column: str) -> DataFrame:
    """Score dense layers like :func:`score_batch`. A single layer runs without a Python worker."""
    if "w2" in tensors:
        return score_batch(df, partial(dense_log_odds, tensors), input_column)
    log_odds = linear_log_odds(F.col(input_column), tensors["w1"], tensors["b1"])
    return to_probabilities(df.withColumn("log_odds", log_odds).drop(input_column))


def _start_session(content: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(content, options)


class OnnxModel:
    """Callable wrapper that runs an ONNX model on a block of inputs.

    The model's first input must accept float32 rows, with a dynamic or fixed batch size. Its first
    output is returned. The model file is broadcast and loaded once per Python worker, which
    requires the ``onnxruntime`` package.
    """

    def __init__(self, spark: SparkSession, content: bytes):
        self._session = cache_per_worker(spark, content, _start_session)

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        session = self._session()
        rows = np.ascontiguousarray(inputs, np.float32)
        spec = session.get_inputs()[0]
        batch_size = (
            spec.shape[0]
            if spec.shape and isinstance(spec.shape[0], int)
            else len(rows)
        )
        if n_padding := -len(rows) % batch_size:
            rows = np.resize(rows, (len(rows) + n_padding, *rows.shape[1:]))
        blocks = rows.reshape(-1, batch_size, *rows.shape[1:])
        outputs = [session.run(None, {spec.name: block})[0] for block in blocks]
        return np.concatenate(outputs)[: len(inputs)]
