"""Store model parameters as a table with one row per tensor, named ``<model>.<tensor>``."""

import io

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.session import create_small_df
from wardlens.sources.schemas import INPUT_SCHEMAS

Tensors = dict[str, np.ndarray]

# Every task holds the full model in memory, so reject models over 800 MB before collecting them.
MAX_WEIGHTS = 100_000_000


def load_tensors(df: DataFrame, model: str) -> Tensors:
    """Load a model's tensors in their original shapes, keyed by name without the model prefix."""
    prefix = f"{model}."
    model_df = df.filter(F.col("tensor_name").startswith(prefix))
    n_weights = model_df.agg(F.sum(F.size("weights"))).first()[0]
    if n_weights is None:
        raise ValueError(f"There are no saved tensors of the model {model}.")
    if n_weights > MAX_WEIGHTS:
        raise ValueError(
            f"The model {model} has {n_weights} weights; the limit is {MAX_WEIGHTS}."
        )
    names, shapes, weights = (
        model_df.select("tensor_name", "dims", "weights").toArrow().columns
    )
    return {
        name.removeprefix(prefix): values.values.to_numpy().reshape(shape)
        for name, shape, values in zip(names.to_pylist(), shapes.to_pylist(), weights)
    }


def build_tensor_table(spark: SparkSession, model: str, tensors: Tensors) -> DataFrame:
    """Convert tensors to the table format read by :func:`load_tensors`."""
    rows = [
        (f"{model}.{name}", tensor.shape, tensor.astype(np.float64).ravel())
        for name, tensor in tensors.items()
    ]
    return create_small_df(spark, rows, INPUT_SCHEMAS["saved_models"])


def serialize_tensors(tensors: Tensors) -> bytes:
    """Serialize tensors to the bytes of a NumPy ``.npz`` archive."""
    buffer = io.BytesIO()
    np.savez(buffer, **tensors)
    return buffer.getvalue()


def deserialize_tensors(content: bytes) -> Tensors:
    """Deserialize tensors from the output of :func:`serialize_tensors`."""
    return dict(np.load(io.BytesIO(content)))
