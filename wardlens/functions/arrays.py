"""Expressions for small numeric array columns, such as feature vectors or hourly channel values."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build one literal from a possibly nested list, avoiding ``lit``'s JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def columns_to_array(columns: Sequence[str]) -> Column:
    """Combine columns, in the given order, into an array of doubles."""
    return F.array(*columns).cast("array<double>")


def array_mean(values: Column) -> Column:
    """Return the mean, summing offsets from the first value so it is exact for constant arrays."""
    first = values[0]
    offset_sum = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - first))
    return first + offset_sum / F.size(values)


def array_std(values: Column, mean: Column) -> Column:
    """Return the population standard deviation, given a precomputed mean."""
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return F.sqrt(sum_of_squares / F.size(values))


def array_median(values: Column) -> Column:
    """Return the median (the lower median for even lengths), or null for an empty array."""
    return F.get(F.sort_array(values), ((F.size(values) - 1) / 2).cast("int"))


def mean_vector(vectors: Column) -> Column:
    """Return the element-wise mean of a small array of equal-length vectors, or null if empty."""

    def add_vectors(acc: Column, vector: Column) -> Column:
        return F.zip_with(acc, vector, lambda x, y: x + y)

    vector_sum = F.aggregate(
        F.slice(vectors, 2, F.size(vectors)), F.get(vectors, 0), add_vectors
    )
    return F.transform(vector_sum, lambda x: x / F.size(vectors))
