"""Numeric encoding of categorical values and labels."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.clinical import LABELS


def encode_indicator(column: Column, value) -> Column:
    """Return 1 where the column equals ``value`` and 0 otherwise, using null-safe equality."""
    return column.eqNullSafe(value).cast("int")


def map_category(column: Column, mapping: Mapping) -> Column:
    """Map values through a small static mapping; unmapped values become null."""
    matches = [
        F.when(column.eqNullSafe(key), F.lit(value)) for key, value in mapping.items()
    ]
    return F.coalesce(*matches, F.lit(None))


def any_positive(labels: Sequence[str] = LABELS) -> Column:
    """Return whether any of the label columns equals 1."""
    return reduce(operator.or_, (F.col(label).eqNullSafe(1) for label in labels))
