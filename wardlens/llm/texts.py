"""Shared helpers for text operators: word counts, document keys and Arrow UDF wrappers."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"

# Arrow batches are converted to Python objects in slices of this many rows.
SLICE_ROWS = 256


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Return a sortable key that distinguishes documents even if their ids are duplicated or null.

    Keys sort by id, nulls last. Rows with the same id and text have the same key.
    """
    doc_id = F.col("doc_id").cast("long")
    fields = {
        "unnamed": doc_id.isNull(),
        "doc_id": doc_id,
        "text_hash": F.xxhash64("text"),
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def hash_doc_id(seed: int, n_hashes: int) -> list[Column]:
    """Return up to eight unsigned 32-bit hashes of ``doc_id``, cut from the SHA-256 of ``seed:id``.

    The values are reproducible outside Spark. A null id is treated as an empty string.
    """
    seeded_id = F.concat(
        F.lit(f"{seed}:"), text_or_empty(F.col("doc_id").cast("string"))
    )
    hex_chunks = (
        F.substring(F.sha2(seeded_id, 256), 8 * i + 1, 8) for i in range(n_hashes)
    )
    return [F.conv(chunk, 16, 10).cast("long") for chunk in hex_chunks]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def map_slices(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a function to a column in Arrow slices of at most ``SLICE_ROWS`` rows.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it for every downstream
    filter or expression that uses its result.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield func(batch.slice(start, SLICE_ROWS))

    return F.arrow_udf(apply, return_type).asNondeterministic()(values)


def map_values(values: Column, func: Callable[[Any], Any], return_type: str) -> Column:
    """Apply a function to each value of a column."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_slices(
        values,
        lambda batch: pa.array(
            [func(value) for value in batch.to_pylist()], arrow_type
        ),
        return_type,
    )


def map_texts(
    text: Column | str, func: Callable[[str], Any], return_type: str
) -> Column:
    """Apply a function to each text, passing null as empty and invalid UTF-8 as U+FFFD."""
    return map_values(
        utf8_bytes(text), lambda raw: func(raw.decode(errors="replace")), return_type
    )
