"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.session import create_small_df

EDGE_CASE_TEXTS = [
    *(None, "", " ", "\t\r\n\x0b\x0c", "x", "12 345", "it's  THEY'RE\n\n  we'll "),
    *(
        "naïve café\u00a0straße İ",
        "日本語のテキスト",
        "😀👩‍👩‍👧 e\u0301",
        "a\x00b\x1cc\u2028d\x85",
    ),
]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "_route",
        "_key",
        "_document",
        "_fields",
        "_removed",
        "_tokens",
        "_best",
        "_site",
        "_words",
    ),
    *(
        "document",
        "block",
        "size",
        "place",
        "node",
        "key",
        "tokens",
        "n",
        "a.b",
        "two words",
    ),
]


def generate_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words. Texts with different seeds have no word sequence in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None], ids=None) -> DataFrame:
    """Create a three-partition DataFrame of texts, numbered from 0 unless ``ids`` is given."""
    rows = zip(ids, texts) if ids is not None else enumerate(texts)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.toArrow().select(CONFLICTING_COLUMN_NAMES).to_pylist()
    assert rows and all(list(row.values()) == CONFLICTING_COLUMN_NAMES for row in rows)


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "InArrow", "InPandas", "Cartesian")
    )


def read_parquet_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
