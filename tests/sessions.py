"""SparkSession setup for tests."""

import pytest
from pyspark.sql import SparkSession

from wardlens.session import build_session

# AQE would otherwise coalesce small tables into one partition, hiding partition boundary bugs.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def start_session(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark
