"""Reading the stored tables.

Tables are Parquet, one folder or file per table under a data folder. Reads
are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
