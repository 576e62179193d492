"""Landed tables, read with declared schemas so nothing is inferred at scan time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import LANDED_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (``<data_dir>/<name>.parquet``) with its declared schema."""
    schema = LANDED_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern under which a stream finds a landed table.

    A table is one file or a folder of part files; a missing one is an error, since a
    stream over it would quietly read nothing.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"no table at {path}")
    return (table_path(data_dir, name), "*.parquet") if fs.getFileStatus(path).isDirectory() else (data_dir, f"{name}.parquet")
