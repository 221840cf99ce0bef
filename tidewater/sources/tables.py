"""Readers for the Parquet tables of a data folder (``<folder>/<table>.parquet``).

Each table is read with its declared schema, so column pruning and filter
pushdown reach the Parquet scan and types never depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.schemas import TABLE_SCHEMAS
from tidewater.streaming.archive import read_file_stream


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Table ``name`` as a stream, at most ``files_per_batch`` of its files per micro-batch.

    The table is one file or a folder of them.  A plain path has to be a folder
    for a stream; written as a pattern, it can be either.
    """
    pattern = table_path(data_dir, f"{{{name}}}")
    return read_file_stream(spark, pattern, TABLE_SCHEMAS[name], max_files_per_trigger=files_per_batch)
