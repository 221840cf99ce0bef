"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt_by_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` to the session's number of shuffle partitions and
    sorted in them, for work that is iterated or heavy per row.

    Which rows share a partition, and their order, depend on the keys alone, so
    models that start from sampled rows do not change with the input's files or
    the number of cores.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c, kind in df.dtypes if c != key and kind == "string"]
    return df.repartition(partitions, key).sortWithinPartitions(key, *others)


def rows_with(df: DataFrame, keys: DataFrame, path: str) -> DataFrame:
    """Rows of ``df`` whose values in the columns of ``keys`` occur there.

    The keys are stored at ``path`` first: Spark then knows how few they are and
    sends them to the rows, instead of moving long rows to meet them.
    """
    keys.distinct().write.parquet(path)
    return df.join(df.sparkSession.read.parquet(path), keys.columns, "left_semi")
