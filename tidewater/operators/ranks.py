"""Exact positions in a table's order, without sorting it in one place."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import new_work_dir


def share_limits(df: DataFrame, column: str, parts: int = 5) -> list:
    """Values below which lie 1/parts, 2/parts, ... of all rows: for every k from 1
    to parts - 1 the smallest value such that a larger one has at least k/parts of
    all rows below it.  Empty for an empty table; the column has no nulls.

    Each distinct value is counted first, so frequent ones weigh nothing.  The
    distinct values are dealt to tasks by range; the tasks' totals tell which of
    them holds a limit, and only those are searched.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, 'ranks')}/values"
    (df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
     .repartitionByRange("value").withColumn("part", F.spark_partition_id()).write.parquet(path))
    values = spark.read.parquet(path)
    totals = values.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    ends = list(accumulate(r.n for r in totals))
    if not ends:
        return []
    up_to = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    wanted = []
    for k in range(1, parts):
        position = -(-k * ends[-1] // parts)
        holder = next(i for i, end in enumerate(ends) if end >= position)
        before = ends[holder] - totals[holder].n
        wanted.append((totals[holder].part, position - before))
    searched = values.where(F.col("part").isin(*{part for part, _ in wanted})).withColumn("up_to", up_to)
    return list(searched.agg(*[F.min(F.when((F.col("part") == part) & (F.col("up_to") >= place), F.col("value"))).alias(f"l{i}")
                               for i, (part, place) in enumerate(wanted)]).first())


def share_score(value: Column, limits: list) -> Column:
    """1 for the lowest share of rows, up to the number of parts for the highest;
    equal values score the same."""
    score = F.lit(1)
    for limit in limits:
        score = score + (value > F.lit(limit)).cast("int")
    return score
