"""Connected components of a graph of links, without bringing it to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (``a long, b long``,
    no nulls): ``node, component``.  Links may repeat and point either way.

    Nodes hang below smaller ones.  In turns, each node's larger neighbours are
    hung below its smallest neighbour, then its smaller ones; this keeps what is
    connected and ends as stars whose centres are the smallest nodes, after
    about log(n) turns.  Each turn is written to the shared work folder.
    """
    spark = links.sparkSession
    work = new_work_dir(spark, "components")
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("below"))
             .distinct())
    turn, before = 0, None
    while True:
        both = edges.union(edges.select(F.col("below"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("below"), F.col("node")).alias("least"))
        # Every larger neighbour of a node goes below the smallest one of all.
        large = (both.join(least, "node").where("below > node")
                 .select(F.col("below").alias("node"), F.col("least").alias("below")).distinct())
        least = large.groupBy("node").agg(F.min("below").alias("least"))
        small = (large.join(least, "node")
                 .select(F.explode(F.array(F.struct(F.col("node"), F.col("least").alias("below")),
                                           F.struct(F.col("below").alias("node"), F.col("least").alias("below")))).alias("e"))
                 .select("e.*").where("node != below").distinct())
        small.write.parquet(f"{work}/turn-{turn}")
        edges = spark.read.parquet(f"{work}/turn-{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "below").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, turn = now, turn + 1
    found = edges.select("node", F.col("below").alias("component"))
    return found.union(edges.select(F.col("below"), F.col("below")).distinct())
