"""Partitioning and join helpers."""

from pyspark.sql import functions as F

from tidewater.operators.clusters import fit_text_clusters
from tidewater.operators.partitioning import rows_with
from tidewater.session import new_work_dir, shared_root
from tidewater.sources import read_table


def test_same_model_from_differently_partitioned_texts(spark, small_dir):
    texts = read_table(spark, small_dir, "statuses")
    centres = [fit_text_clusters(df, k=4, max_iter=3).stages[-1].clusterCenters()
               for df in (texts.coalesce(1), texts.repartition(7))]
    assert all((a == b).all() for a, b in zip(*centres, strict=True))


def test_work_folders_are_fresh_and_under_the_shared_root(spark):
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(shared_root(spark)) and b.startswith(shared_root(spark))


def test_long_rows_stay_in_place_when_few_keys_are_wanted(spark, tmp_path):
    rows = spark.range(2000).select("id", F.repeat(F.lit("long text "), 50).alias("text"))
    # Spark cannot tell how few keys a filter leaves, so it would move all rows to meet them.
    wide = rows.withColumn("other", F.sha2(F.col("id").cast("string"), 256))
    wide.write.parquet(str(tmp_path / "wide"))
    few = spark.read.parquet(str(tmp_path / "wide")).where("id % 100 = 7").select("id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        def plan(df):
            return df._jdf.queryExecution().executedPlan().toString()
        found = rows_with(rows, few.unionByName(few), str(tmp_path / "keys"))
        assert "SortMergeJoin" in plan(rows.join(few, "id", "left_semi"))
        assert "BroadcastHashJoin" in plan(found) and "SortMergeJoin" not in plan(found)
        assert sorted(r.id for r in found.collect()) == list(range(7, 2000, 100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
