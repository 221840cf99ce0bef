"""Live counts of statuses per hour and language.

The stream's state is the result: one operator remembers every status it has
seen, so a repeated delivery never counts again, the next one holds the counts.
Both lie on disk, are brought up to date with each micro-batch and never expire,
so a status counts in the hour it was created however late it arrives.  A run that resumes
on the same folder takes in only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.streaming.state import state_on_disk

_HOUR = 3600


def count_activity(stream: DataFrame, state_dir: str) -> None:
    """Take in all statuses of ``stream`` that ``state_dir`` has not seen."""
    seconds = F.unix_seconds("created_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_HOUR)))
    counts = (stream.select("status_id", hour.alias("hour_start"), F.coalesce("lang", F.lit("und")).alias("lang"))
              .dropDuplicates(["status_id"])
              .groupBy("hour_start", "lang").agg(F.count(F.lit(1)).alias("statuses")))
    with state_on_disk(stream.sparkSession):
        (counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_dir)
         .trigger(availableNow=True).start().awaitTermination())


def read_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counts after the last finished micro-batch: ``(hour_start, lang, statuses)``."""
    state = spark.read.format("statestore").option("operatorId", 0).load(state_dir)
    return state.select("key.hour_start", "key.lang", F.col("value.count").alias("statuses"))
