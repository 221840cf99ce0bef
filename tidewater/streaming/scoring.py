"""Score a status stream with a saved text-cluster model.

The model is loaded once by the caller and applied to the streaming
DataFrame; featurising and nearest-centre assignment run per micro-batch in
the JVM.  Results go to a Parquet file sink (exactly-once through its commit
log) or, for previews, to one new folder per batch attempt.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _run(writer, processing_time: str | None, timeout: float | None) -> StreamingQuery:
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    query = writer.start()
    if timeout:
        query.awaitTermination(timeout)
    else:
        query.awaitTermination()
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def scored_stream(stream: DataFrame, model: PipelineModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """The stream's non-null texts with their nearest cluster."""
    source = stream.where(F.col("text").isNotNull()).select("status_id", "text", *keep)
    return model.transform(source).select("status_id", "text", *keep,
                                          F.col("cluster").cast("int").alias("cluster"))


def filter_stream_by_cluster(stream: DataFrame, model: PipelineModel, cluster: int, sink: str,
                             checkpoint: str, processing_time: str | None = None,
                             timeout: float | None = None) -> StreamingQuery:
    """Append every record whose text falls in ``cluster`` to the Parquet ``sink``
    as ``(status_id, text)``; emits matches every micro-batch."""
    matches = (scored_stream(stream, model).where(F.col("cluster") == cluster)
               .select("status_id", "text"))
    writer = (matches.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _run(writer, processing_time, timeout)


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The committed rows of a file sink (files not in its commit log are ignored)."""
    return spark.read.schema(schema).parquet(sink)


class _Preview:
    """Writes each batch's first rows as one file in a new attempt folder; a
    replayed batch writes the same rows again, and readers keep one attempt."""

    def __init__(self, out: str, n: int, order: tuple[str, ...]):
        self.out, self.n, self.order = out, n, order

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = (batch.orderBy(*self.order).limit(self.n)
                 .withColumn("row", F.row_number().over(Window.orderBy(*self.order))))
        attempt = "a" + uuid.uuid4().hex
        (first.coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.out}/batch_id={batch_id}/attempt={attempt}"))


def preview_stream(stream: DataFrame, model: PipelineModel, out: str, checkpoint: str,
                   n: int = 10, order: tuple[str, ...] = ("created_at", "status_id"),
                   processing_time: str | None = None,
                   timeout: float | None = None) -> StreamingQuery:
    """Keep the first ``n`` scored records of every micro-batch (in ``order``);
    a replayed batch is not doubled because readers keep one attempt per batch."""
    scored = scored_stream(stream, model, keep=("created_at",))
    writer = (scored.writeStream.foreachBatch(_Preview(out, n, order))
              .option("checkpointLocation", checkpoint))
    return _run(writer, processing_time, timeout)


def console_preview(stream: DataFrame, model: PipelineModel, n: int = 10,
                    processing_time: str | None = "5 seconds") -> StreamingQuery:
    """Print the first ``n`` scored records of every micro-batch to the console
    (for watching a live feed; nothing is stored).  Returns the running query."""
    writer = (scored_stream(stream, model, keep=("created_at",)).writeStream.format("console")
              .option("numRows", str(n)).option("truncate", "false"))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def read_preview(spark: SparkSession, out: str) -> DataFrame:
    """``(batch_id, row, status_id, created_at, text, cluster)`` of every previewed
    batch, one attempt per batch."""
    rows = (spark.read.parquet(out)
            .withColumn("batch_id", F.col("batch_id").cast("bigint"))
            .withColumn("attempt", F.col("attempt").cast("string")))
    first = rows.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return (rows.join(first, ["batch_id", "attempt"], "left_semi")
            .select("batch_id", F.col("row").cast("int").alias("row"), "status_id",
                    "created_at", "text", "cluster"))
