"""Exact duplicates of a growing corpus, found by a stream with state on disk.

Each document arrives as a small record: digest of its text, identifier and
the file that holds it.  A streaming aggregation keeps, per digest and without
expiry, the identifier that stays, where its text lies and how many copies were
seen.  The state lives in RocksDB on the executors' disks and in the checkpoint
folder, so it may outgrow memory and survives lost executors; a later run over
the same folders takes in only records that arrived since.  Wherever a digest
was hit more than once, the full texts are compared before they count as equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.partitioning import rows_with
from tidewater.session import new_work_dir
from tidewater.sources.tables import table_path
from tidewater.streaming.state import state_on_disk

_RECORDS = "digest string, doc_id long, file string"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def take_in(spark: SparkSession, records_dir: str, state_dir: str, files_per_batch: int = 1000) -> None:
    """Stream all records under ``records_dir`` that ``state_dir`` has not seen
    into its keyed state."""
    with state_on_disk(spark):
        records = (spark.readStream.schema(_RECORDS).option("maxFilesPerTrigger", files_per_batch)
                   .parquet(records_dir))
        (records.groupBy("digest")
         .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"),
              F.max_by("file", "doc_id").alias("keep_file"))
         .writeStream.outputMode("update").format("noop").option("checkpointLocation", state_dir)
         .trigger(availableNow=True).start().awaitTermination())


def known_texts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state as a table: ``digest, keep_id, copies, keep_file``."""
    state = spark.read.format("statestore").load(state_dir)
    values = [F.col(f"value.`{name}`") for name in state.schema["value"].dataType.names]
    return state.select(F.col("key.digest").alias("digest"), values[0].alias("keep_id"),
                        values[1].alias("copies"), values[2].alias("keep_file"))


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                 files_per_batch: int = 1000) -> DataFrame:
    """Group documents with identical texts; the largest ``doc_id`` stays.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    text is an empty one; a null ``doc_id`` stays only if its text has no other.
    Returns one row per input row, dropped ones too: ``doc_id, keep_id,
    group_size, kept, text_sha256, keep_file``.  Rows that repeat both
    identifier and text are all marked alike.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "exact-copies")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.input_file_name().alias("file"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    records = texts.select("digest", "doc_id", "file", sha256(F.col("text")).alias("text_sha256"))
    records.write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    if records.isEmpty():
        return _rows(records.withColumns({"keep_id": F.col("doc_id"), "copies": F.lit(0).cast("long"),
                                          "keep_file": F.col("file")}))
    take_in(spark, f"{work}/records", f"{work}/state", files_per_batch)
    known_texts(spark, f"{work}/state").write.parquet(f"{work}/known")
    known = spark.read.parquet(f"{work}/known")

    # A short hash stands for the digest here; a text too many does no harm.
    def mark(digest: str) -> Column:
        return F.xxhash64(digest).alias("mark")

    (rows_with(texts.select("digest", "text", mark("digest")), known.where("copies > 1").select(mark("digest")), f"{work}/repeated")
     .select("digest", "text").write.parquet(f"{work}/hits"))
    # Every task first drops the equal texts it reads, so many copies of one text
    # never meet in one place.
    (spark.read.parquet(f"{work}/hits").distinct().groupBy("digest").count().where("count > 1").select("digest")
     .write.parquet(f"{work}/clashes"))
    clashes = spark.read.parquet(f"{work}/clashes")
    if clashes.isEmpty():
        return _rows(records.join(known, "digest"))
    # Different texts share these digests: group their documents by whole text.
    told_apart = (texts.join(clashes, "digest").groupBy("digest", "text")
                  .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"),
                       F.max_by("file", "doc_id").alias("keep_file")))
    clashing = (texts.join(told_apart, ["digest", "text"])
                .withColumn("text_sha256", sha256(F.col("text"))))
    return _rows(records.join(clashes, "digest", "left_anti").join(known, "digest")).unionByName(_rows(clashing))


def _rows(found: DataFrame) -> DataFrame:
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "keep_file")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text."""
    def key(text: Column) -> dict[str, Column]:
        return {"_kept_id": F.coalesce("doc_id", F.lit(-2**63)), "_kept_text": text}
    kept = exact_copies(docs).where("kept").select(*(c.alias(n) for n, c in key(F.col("text_sha256")).items()))
    keyed = docs.withColumns(key(sha256(F.coalesce("text", F.lit("")))))
    keys = list(kept.columns)
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among the ``documents`` table, one row per document."""
    return exact_copies(spark.read.parquet(table_path(data_dir, "documents")))
