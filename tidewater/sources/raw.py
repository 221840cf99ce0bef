"""Readers for the raw formats the same data is delivered in: plain text
lines, tab-separated news exports and code dictionaries, comma-separated
invoice and clinical files, ``::``-separated ratings and catalogues, and JSON
lines (nested posts, archived statuses).

All of them are plain Spark scans; parsing is expressed with built-in column
functions so that it stays in the JVM and pruning still applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources import schemas


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text: ``(value string)``."""
    return spark.read.text(path)


def read_news_event_export(spark: SparkSession, path: str, header: bool = True,
                           schema: T.StructType = schemas.NEWS_EVENTS,
                           malformed: str | None = None) -> DataFrame:
    """Tab-separated news-event export; quote marks are ordinary characters.

    ``schema`` is the layout of the file: the 24 fields of the daily extract, or
    ``schemas.FULL_NEWS_EVENTS`` for full exports of 58.  Empty fields become
    null.  A record with missing or surplus fields does not stop the load;
    ``malformed`` names a column that then holds its whole line, null for others.
    """
    if malformed:
        schema = T.StructType([*schema.fields, T.StructField(malformed, T.StringType())])
    return spark.read.csv(path, sep="\t", header=header, schema=schema, nullValue="", quote="",
                          mode="PERMISSIVE", columnNameOfCorruptRecord=malformed)


def read_code_dictionary(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Tab-separated ``code, description`` dictionary; codes stay text."""
    return spark.read.csv(path, sep="\t", header=header, schema=schemas.EVENT_CODES,
                          nullValue="", quote="")


def read_invoice_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated invoice lines with a header, read with the declared schema."""
    return spark.read.csv(path, header=True, schema=schemas.INVOICE_LINES, escape='"')


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated file with a header; names from the header, types inferred.

    Inference costs an extra pass over the file; prefer a declared schema for
    anything large (``read_patients_csv``).
    """
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def read_patients_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated labelled patient rows with a header, declared types.

    The file carries no patient id, so ``patient_id`` is a hash of the row's
    fields: stable across runs and partitionings, which is what a keyed split
    needs (identical rows share a key and so land in the same part).
    """
    body = T.StructType([f for f in schemas.PATIENTS.fields if f.name != "patient_id"])
    rows = spark.read.csv(path, header=True, schema=body, escape='"')
    return rows.select(F.xxhash64(*body.fieldNames()).alias("patient_id"), *body.fieldNames())


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType | None = None,
                        recursive: bool = False, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines from a file or folder.

    Without ``schema`` the nested schema is inferred, which costs a pass over
    the data; ``sampling_ratio`` below 1 infers from a sample instead (fields
    seen only outside the sample are then dropped).  ``recursive=True`` reads
    nested sub-folders that are not ``key=value`` partition folders; archives
    written by ``tidewater.streaming`` use ``batch_id=N`` folders and read back
    without it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", str(sampling_ratio))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(path)


def _field(parts: Column, i: int, strict: bool) -> Column:
    return parts[i] if strict else F.get(parts, i)


def _cast(text: Column, dtype: str, strict: bool) -> Column:
    return text.cast(dtype) if strict else text.try_cast(dtype)


def read_ratings_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """``user::movie::rating::time`` lines; fields after the fourth are ignored.

    Strict mode fails on a short or non-numeric record (ANSI casts); lenient
    mode turns bad fields into nulls.
    """
    parts = F.split(F.col("value"), "::", -1)
    return read_text_lines(spark, path).select(
        _cast(_field(parts, 0, strict), "bigint", strict).alias("user_id"),
        _cast(_field(parts, 1, strict), "bigint", strict).alias("movie_id"),
        _cast(_field(parts, 2, strict), "float", strict).alias("rating"),
        _cast(_field(parts, 3, strict), "bigint", strict).alias("ts"),
    )


def read_titles_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """``movie::title::genres`` catalogue lines; keeps the id and the title."""
    parts = F.split(F.col("value"), "::", -1)
    return read_text_lines(spark, path).select(
        _cast(_field(parts, 0, strict), "bigint", strict).alias("movie_id"),
        _field(parts, 1, strict).alias("title"),
    )
