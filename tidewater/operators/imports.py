"""Import raw news exports into one clean event table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_work_dir
from tidewater.sources.raw import read_text_lines
from tidewater.sources.schemas import FULL_NEWS_EVENTS, NEWS_EVENTS

_log = logging.getLogger(__name__)

#: Names in full exports of the fields that the event table calls otherwise.
_EXPORT_NAMES = {"actor_code": "actor1_code", "actor_name": "actor1_name", "actor_country": "actor1_country"}


@dataclass
class ExportImport:
    """``events``: each event once.  ``malformed``: the full text of lines set
    aside, as ``(value)``.  ``counts``: one row ``(valid, malformed)`` of lines."""

    events: DataFrame
    malformed: DataFrame
    counts: DataFrame


def import_news_exports(spark: SparkSession, path: str) -> ExportImport:
    """Read tab-separated full exports without a header from ``path``.

    A line is valid if it has exactly the 58 declared fields and starts with a
    64-bit whole number.  Quote marks and backslashes are ordinary characters,
    outer spaces stay and empty fields are null.  The export is read once: valid
    and malformed lines are counted while they are written to the work folder.
    """
    names = FULL_NEWS_EVENTS.fieldNames()
    fields = F.split("value", "\t", -1)
    number = F.when(fields[0].rlike(r"\A[+-]?[0-9]+\z"), fields[0].try_cast("bigint"))
    valid = (F.size(fields) == len(names)) & number.isNotNull()
    columns = [F.nullif(F.get(fields, F.lit(names.index(_EXPORT_NAMES.get(c, c)))), F.lit("")).alias(c)
               for c in NEWS_EVENTS.fieldNames()[1:]]
    seen, work = Observation(), new_work_dir(spark, "news-import")
    (read_text_lines(spark, path).withColumn("valid", F.coalesce(valid, F.lit(False)))
     .observe(seen, F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("malformed"))
     .select("valid", F.when(~F.col("valid"), F.col("value")).alias("value"), number.alias("event_id"), *columns)
     .write.partitionBy("valid").parquet(f"{work}/lines"))
    counts = seen.get
    _log.info("news export %s: %s", path, counts)
    lines = spark.read.schema("value string, valid boolean, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in NEWS_EVENTS.fields)).parquet(f"{work}/lines")
    return ExportImport(
        events=lines.where("valid").select(*NEWS_EVENTS.fieldNames()).dropDuplicates(["event_id"]),
        malformed=lines.where("not valid").select("value"),
        counts=spark.range(1).select(F.lit(counts["valid"]).alias("valid"), F.lit(counts["malformed"]).alias("malformed")))
