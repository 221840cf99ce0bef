"""Delimited keyed records (``id;name;amount`` lines): parsing with a
quarantine for invalid lines, counts per id and sums per name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import is_strict_integer


@dataclass
class ParsedLines:
    """Outcome of parsing raw lines: typed rows, the lines set aside, and the
    counts of both (one row ``(valid, invalid)``)."""

    valid: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def _counts(flagged: DataFrame) -> DataFrame:
    return flagged.agg(F.count_if(F.col("_ok")).alias("valid"),
                       F.count_if(~F.col("_ok")).alias("invalid"))


def _keys(line_col: str | None) -> list[str]:
    return [line_col] if line_col else []


def parse_keyed_records(lines: DataFrame, sep: str = ";", line_col: str | None = "line_no",
                        text_col: str = "value") -> ParsedLines:
    """Split ``id;name;amount`` lines into typed rows.

    A line is valid when it has at least three fields and the third is '-'?
    digits fitting 64 bits with no spaces; fields after the third are ignored.
    ``sep`` is taken literally.  ``id`` stays a string ('012' and '12' differ) and nothing is trimmed.
    ``line_col=None`` parses raw text files read without line numbers.
    """
    parts = F.split(F.col(text_col), f"\\Q{sep}\\E", -1)
    amount = F.get(parts, 2)
    keys = _keys(line_col)
    flagged = lines.select(
        *keys, text_col,
        F.get(parts, 0).alias("id"), F.get(parts, 1).alias("name"),
        amount.try_cast("bigint").alias("amount"),
        (F.coalesce(F.size(parts) >= 3, F.lit(False))
         & F.coalesce(is_strict_integer(amount), F.lit(False))).alias("_ok"),
    )
    valid = flagged.where("_ok").select(*keys, "id", "name", "amount")
    quarantine = flagged.where(~F.col("_ok")).select(*keys, text_col)
    return ParsedLines(valid, quarantine, _counts(flagged))


def scan_keyed_records(spark: SparkSession, path: str, sep: str = ";") -> ParsedLines:
    """Read a raw ``id;name;amount`` text file and parse it (no line numbers)."""
    return parse_keyed_records(spark.read.text(path), sep, line_col=None)


def count_by_id(records: DataFrame) -> DataFrame:
    """Valid records per id (the first field): ``(id, n)``."""
    return records.groupBy("id").agg(F.count(F.lit(1)).alias("n"))


def sum_by_name(records: DataFrame) -> DataFrame:
    """64-bit sum of ``amount`` per name (the second field): ``(name, total)``."""
    return records.groupBy("name").agg(F.sum("amount").alias("total"))
