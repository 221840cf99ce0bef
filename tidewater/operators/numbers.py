"""Integer lists parsed from raw lines: per-list and global statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import numbers as fn
from tidewater.functions.text import space_tokens
from tidewater.operators.keyed import ParsedLines, _counts, _keys


def parse_number_lines(lines: DataFrame, line_col: str | None = "line_no",
                       text_col: str = "value") -> ParsedLines:
    """Parse space-separated integer lines into ``(line_no, numbers array<bigint>)``.

    Tokens come from the right-trimmed line split on single spaces; a line is
    valid when every token is '-'? digits fitting 64 bits, so an empty token
    (double space, empty line) makes it invalid.  A line of only spaces is a
    valid empty list.  Invalid and null lines go to the quarantine.
    """
    tokens = space_tokens(text_col)
    keys = _keys(line_col)
    flagged = lines.select(
        *keys, text_col,
        F.transform(tokens, lambda t: t.try_cast("bigint")).alias("numbers"),
        F.coalesce(fn.all_strict_integers(tokens), F.lit(False)).alias("_ok"),
    )
    valid = flagged.where("_ok").select(*keys, "numbers")
    quarantine = flagged.where(~F.col("_ok")).select(*keys, text_col)
    return ParsedLines(valid, quarantine, _counts(flagged))


def scan_number_rows(spark: SparkSession, path: str) -> ParsedLines:
    """Read a raw file of space-separated integers and parse it (no line numbers)."""
    return parse_number_lines(spark.read.text(path), line_col=None)


def row_stats(rows: DataFrame, divisor: int = 5, line_col: str | None = "line_no") -> DataFrame:
    """Per-list sum, sum of multiples of ``divisor``, max, min and distinct values,
    all computed in one projection (one scan serves all five)."""
    nums = F.col("numbers")
    return rows.select(
        *_keys(line_col),
        fn.list_sum(nums).alias("row_sum"),
        fn.list_sum_multiples(nums, divisor).alias("row_sum_multiples"),
        fn.list_max(nums).alias("row_max"),
        fn.list_min(nums).alias("row_min"),
        fn.list_distinct(nums).alias("row_distinct"),
    )


def totals(rows: DataFrame, divisor: int = 5) -> DataFrame:
    """Global sum, sum of multiples, max and min over every number, one row.

    Each list is reduced in place first, so the global aggregate sees one row
    per line instead of one per number.
    """
    per_row = row_stats(rows, divisor, line_col=None)
    return per_row.agg(
        F.coalesce(F.sum("row_sum"), F.lit(0).cast("bigint")).alias("total"),
        F.coalesce(F.sum("row_sum_multiples"), F.lit(0).cast("bigint")).alias("total_multiples"),
        F.max("row_max").alias("max_value"),
        F.min("row_min").alias("min_value"),
    )


def distinct_values(rows: DataFrame) -> DataFrame:
    """Distinct integers across all lists: ``(value)``."""
    return rows.select(F.explode("numbers").alias("value")).distinct()
