"""Word statistics over raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import space_tokens


def line_tokens(lines: DataFrame, line_col: str = "line_no", text_col: str = "value") -> DataFrame:
    """One row per space-separated token: ``(line_no, pos, token)``, pos 0-based."""
    return lines.select(line_col, F.posexplode(space_tokens(text_col)).alias("pos", "token"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of each exact token over all lines: ``(word, n)``.

    Case and punctuation are kept and the empty token counts as a word.  The
    count is a partial-then-final aggregate, so frequent words collapse within
    each task before the shuffle.
    """
    return (lines.select(F.explode(space_tokens(text_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
