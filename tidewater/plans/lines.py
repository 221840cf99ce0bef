"""Jobs over raw line tables: free text (``text_lines``), space-separated
integers (``number_lines``) and ``;``-separated keyed records (``hero_lines``).

Every table has ``(line_no, value)``; parsing happens in Spark with built-in
expressions, and invalid lines are set aside rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import keyed, numbers, words
from tidewater.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Tokens of a line: trailing spaces removed, split on single spaces; a
# non-empty line of only spaces has no tokens.
_TOKENS_SQL = """CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END"""


def word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated word over all text lines."""
    return words.word_count(_lines(spark, data_dir, "text_lines"))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest({_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""


def line_token_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text line exploded into its ordered tokens."""
    return words.line_tokens(_lines(spark, data_dir, "text_lines"))


LINE_TOKENS_SQL = f"""
WITH t AS (SELECT line_no, {_TOKENS_SQL} AS tokens FROM text_lines)
SELECT line_no, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS token
FROM t, range(1, len(tokens) + 1) r(i)
"""


def number_token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count run over the raw number lines, each number token a word."""
    return words.word_count(_lines(spark, data_dir, "number_lines"))


NUMBER_TOKEN_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest({_TOKENS_SQL}) AS word FROM number_lines)
GROUP BY word
"""


def parsed_hero_records(spark: SparkSession, data_dir: str) -> keyed.ParsedLines:
    """Hero lines parsed into typed rows, the quarantine and the counts of both."""
    return keyed.parse_keyed_records(_lines(spark, data_dir, "hero_lines"), sep=";")


def hero_record_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid hero records ``(line_no, id, name, amount)``."""
    return parsed_hero_records(spark, data_dir).valid


_HERO_SQL = """
WITH p AS (SELECT line_no, string_split(value, ';') AS f FROM hero_lines),
heroes AS (
  SELECT line_no, f[1] AS id, f[2] AS name, TRY_CAST(f[3] AS BIGINT) AS amount FROM p
  WHERE len(f) >= 3 AND regexp_full_match(f[3], '-?[0-9]+')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
"""
PARSE_HERO_RECORDS_SQL = _HERO_SQL + "SELECT line_no, id, name, amount FROM heroes"


def hero_counts_by_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid records per hero id."""
    return keyed.count_by_id(hero_record_listing(spark, data_dir))


HERO_COUNTS_BY_ID_SQL = _HERO_SQL + "SELECT id, count(*) AS n FROM heroes GROUP BY id"


def hero_totals_by_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of amounts per hero name."""
    return keyed.sum_by_name(hero_record_listing(spark, data_dir))


HERO_TOTALS_BY_NAME_SQL = _HERO_SQL + (
    "SELECT name, CAST(sum(amount) AS BIGINT) AS total FROM heroes GROUP BY name")


def hero_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hero lines that failed to parse, ``(line_no, value)``, for inspection."""
    return parsed_hero_records(spark, data_dir).quarantine


HERO_LINE_QUARANTINE_SQL = _HERO_SQL + """
SELECT line_no, value FROM hero_lines WHERE line_no NOT IN (SELECT line_no FROM heroes)
"""


def hero_parse_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of valid and invalid hero lines."""
    return parsed_hero_records(spark, data_dir).counts


HERO_PARSE_COUNTS_SQL = _HERO_SQL + """
SELECT (SELECT count(*) FROM heroes) AS valid,
       (SELECT count(*) FROM hero_lines) - (SELECT count(*) FROM heroes) AS invalid
"""


def parsed_number_lines(spark: SparkSession, data_dir: str) -> keyed.ParsedLines:
    """Number lines parsed into integer lists, the quarantine and the counts."""
    return numbers.parse_number_lines(_lines(spark, data_dir, "number_lines"))


def number_row_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid number lines as ``(line_no, numbers)``."""
    return parsed_number_lines(spark, data_dir).valid


_NUMBERS_SQL = f"""
WITH t AS (SELECT line_no, {_TOKENS_SQL} AS tokens FROM number_lines WHERE value IS NOT NULL),
v AS (
  SELECT line_no, list_transform(tokens, lambda x: TRY_CAST(x AS BIGINT)) AS numbers FROM t
  WHERE len(list_filter(tokens, lambda x: NOT coalesce(regexp_full_match(x, '-?[0-9]+')
                        AND TRY_CAST(x AS BIGINT) IS NOT NULL, false))) = 0)
"""
PARSE_NUMBER_ROWS_SQL = _NUMBERS_SQL + "SELECT line_no, numbers FROM v"


def number_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number lines that failed to parse, ``(line_no, value)``, for inspection."""
    return parsed_number_lines(spark, data_dir).quarantine


NUMBER_LINE_QUARANTINE_SQL = _NUMBERS_SQL + """
SELECT line_no, value FROM number_lines WHERE line_no NOT IN (SELECT line_no FROM v)
"""


def number_parse_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of valid and invalid number lines."""
    return parsed_number_lines(spark, data_dir).counts


NUMBER_PARSE_COUNTS_SQL = _NUMBERS_SQL + """
SELECT (SELECT count(*) FROM v) AS valid,
       (SELECT count(*) FROM number_lines) - (SELECT count(*) FROM v) AS invalid
"""


def number_row_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line sum, sum of multiples of five, max, min and distinct values."""
    return numbers.row_stats(number_row_listing(spark, data_dir))


NUMBER_ROW_STATS_SQL = _NUMBERS_SQL + """
SELECT line_no,
  CAST(coalesce(list_sum(numbers), 0) AS BIGINT) AS row_sum,
  CAST(coalesce(list_sum(list_filter(numbers, lambda x: x % 5 = 0)), 0) AS BIGINT) AS row_sum_multiples,
  list_max(numbers) AS row_max, list_min(numbers) AS row_min,
  list_filter(numbers, lambda x, i: list_position(numbers, x) = i) AS row_distinct
FROM v
"""


def number_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global sum, sum of multiples of five, max and min of all numbers."""
    return numbers.totals(number_row_listing(spark, data_dir))


NUMBER_TOTALS_SQL = _NUMBERS_SQL + """
SELECT CAST(coalesce(sum(x), 0) AS BIGINT) AS total,
       CAST(coalesce(sum(x) FILTER (WHERE x % 5 = 0), 0) AS BIGINT) AS total_multiples,
       max(x) AS max_value, min(x) AS min_value
FROM (SELECT unnest(numbers) AS x FROM v)
"""


def distinct_number_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct integers across all valid number lines."""
    return numbers.distinct_values(number_row_listing(spark, data_dir))


DISTINCT_NUMBERS_SQL = _NUMBERS_SQL + "SELECT DISTINCT unnest(numbers) AS value FROM v"
