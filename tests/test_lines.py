import pytest

from tests.helpers import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tidewater.operators import keyed, numbers, words
from tidewater.plans import lines

CASES = [
    (lines.word_count_report, lines.WORD_COUNT_SQL),
    (lines.line_token_listing, lines.LINE_TOKENS_SQL),
    (lines.number_token_count_report, lines.NUMBER_TOKEN_COUNTS_SQL),
    (lines.hero_record_listing, lines.PARSE_HERO_RECORDS_SQL),
    (lines.hero_counts_by_id_report, lines.HERO_COUNTS_BY_ID_SQL),
    (lines.hero_totals_by_name_report, lines.HERO_TOTALS_BY_NAME_SQL),
    (lines.number_row_listing, lines.PARSE_NUMBER_ROWS_SQL),
    (lines.number_row_stats_report, lines.NUMBER_ROW_STATS_SQL),
    (lines.number_totals_report, lines.NUMBER_TOTALS_SQL),
    (lines.distinct_number_listing, lines.DISTINCT_NUMBERS_SQL),
    (lines.hero_line_quarantine, lines.HERO_LINE_QUARANTINE_SQL),
    (lines.hero_parse_count_report, lines.HERO_PARSE_COUNTS_SQL),
    (lines.number_line_quarantine, lines.NUMBER_LINE_QUARANTINE_SQL),
    (lines.number_parse_count_report, lines.NUMBER_PARSE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_line_jobs_match_sql(spark, data_dir, job, sql):
    con = duck_connection(data_dir)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_no bigint, value string")


def test_tokens_edge_cases(spark):
    df = _lines(spark, [" a  b  ", "", "  ", None])
    got = sorted(tuple(r) for r in words.line_tokens(df).collect())
    assert got == [(0, 0, ""), (0, 1, "a"), (0, 2, ""), (0, 3, "b"), (1, 0, "")]
    counts = {tuple(r) for r in words.word_count(df).collect()}
    assert counts == {("", 3), ("a", 1), ("b", 1)}


def test_number_parsing_and_stats(spark):
    df = _lines(spark, ["2147483647 1", "-10 0 7", "1 2", "3 x", "3.5", "1  2", "", "   ",
                        "05 5", "99999999999999999999", "3 1 3 2", "4\n"])
    parsed = numbers.parse_number_lines(df)
    valid = {r.line_no: list(r.numbers) for r in parsed.valid.collect()}
    assert valid == {0: [2147483647, 1], 1: [-10, 0, 7], 2: [1, 2], 7: [], 8: [5, 5],
                     10: [3, 1, 3, 2]}
    assert sorted(r.line_no for r in parsed.quarantine.collect()) == [3, 4, 5, 6, 9, 11]
    assert tuple(parsed.counts.collect()[0]) == (6, 6)
    stats = {r.line_no: tuple(r)[1:] for r in numbers.row_stats(parsed.valid).collect()}
    assert stats[0][:4] == (2147483648, 0, 2147483647, 1)
    assert stats[1][:2] == (-3, -10)
    assert stats[7] == (0, 0, None, None, [])
    assert stats[10][4] == [3, 1, 2]
    total = numbers.totals(parsed.valid).collect()[0]
    assert tuple(total) == (2147483648 - 3 + 3 + 10 + 9, -10 + 10, 2147483647, -10)


def test_number_totals_empty_input(spark):
    df = _lines(spark, ["x"])
    got = tuple(numbers.totals(numbers.parse_number_lines(df).valid).collect()[0])
    assert got == (0, 0, None, None)


def test_hero_records(spark):
    # made-up keyed records: a shared name, a repeated id, and malformed lines
    df = _lines(spark, ["a9;Quill;-8", "a9;Moth;200", "", "31;Quill;64", "no fields", "0031;Quill;1",
                        "31;Ember", "31;Ember;1.5", "31;Ember;7 ", "31;Ember;7;spare"])
    parsed = keyed.parse_keyed_records(df)
    assert [r.value for r in parsed.quarantine.orderBy("line_no").collect()] == [
        "", "no fields", "31;Ember", "31;Ember;1.5", "31;Ember;7 "]
    assert {tuple(r) for r in keyed.count_by_id(parsed.valid).collect()} == {("a9", 2), ("31", 2), ("0031", 1)}
    assert {tuple(r) for r in keyed.sum_by_name(parsed.valid).collect()} == {("Quill", 57), ("Moth", 200), ("Ember", 7)}


def test_separator_is_literal(spark):
    valid = keyed.parse_keyed_records(_lines(spark, ["x|Quill|12", "y.Quill.3"]), sep="|").valid
    assert [(r.id, r.name, r.amount) for r in valid.collect()] == [("x", "Quill", 12)]


def test_raw_text_files_parse_without_line_numbers(spark, tmp_path):
    from tidewater.sources import read_text_lines
    path = tmp_path / "records.txt"
    # made-up records in the raw delivery format
    path.write_text("q;Fern;15\nbroken\nr;Fern;-20\n")
    parsed = keyed.parse_keyed_records(read_text_lines(spark, str(path)), line_col=None)
    assert [tuple(r) for r in keyed.sum_by_name(parsed.valid).collect()] == [("Fern", -5)]
    assert [r.value for r in parsed.quarantine.collect()] == ["broken"]
    nums = tmp_path / "numbers.txt"
    nums.write_text("-40\n17 17 25\n")
    rows = numbers.parse_number_lines(read_text_lines(spark, str(nums)), line_col=None).valid
    assert tuple(numbers.totals(rows).collect()[0]) == (19, -15, 25, -40)
    assert sorted(r.value for r in numbers.distinct_values(rows).collect()) == [-40, 17, 25]


def test_catalog_lists_every_job():
    """Every report or listing that only needs a session and a data folder has a name."""
    import importlib
    import inspect
    import pkgutil

    from tidewater import plans
    from tidewater.plans.catalog import JOBS
    assert len(JOBS) == len(set(JOBS.values()))
    modules = [importlib.import_module(f"tidewater.plans.{m.name}") for m in pkgutil.iter_modules(plans.__path__)]
    jobs = {f for m in modules for name, f in inspect.getmembers(m, inspect.isfunction)
            if f.__module__ == m.__name__ and name.endswith(("_report", "_listing"))
            and f.__annotations__["return"] == "DataFrame"}
    assert jobs <= set(JOBS.values())
