"""Round trips: tables written in their raw delivery formats read back equal."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater import sources
from tidewater.operators.views import sql_over_view
from tidewater.sources.schemas import EVENT_CODES, FULL_NEWS_EVENTS, INVOICE_LINES, NEWS_EVENTS, POSTS


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_news_export_round_trip(spark, small_dir, tmp_path):
    events = sources.read_table(spark, small_dir, "news_events")
    out = str(tmp_path / "events_tsv")
    events.write.csv(out, sep="\t", header=True, nullValue="", emptyValue="", quote="")
    back = sources.read_news_event_export(spark, out)
    assert back.schema == NEWS_EVENTS
    # empty strings are indistinguishable from nulls in the export format
    normalised = events.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                if c != "event_id" else F.col(c) for c in events.columns])
    _same(back, normalised)


def test_code_dictionary_keeps_leading_zeros(spark, tmp_path):
    path = tmp_path / "codes.tsv"
    path.write_text("code\tdescription\n010\tten, padded\n10\tten\n0999\tunknown \n")
    got = {tuple(r) for r in sources.read_code_dictionary(spark, str(path)).collect()}
    assert got == {("010", "ten, padded"), ("10", "ten"), ("0999", "unknown ")}
    assert sources.read_code_dictionary(spark, str(path)).schema == EVENT_CODES


def test_invoice_csv_round_trip(spark, small_dir, tmp_path):
    lines = sources.read_table(spark, small_dir, "invoice_lines")
    out = str(tmp_path / "invoices")
    lines.write.csv(out, header=True)
    back = sources.read_invoice_csv(spark, out)
    normalised = lines.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                               if t == "string" else F.col(c) for c, t in lines.dtypes])
    _same(back, normalised)


def test_inferred_csv_types(spark, small_dir, tmp_path):
    patients = sources.read_table(spark, small_dir, "patients").drop("patient_id")
    out = str(tmp_path / "patients")
    patients.coalesce(1).write.csv(out, header=True)
    back = sources.read_csv_inferred(spark, out)
    assert dict(back.dtypes) == dict(patients.dtypes)
    declared = sources.read_patients_csv(spark, out)
    _same(declared.drop("patient_id"), patients)
    assert declared.select("patient_id").distinct().count() == patients.distinct().count()


def test_json_posts_round_trip(spark, small_dir, tmp_path):
    posts = sources.read_table(spark, small_dir, "posts")
    out = str(tmp_path / "posts_json")
    posts.write.json(out)
    _same(sources.read_json_documents(spark, out, POSTS), posts)
    inferred = sources.read_json_documents(spark, out)
    assert "object" in inferred.columns and "actor" in inferred.columns


def test_json_nested_folders(spark, tmp_path):
    for i in range(2):
        d = tmp_path / "archive" / f"run{i}"
        os.makedirs(d)
        (d / "part.json").write_text('{"text": "t%d"}\n' % i)
    df = sources.read_json_documents(spark, str(tmp_path / "archive"), recursive=True)
    assert sorted(r.text for r in df.collect()) == ["t0", "t1"]


def test_rating_and_title_lines(spark, tmp_path):
    path = tmp_path / "ratings.dat"
    # made-up rating lines; the fifth field is a free-text title with colons
    path.write_text("7::9::4::100::A: B\n0::1::0::5\n")
    got = sorted(tuple(r) for r in sources.read_ratings_text(spark, str(path)).collect())
    assert got == [(0, 1, 0.0, 5), (7, 9, 4.0, 100)]
    bad = tmp_path / "bad.dat"
    bad.write_text("1::x::3::4\n5::6\n")
    lenient = sorted(map(tuple, sources.read_ratings_text(spark, str(bad), strict=False).collect()),
                     key=repr)
    assert lenient == sorted([(1, None, 3.0, 4), (5, 6, None, None)], key=repr)
    with pytest.raises(Exception):
        sources.read_ratings_text(spark, str(bad)).collect()
    titles = tmp_path / "movies.dat"
    titles.write_text("5::The Paper Orchard (2031)::Drama\n8::Low Tide: Return (2032)::Action|Drama\n")
    got = sorted(tuple(r) for r in sources.read_titles_text(spark, str(titles)).collect())
    assert got == [(5, "The Paper Orchard (2031)"), (8, "Low Tide: Return (2032)")]


def test_text_lines(spark, small_dir, tmp_path):
    lines = sources.read_table(spark, small_dir, "text_lines").where(~F.col("value").contains("\n"))
    out = str(tmp_path / "text")
    lines.select("value").write.text(out)
    _same(sources.read_text_lines(spark, out), lines.select("value"))


def test_sql_over_view_uses_parameters(spark, small_dir):
    posts = sources.read_table(spark, small_dir, "posts")
    got = sql_over_view(posts, "posts_view",
                        "SELECT count(*) AS n FROM posts_view WHERE actor.display_name = :author",
                        author="Tessaly Brunvik").collect()[0].n
    want = posts.where(F.col("actor.display_name") == "Tessaly Brunvik").count()
    assert got == want


def test_news_export_without_header_is_permissive(spark, tmp_path):
    path = tmp_path / "events.tsv"
    full = "\t".join(["1", "20300101"] + [""] * 9 + ["010"] + [""] * 12)
    short = "2\t20300102"
    extra = full.replace("1\t20300101", "3\t20300103", 1) + "\tsurplus"
    path.write_text("\n".join([full, short, extra]) + "\n")
    rows = {r.event_id: r for r in sources.read_news_event_export(spark, str(path), header=False).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].event_code == "010" and rows[1].actor_code is None
    assert rows[2].day == "20300102" and rows[2].event_code is None
    assert rows[3].event_code == "010"


def test_full_news_export_and_malformed_records(spark, tmp_path):
    path = tmp_path / "full.tsv"
    # made-up export lines of 58 numbered fields; the second one is cut short
    path.write_text("\t".join(str(i) for i in range(1, 59)) + '\n7\t"day\n')
    rows = {r.event_id: r for r in sources.read_news_event_export(
        spark, str(path), header=False, schema=FULL_NEWS_EVENTS, malformed="line").collect()}
    assert (rows[1].event_code, rows[1].actor2_code, rows[1].date_added, rows[1].source_url) == ("27", "16", "57", "58")
    assert rows[1].line is None and rows[7].line == '7\t"day' and rows[7].day == '"day'


def test_standard_quoting_in_invoice_files(spark, tmp_path):
    path = tmp_path / "lines.csv"
    # made-up invoice line whose description holds quote marks and a comma
    path.write_text(",".join(INVOICE_LINES.fieldNames()) + '\n700001,33333,"TIN ""XL"", BLUE",4,1/2/2030 9:05,1.5,9,Norland\n')
    row = sources.read_invoice_csv(spark, str(path)).first()
    assert (row.description, row.quantity, row.country) == ('TIN "XL", BLUE', 4, "Norland")
    codes = tmp_path / "codes.tsv"
    codes.write_text('code\tdescription\n010\t"Open" statement \n')
    assert tuple(sources.read_code_dictionary(spark, str(codes)).first()) == ("010", '"Open" statement ')
