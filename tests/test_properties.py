"""Property tests: column expressions against plain-Python statements of the
same rules, on generated lines that include the awkward cases."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.functions.numbers import all_strict_integers
from tidewater.functions.text import char_bigrams, space_tokens
from tidewater.operators import numbers


def py_tokens(line):
    if line is None:
        return None
    trimmed = line.rstrip(" ")
    if trimmed == "" and line != "":
        return []
    return trimmed.split(" ")


def py_valid_numbers(line):
    tokens = py_tokens(line)
    if tokens is None:
        return None
    out = []
    for t in tokens:
        body = t[1:] if t.startswith("-") else t
        if not body or not all("0" <= c <= "9" for c in body):
            return None
        v = int(t)
        if not -(2**63) <= v < 2**63:
            return None
        out.append(v)
    return out


def py_bigrams(text):
    if text is None:
        return None
    if len(text) == 1:
        return [text]
    return [text[i:i + 2] for i in range(len(text) - 1)]


ALPHABET = st.sampled_from([" ", " ", "a", "B", "-", "0", "5", "9", ".", "x", "\n", "\t", "é", "😀", "9" * 20,
                            "\u0301", "\ufe0f", "𝐀", "\r"])
LINES = st.lists(st.one_of(st.none(), st.lists(ALPHABET, max_size=12).map("".join)),
                 min_size=1, max_size=40)

SETTINGS = settings(max_examples=40, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(LINES)
def test_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no bigint, value string")
    got = {r.line_no: r.t for r in df.select("line_no", space_tokens("value").alias("t")).collect()}
    assert got == {i: py_tokens(v) for i, v in enumerate(lines)}


@SETTINGS
@given(LINES)
def test_number_parsing_matches_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no bigint, value string")
    parsed = numbers.parse_number_lines(df)
    got = {r.line_no: list(r.numbers) for r in parsed.valid.collect()}
    want = {i: py_valid_numbers(v) for i, v in enumerate(lines) if py_valid_numbers(v) is not None}
    assert got == want
    assert parsed.quarantine.count() + len(got) == len(lines)


@SETTINGS
@given(LINES)
def test_bigrams_match_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id bigint, text string")
    got = {r.id: r.g for r in df.select("id", char_bigrams("text").alias("g")).collect()}
    assert got == {i: py_bigrams(v) for i, v in enumerate(lines)}


def test_all_strict_integers_rejects_overflow_and_signs(spark):
    df = spark.createDataFrame([(["9223372036854775807"],), (["9223372036854775808"],), (["+1"],),
                                (["-0"],), ([],), ([""],)], "t array<string>")
    got = [r.ok for r in df.select(all_strict_integers("t").alias("ok")).collect()]
    assert got == [True, False, False, True, True, False]


def _is_tag_char(ch):
    import unicodedata
    return ch == "_" or unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd"


def _is_handle_char(ch):
    return ch == "_" or ("a" <= ch <= "z") or ("A" <= ch <= "Z") or ("0" <= ch <= "9")


def py_marked(text, mark, inside):
    """Scan code point by code point: ``mark`` not preceded by an ``inside``
    character, then the longest run of ``inside`` characters (at least one)."""
    out, i = [], 0
    while i < len(text):
        if text[i] == mark and (i == 0 or not inside(text[i - 1])):
            j = i + 1
            while j < len(text) and inside(text[j]):
                j += 1
            if j > i + 1:
                out.append(text[i + 1:j].lower())
            i = j if j > i + 1 else i + 1
        else:
            i += 1
    return out


BODY_CHARS = st.sampled_from(["#", "@", "a", "Z", "_", "1", " ", ".", "é", "Ж", "か", "𝐀", "٣", "²",
                              "́", "😀", "C", "x"])
BODIES = st.lists(st.lists(BODY_CHARS, max_size=14).map("".join), min_size=1, max_size=30)


@SETTINGS
@given(BODIES)
def test_hashtags_and_mentions_match_a_scanner(spark, bodies):
    from tidewater.functions.text import hashtags, mentions
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id bigint, body string")
    got = {r.id: (r.t, r.m) for r in df.select("id", hashtags("body").alias("t"),
                                                mentions("body").alias("m")).collect()}
    want = {i: (py_marked(b, "#", _is_tag_char), py_marked(b, "@", _is_handle_char))
            for i, b in enumerate(bodies)}
    assert got == want


def test_letter_outside_the_basic_plane_blocks_a_tag(spark):
    from tidewater.functions.text import hashtags, mentions
    df = spark.createDataFrame([("𝐀#a 😀#b 𝐀@c",)], "body string")
    row = df.select(hashtags("body").alias("t"), mentions("body").alias("m")).collect()[0]
    assert row.t == ["b"] and row.m == ["c"]


def py_hero(line):
    if line is None:
        return None
    fields = line.split(";")
    if len(fields) < 3:
        return None
    body = fields[2][1:] if fields[2].startswith("-") else fields[2]
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    amount = int(fields[2])
    if not -(2**63) <= amount < 2**63:
        return None
    return (fields[0], fields[1], amount)


HERO_PARTS = st.sampled_from(["1", "12", "012", "-5", " 3", "x", "", "Iron Man", "9" * 20, ";", ";;", "\n"])
HERO_LINES = st.lists(st.one_of(st.none(), st.lists(HERO_PARTS, max_size=7).map("".join)),
                      min_size=1, max_size=40)


@SETTINGS
@given(HERO_LINES)
def test_keyed_record_parsing_matches_python(spark, lines):
    from tidewater.operators import keyed
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no bigint, value string")
    parsed = keyed.parse_keyed_records(df)
    got = {r.line_no: (r.id, r.name, r.amount) for r in parsed.valid.collect()}
    want = {i: py_hero(v) for i, v in enumerate(lines) if py_hero(v) is not None}
    assert got == want
    assert parsed.quarantine.count() + len(got) == len(lines)
