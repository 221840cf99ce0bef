"""Find credentials in texts.

Three fixed patterns find keys in known forms.  Any other long string of
credential characters is searched with a sliding window: a window whose
characters are spread more evenly than words, names or numbers are (Shannon
entropy above the limit of the window's character class) is marked, unless most
of it are parts that an allow-list calls harmless.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import table_path

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_NAMES = ("passw", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")
BASE_KINDS = KINDS[:3]

WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)

#: Least bits per character of a window, by the class of the window.  Of windows
#: drawn at random from the smallest alphabet of a class, 1 in 200 is below: 16
#: hexadecimal digits, the 32 signs of base32 for letters of one case, 52 letters
#: of both cases, 62 letters and digits.
ENTROPY_LIMITS = {"hex": 2.82, "lower": 3.28, "upper": 3.28, "letters": 3.52, "mixed": 3.58}

#: Forms of parts between separators that are evenly spread but no secrets.
ALLOWED = (
    r"[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}",  # UUIDs
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYz?EXAMPLEKEY",  # the sample key of many manuals
    r"[0-9=_/+-]+([eETZ][0-9=_/+-]*){0,2}",  # numbers, dates, times and rules
    r"[A-Za-z][a-z]*([A-Z][a-z]{2,})*[0-9]{0,4}",  # words, also joined as in names in code
    r"[A-Z]{1,15}[0-9]{0,4}",
    r"[A-Za-z0-9]*(EXAMPLE|example|placeholder|xxxx)[A-Za-z0-9]*",
)

#: Shorter allowed parts may as well belong to the key they are joined to.
_SURE_PART = 4


def character_class(string: str) -> str | None:
    """The key of ``ENTROPY_LIMITS`` for a window; None for one without letters or
    with small letters alone, which is a number or a word."""
    digits = any(c.isdigit() for c in string)
    if digits and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", string):
        return None if string.isdigit() else "hex"
    if string.islower():
        return "lower" if digits else None
    if string.isupper():
        return "upper"
    return ("mixed" if digits else "letters") if any(c.isalpha() for c in string) else None


def harmless_parts(string: str, allowed: re.Pattern | None) -> bytearray:
    """For every character 0, or 1 in an allowed part between separators, or 2 in
    one that is long enough to be no piece of a key.  Separators around it count
    as part of it."""
    marks = bytearray(len(string))
    if allowed is None:
        return marks
    for m in re.finditer(rf"(?<![A-Za-z0-9])(?:{allowed.pattern})(?![A-Za-z0-9])", string, allowed.flags):
        start, end = m.span()
        if start == end:
            continue
        mark = 2 if end - start >= _SURE_PART else 1
        while start and not string[start - 1].isalnum() and marks[start - 1] < mark:
            start -= 1
        while end < len(string) and not string[end].isalnum():
            end += 1
        marks[start:end] = bytes([mark]) * (end - start)
    return marks


def even_windows(string: str, harmless: bytearray, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Stretches of ``string`` covered by windows that reach the limit of their
    class and are harmless in half of their characters at most.  The counts move
    along with the window, one step a character."""
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 2)]  # the new character comes before the old one goes
    lowest = min(ENTROPY_LIMITS.values())
    counts: Counter[str] = Counter()
    total, marked, begin, end = 0.0, 0, None, 0
    for i, new in enumerate(string):
        total += weight[counts[new] + 1] - weight[counts[new]]
        counts[new] += 1
        marked += harmless[i] > 0
        first = i - window + 1
        if first > 0:
            old = string[first - 1]
            total += weight[counts[old] - 1] - weight[counts[old]]
            counts[old] -= 1
            marked -= harmless[first - 1] > 0
        if first < 0 or 2 * marked > window:
            continue
        entropy = math.log2(window) - total / window
        if entropy < lowest or entropy < ENTROPY_LIMITS.get(character_class(string[first: i + 1]), math.inf):
            continue
        if begin is not None and first > end:
            yield begin, end
            begin = None
        begin = first if begin is None else begin
        end = i + 1
    if begin is not None:
        yield begin, end


def without_harmless_ends(string: str, harmless: bytearray, start: int, end: int) -> tuple[int, int]:
    """The stretch without words next to a key that fills a window by itself.  A
    key that holds separators keeps them, as its own parts can look like words."""
    first, last = start, end
    while first < end and harmless[first] == 2:
        first += 1
    while last > first and harmless[last - 1] == 2:
        last -= 1
    if last - first >= WINDOW:
        start = first if string[first: first + WINDOW].isalnum() else start
        end = last if string[last - WINDOW: last].isalnum() else end
    return start, end


def blank_out(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with spaces for the given spans and for the separator that joins
    each to its neighbour."""
    pieces, last = [], 0
    for start, end in sorted((start, end) for _, start, end in spans):
        start -= start > last and text[start - 1] in "+/_=-"
        end += end < len(text) and text[end] in "+/_=-"
        if end > last:
            start = max(start, last)
            pieces += text[last:start], " " * (end - start)
            last = end
    return "".join([*pieces, text[last:]])


def find_secrets(text: str | None, allowed: re.Pattern | None = None) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by start and then kind."""
    if not text:
        return []
    spans = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(blank_out(text, spans)):
        harmless = harmless_parts(m[0], allowed)
        for stretch in even_windows(m[0], harmless):
            start, end = without_harmless_ends(m[0], harmless, *stretch)
            spans.append(("entropy", m.start() + start, m.start() + end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Secrets in every document: ``doc_id`` and ``secrets``, a list of ``kind,
    start, end`` (code points, end exclusive), empty for a null or clean text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and every
    row, repeated or not, gets one result row.  The fixed patterns always count,
    and even windows are searched in what they leave of a string.  A part between
    separators that matches one of the ``allowed`` patterns as a whole is harmless;
    what it is joined to is still searched.
    """
    pattern = "|".join(f"(?:{p})" for p in allowed)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        harmless = re.compile(pattern) if pattern else None
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text.as_py(), harmless)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, all spans, and a digest of the fixed-pattern spans by
    which two runs can be compared; one row per document."""
    found = secret_spans(docs)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table, one row per document."""
    return secret_report(spark.read.parquet(table_path(data_dir, "documents")))
