"""Source distances against a plain computation over every term."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from tidewater.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_divergence(docs, top_terms=200):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        words = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    found = set()
    for lang in holders:
        terms = [t for t, n in holders[lang].items() if n >= 3]

        def shares(count):
            size = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 1) // (size + len(terms)) for t in terms}

        sources = {s: c for (where, s), c in counts.items() if where == lang}
        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source in sources:
            p = own[source]
            parts = {"pair": [(sum((p[t] - own[o][t]) ** 2 // own[o][t] for t in terms), o) for o in sources if o != source],
                     "term": [((p[t] - whole[t]) ** 2 // whole[t], t) for t in terms if sources[source][t] and p[t] > whole[t]]}
            for part, items in parts.items():
                ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))
                found |= {(lang, source, part, item, value, rank + 1) for rank, (value, item) in enumerate(ranked)
                          if part == "pair" or rank < top_terms}
    return found


@pytest.fixture(scope="module")
def documents():
    """Invented texts: sources with words of their own, letters outside ASCII, nulls and sources without terms."""
    rng = random.Random(8)
    docs = [(rng.choice(["en", "de", None]), source, " ".join(
        rng.choice([f"{source}{string.ascii_letters[k]}", string.ascii_letters[k] * 2, "Ünï", "日本", "a1b_C"])
        for k in (int(rng.expovariate(0.1)) % 52 for _ in range(rng.randrange(60)))))
        for source in ("a", "b", "B", "c", None) for _ in range(30)]
    return docs + [("xx", "a", "alone here"), ("xx", "b", None), ("yy", None, ""), (None, None, None), ("en", "silent", "1 2 3")]


@pytest.mark.parametrize("pairs_in_task, entries", [(divergence.BLOCK_PAIRS, divergence.BLOCK_ENTRIES), (5, 40)])
def test_distances_equal_a_plain_computation(spark, documents, monkeypatch, pairs_in_task, entries):
    """Also when terms and sources are dealt to many tasks."""
    monkeypatch.setattr(divergence, "BLOCK_PAIRS", pairs_in_task)
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", entries)
    df = spark.createDataFrame([(*row, "other", 1) for row in documents], "lang string, source string, text string, term string, n int")
    rows = divergence.source_divergence(df, top_terms=20).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    assert {tuple(r) for r in rows} == plain_divergence(documents, 20)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_shares_stay_exact_beyond_64_bits(spark):
    import numpy as np
    many = np.array([10**12, 5], np.int64)
    assert list(divergence._shares(many, np.array([10**13]), 7)) == [1 + 10**9 * (n + 1) // (10**13 + 7) for n in (10**12, 5)]
    share = divergence._share("n", "size", "terms")
    row = spark.sql(f"select {share} as p from values (1000000000000L, 10000000000000L, 7L) as t(n, size, terms)").first()
    assert row.p == 1 + 10**9 * (10**12 + 1) // (10**13 + 7)
