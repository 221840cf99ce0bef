"""Periodic runs against a search of every period at every place."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import periodic


def all_runs(words):
    """Runs by definition: for every period, longest stretches without a smaller period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start: start + length]
            if length >= max(6, 4 * period) and not any(run[k:] == run[:-k] for k in range(1, period)):
                found.append((start, length, period))
            start = max(end, start) + 1
    return sorted(found)


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_words(rng, at_most=150):
    words = []
    while len(words) < rng.randrange(at_most):
        phrase = [f"w{rng.randrange(rng.choice([1, 2, 3, 9]))}" for _ in range(rng.randrange(1, 12))]
        words += phrase * rng.randrange(1, 9)
    return words


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(4)
    texts = {i: repetitive_words(rng) for i in range(300)}
    df = spark.createDataFrame([(i, rng.choice([" ", "\n", " \t "]).join(w)) for i, w in texts.items()], "doc_id long, text string")
    rows = periodic.collapse_runs(df).collect()
    assert len(rows) == len(texts) and sum(len(r.runs) for r in rows) > 300
    for row in rows:
        expected = all_runs(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == collapsed(texts[row.doc_id], expected)


def test_runs_across_tiles(monkeypatch):
    """With short tiles, pieces of one run come from several of them and touch."""
    monkeypatch.setattr(periodic, "FIRST_OCTAVES", 1)
    monkeypatch.setattr(periodic, "OCTAVES_UP", 1)
    rng, pieces = random.Random(5), 0
    for _ in range(200):
        words = repetitive_words(rng, 400)
        hashes = np.array([int(w[1:]) * 7919 + 1 for w in words], np.uint64)
        found = periodic.text_stretches(hashes, np.array([0, len(words)]))
        pieces += len(found)
        merged = {}
        for _, period, start, end in sorted(map(tuple, found.tolist())):
            stretches = merged.setdefault(period, [])
            if stretches and start <= stretches[-1][1]:
                stretches[-1][1] = max(end, stretches[-1][1])
            else:
                stretches.append([start, end])
        runs = sorted((s, e - s + q, q) for q, stretches in merged.items() for s, e in stretches
                      if e - s + q >= max(6, 4 * q))
        assert runs == all_runs(words)
    assert pieces > 200


def test_odd_rows_and_long_texts(spark):
    long = "x " * 300_000 + "end"
    distinct = " ".join(f"w{i}" for i in range(100_000))
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t", "a"), (4, long, "a"), (5, distinct * 4, "a"), (6, "a a a a a a", "a"),
            (6, "a a a a a a", "a"), (6, "b a", None), (None, "no no no no no no no", "a"), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string").withColumn("period", F.lit(1)).withColumn("text_hash", F.lit("x"))
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], len(r.collapsed)) for r in periodic.collapse_runs(df).collect()))
    assert found == sorted([(1, [], 0), (2, [], 0), (3, [], 0), (4, [(0, 300_000, 1)], 5),
                            (5, [], len(distinct * 4)), (6, [(0, 6, 1)], 1), (6, [(0, 6, 1)], 1), (6, [], 3),
                            (0, [(0, 7, 1)], 2), (0, [], 0)])


def test_long_periods(spark):
    phrase = " ".join(f"w{i}" for i in range(20_000))
    row = periodic.collapse_runs(spark.createDataFrame([(1, "start " + " ".join([phrase] * 5))], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 100_000, 20_000)] and row.collapsed == "start " + phrase


@pytest.mark.parametrize("schema", ["doc_id long, text string"])
def test_empty_table(spark, schema):
    assert periodic.collapse_runs(spark.createDataFrame([], schema)).collect() == []
