"""Mix sources to target weights by balanced sampling.

Each source gets a share of all words by its weight.  A source that is short of
its share repeats its documents, up to three times; the part of a repetition
that remains is a sample.  The cube method draws it: every document starts with
the same inclusion probability, and probabilities move along directions that
change neither the expected words nor the expected documents of the sample
until they reach 0 or 1.  So a source's mix has its target size whichever
documents are drawn.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_work_dir
from tidewater.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Documents moved in one group; a larger source is split into several, and
#: what each leaves undecided is moved together afterwards.
GROUP_DOCS = 20_000
#: A mix is planned over its list of sources, which has to stay this short.
MAX_SOURCES = 100_000

_EDGE = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float = MAX_REPEATS) -> list[float]:
    """Targets that add up to all sizes, by weight; none is above ``most`` times
    its size, and what is cut off goes to the others by weight."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ -= set(full)
    return targets


def _direction(sizes: list[float]) -> tuple[float, ...]:
    """A change of two or three units' probabilities that keeps the expected
    size and, with three units, the expected number."""
    if len(sizes) == 3:
        a, b, c = sizes
        return (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
    a, b = sizes
    return (b, -a) if a or b else (1.0, -1.0)


def flight(sizes: Iterable[float], chances: Iterable[float], rng: random.Random, land: bool) -> list[float]:
    """Move inclusion probabilities until all but two at most are 0 or 1; with
    ``land``, decide these two as well."""
    sizes, out = list(sizes), list(chances)
    drawn = [i for i, c in enumerate(out) if _EDGE < c < 1 - _EDGE]
    expected = sum(sizes[i] * out[i] for i in drawn)
    pool: list[int] = []
    waiting = iter(drawn)
    while True:
        while len(pool) < 3 and (unit := next(waiting, None)) is not None:
            pool.append(unit)
        if len(pool) < (2 if land else 3):
            break
        move = _direction([sizes[i] for i in pool])
        steps = [((1 - out[i]) / m, out[i] / m) if m > 0 else (-out[i] / m, (out[i] - 1) / m)
                 for i, m in zip(pool, move) if m]
        up, down = min(s[0] for s in steps), min(s[1] for s in steps)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(pool, move):
            out[i] += step * m
        nearest = min((i for i, m in zip(pool, move) if m), key=lambda i: min(out[i], 1 - out[i]))
        out[nearest] = float(round(out[nearest]))
        pool = [i for i in pool if _EDGE < out[i] < 1 - _EDGE]
    out = [float(round(c)) if min(c, 1 - c) <= _EDGE else c for c in out]
    return _landed(sizes, out, drawn, expected) if land else out


def _landed(sizes: list[float], out: list[float], drawn: list[int], expected: float) -> list[float]:
    """Decide the last unit, then turn over single decisions for as long as one
    brings the total size nearer to what was expected, a few at most."""
    for i in drawn:
        out[i] = float(round(out[i]))
    excess = sum(sizes[i] * out[i] for i in drawn) - expected
    for _ in range(8):
        best = min(drawn, key=lambda i: abs(excess + sizes[i] * (1 - 2 * out[i])), default=None)
        if best is None or abs(excess + sizes[best] * (1 - 2 * out[best])) >= abs(excess):
            break
        excess += sizes[best] * (1 - 2 * out[best])
        out[best] = 1 - out[best]
    return out


def _balanced(units: DataFrame, land: bool, seed: int) -> DataFrame:
    """One flight per source and group; the longest documents move first, so
    what stays undecided is short."""
    def move(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        rng = random.Random(f"{seed}-{group['source_no'].iat[0]}-{group['part'].iat[0]}-{land}")
        return group.assign(chance=flight(group["size"], group["chance"], rng, land))

    return units.groupBy("source_no", "part").applyInPandas(move, units.schema)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 7) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` has ``doc_id, text, source``; other columns are ignored.  Sources
    are taken in code-point order, null last, and get the ``weights`` in turn.
    Returns one row per input row: ``doc_id, size, source_size, target, taken,
    copies`` with sizes in words; ``taken`` is ``size`` times ``copies``.  A null
    or empty text has size 0.  Repeated rows are drawn one by one.  The same
    rows and seed give the same mix, however they are partitioned.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "mix")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(f"{work}/sizes")
    sizes = spark.read.parquet(f"{work}/sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
    plan = sorted(totals.limit(MAX_SOURCES + 1).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    if len(plan) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; join small ones first")
    targets = share_out([r["size"] for r in plan], [weights[i % len(weights)] for i in range(len(plan))])
    rows = [(r["source"], i, r["size"], t, min(t / r["size"], float(MAX_REPEATS)) if r["size"] else 0.0,
             -(-r["docs"] // GROUP_DOCS)) for i, (r, t) in enumerate(zip(plan, targets))]
    sources = spark.createDataFrame(rows, "name string, source_no int, source_size long, target double, "
                                          "repeats double, parts long")
    units = (sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["name"]))
             .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"), "size", "source_no", "source_size", "target",
                     F.floor("repeats").cast("int").alias("whole"), (F.col("repeats") % 1).alias("chance"),
                     F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part")))
    # Groups are moved on their own, then what they left undecided, in ever
    # fewer groups, until one group a source is left to land.
    decided, parts, level = [], max((r[5] for r in rows), default=1), 0
    while True:
        land = parts <= 1
        _balanced(units, land, seed).write.parquet(f"{work}/moved-{level}")
        moved = spark.read.parquet(f"{work}/moved-{level}")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(moved if land else moved.where(~open_))
        if land:
            break
        parts, level = -(-parts * 2 // GROUP_DOCS), level + 1
        units = moved.where(open_).withColumn("part", F.pmod("part", F.lit(parts)))
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    copies = F.col("whole") + F.col("chance").cast("int")
    return result.select(F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
                         copies.alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes its document."""
    taken = (mix_sources(docs).groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").alias("_copies"))
             .where("_copies > 0"))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken["_mixed_id"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*(docs[name] for name in docs.columns)))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """The mix of the ``documents`` table, one row per document."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
