"""Find and collapse passages that repeat themselves: the same words over and over.

A run is a stretch of words in which every word equals the one ``period`` words
further on, as long as it can be.  Periods are searched octave by octave.
For each octave a document is cut into overlapping tiles long enough to show
any such period several times.  Boundaries stand in every tile at distances of
the octave's shortest period; where the words after a boundary come again
within the octave, that distance is a period, and comparing on from the first
and last boundary of the stretch (its Z-function in both directions) gives the
ends.  Tiles are solved on their own.  What they find is shuffled by document
and period, and pieces that touch become one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.words import text_bytes, texts_by_size, word_hashes
from tidewater.session import new_work_dir

#: A run is at least so many words long and holds its period so many times.
MIN_WORDS, MIN_REPEATS = 6, 4

#: Octaves solved on the shortest tiles (periods below 8,192), and how many are
#: solved at a time on the longer tiles after those.
FIRST_OCTAVES, OCTAVES_UP = 13, 4
#: Words in a tile, as a multiple of its last octave's shortest period.  The half
#: that two tiles share holds the end of any stretch with three periods before it.
TILE_PERIODS = 16

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for two windows in a row."""
    both = left * _SPREAD + right
    both ^= both >> np.uint64(29)
    both *= np.uint64(0xBF58476D1CE4E5B9)
    return both ^ (both >> np.uint64(32))


def tiles(ends: np.ndarray, size: int, least: int) -> np.ndarray:
    """``text, start, end`` of tiles of ``size`` words, each half on the next one,
    for all texts of at least ``least`` words.  ``ends`` parts the words by text."""
    lengths = np.diff(ends)
    texts = np.flatnonzero(lengths >= least)
    counts = np.maximum(1, -(-lengths[texts] // (size // 2)) - 1)
    text = np.repeat(texts, counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = ends[text] + number * (size // 2)
    return np.stack([text, start, np.minimum(start + size, ends[text + 1])], axis=1)


def _reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, limit: int) -> np.ndarray:
    """How many words from each place on, going by ``step``, equal the word one period later."""
    found = np.zeros(len(at), np.int64)
    rows = max(1, (1 << 22) // limit)
    for low in range(0, len(at), rows):
        places = at[low: low + rows, None] + step * np.arange(limit)
        later = places + period[low: low + rows, None]
        outside = (places < 0) | (later >= len(words))
        differ = outside | (words[np.maximum(places, 0)] != words[np.minimum(later, len(words) - 1)])
        found[low: low + rows] = np.where(differ.any(1), differ.argmax(1), limit)
    return found


def stretches(words: np.ndarray, cut: np.ndarray, octaves: range) -> np.ndarray:
    """``text, period, start, end`` of the stretches that repeat with a period in
    ``octaves``, found in the tiles ``cut``.  Words from ``start`` to ``end``
    equal those one period later.  Each is reported with its smallest period."""
    found = [np.zeros((0, 4), np.int64)]
    tile, start, length = np.arange(len(cut)), cut[:, 1], cut[:, 2] - cut[:, 1]
    # Tiles in a row, each with a closing word that equals no other.
    first = np.cumsum(length + 1) - length - 1
    source = np.arange(int(length.sum()) + len(cut)) + np.repeat(start - first, length + 1)
    flat = words[np.minimum(source, len(words) - 1)]
    flat[first + length] = (tile.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    owner = np.repeat(tile, length + 1)
    window, space = flat, 1
    for octave in range(octaves.stop):
        # ``space`` is the octave's shortest period; windows hold twice as many words.
        long = length >= MIN_REPEATS * space
        if not long.any():
            break
        if not long.all():
            keep = np.repeat(long, length + 1)
            window, flat, owner = window[keep], flat[keep], owner[keep]
            tile, length = tile[long], length[long]
            first = np.cumsum(length + 1) - length - 1
        after = np.append(window[space:], np.zeros(min(space, len(window)), np.uint64))
        window = _paired(window, after)
        if octave in octaves:
            rows = len(window) // space
            grid = window[: rows * space].reshape(rows, space)
            again = grid[1:] == grid[:-1, :1]
            period = again.argmax(1)
            row = np.flatnonzero(again[np.arange(rows - 1), period])
            if space > 1:  # a shorter period belongs to an octave before
                row = row[~(grid[row, 1:] == grid[row, :1]).any(1)]
            period, at = period[row] + space, row * space
            inside = owner[at] == owner[np.minimum(at + period + 2 * space - 1, len(owner) - 1)]
            period, at = period[inside], at[inside]
            if len(at):
                # Boundaries in a row with the same period lie in one stretch.
                new = (np.diff(at) != space) | (np.diff(period) != 0)
                head, tail = np.flatnonzero(np.append(True, new)), np.flatnonzero(np.append(new, True))
                period = period[head]
                low = at[head] - _reach(flat, at[head] - 1, period, -1, space)
                high = at[tail] + 2 * space
                high = high + _reach(flat, high, period, 1, space)
                position = np.searchsorted(first, at[head], side="right") - 1
                text, shift = cut[tile[position], 0], cut[tile[position], 1] - first[position]
                found.append(np.stack([text, period, low + shift, high + shift], axis=1))
        space *= 2
    return np.concatenate(found)


def text_stretches(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``text, period, start, end`` of all tiles of all texts; places count from
    the text's first word."""
    found, octaves = [], range(FIRST_OCTAVES)
    longest = int(np.diff(ends).max(initial=0))
    while longest >= max(MIN_WORDS, MIN_REPEATS << octaves.start):
        cut = tiles(ends, TILE_PERIODS << (octaves.stop - 1), max(MIN_WORDS, MIN_REPEATS << octaves.start))
        found.append(stretches(words, cut, octaves))
        octaves = range(octaves.stop, octaves.stop + OCTAVES_UP)
    if not found:
        return np.zeros((0, 4), np.int64)
    found = np.concatenate(found)
    found[:, 2:] -= ends[found[:, 0], None]
    return found


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All runs of every document that has any: ``doc_id, text_hash, runs``.

    ``runs`` is an array of ``start, length, period`` in words from 0, by start,
    then period; ``text_hash`` is Spark's ``xxhash64`` of the text and tells rows
    apart that share a ``doc_id``.  Rows equal in both have one row here.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts_by_size(batch, "text"):
                text, period, start, end = text_stretches(*word_hashes(*text_bytes(part.column("text")))).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), part.column("text_hash").take(pa.array(text)),
                     pa.array(period), pa.array(start), pa.array(end)],
                    ["doc_id", "text_hash", "period", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        search, f"doc_id {kind}, text_hash long, period long, start long, end long")
    by_start = Window.partitionBy("doc_id", "text_hash", "period").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > F.col("before"), F.lit(True)).cast("int")
    length = F.col("end") - F.col("start") + F.col("period")
    return (pieces.withColumn("before", before).withColumn("run", F.sum(apart).over(by_start))
            .groupBy("doc_id", "text_hash", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .withColumn("length", length)
            .where((F.col("length") >= MIN_WORDS) & (F.col("length") >= MIN_REPEATS * F.col("period")))
            .groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))


def _without_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    words = text.split()  # bytes part at space and tab to carriage return only
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(change[:-1].cumsum() == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with its runs and its text with each run cut to one period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs of characters other than space and tab to carriage return.  A run is a
    stretch with smallest period q that no neighbouring word extends, of at least
    six words and four periods.  Returns one row per input row: ``doc_id``,
    ``runs`` (array of ``start, length, period``, by start, then period; empty
    without any) and ``collapsed``: the words that no run holds after its first
    period, with one space between.  A null text counts as empty.  Rows that
    repeat or share a ``doc_id``, or have none, get their own text's result.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "periodic")
    periodic_runs(docs).write.parquet(f"{work}/runs")
    # Merged at every size: one document in ten with a run makes a table that soon
    # outgrows the executors it would be sent to.
    runs = spark.read.parquet(f"{work}/runs").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "runs").hint("merge")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("_text_hash"))
    both = texts.join(runs, texts["doc_id"].eqNullSafe(runs["_id"]) & (texts["_text_hash"] == runs["_hash"]), "left")
    kind = runs.schema["runs"].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts_by_size(batch, "text"):
                found = part.column("runs")
                texts = part.column("text").cast(pa.large_binary())
                held = [[(r["start"], r["length"], r["period"]) for r in runs.as_py()] for runs in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), found,
                     pa.array([_without_repeats(t.as_py() or b"", r) for t, r in zip(texts, held)], pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return (both.select("doc_id", "text", F.coalesce("runs", F.array().cast(kind)).alias("runs"))
            .mapInArrow(collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {kind}, collapsed string"))
