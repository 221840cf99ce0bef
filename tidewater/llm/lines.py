"""Remove lines that stood before, exactly or with one word changed.

Lines that differ by one word become equal once that word is deleted.  So each
line is entered under the hashes of all its variants with one word deleted, and
equal hashes bring neighbours together without comparing lines in pairs.  Of
two such lines at least one half is the same in both, which first tells the few
lines that can have a neighbour from all the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidewater.llm.words import powers, text_bytes, texts_by_size, word_hashes
from tidewater.session import new_work_dir
from tidewater.sources.tables import table_path

#: Shorter lines are compared exactly: one word is too much of them.
MIN_WORDS = 5

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_STEP = powers(2)[1]
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


def _prefixes(words: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, ... words as a polynomial in their positions."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(len(words)), dtype=np.uint64)])


def line_keys(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each line, and four keys of which lines within one changed word
    share at least one: both halves, cut for a neighbour as long as the line and
    for one a word shorter.  ``ends`` parts the words by line."""
    starts, sizes = ends[:-1], np.diff(ends)
    longest = int(sizes.max(initial=0)) + 1
    up, down = powers(longest), np.multiply.accumulate(np.append(np.uint64(1), np.full(longest, _BACK)))
    place = np.arange(len(words)) - np.repeat(starts, sizes)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[place], dtype=np.uint64)])
    keys = []
    for size in (sizes, np.maximum(sizes - 1, 0)):
        half, salt = size // 2, size.astype(np.uint64) * np.uint64(8191)
        skipped = sizes - (size - half)
        keys += [(total[starts + half] - total[starts]) * np.uint64(4) + salt,
                 (total[ends[1:]] - total[starts + skipped]) * down[skipped] * np.uint64(4) + salt + np.uint64(1)]
    return total[ends[1:]] - total[starts], np.stack(keys, axis=1)


def deletion_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the line and of each variant with one word deleted, and the place
    of that word (-1 for the line itself)."""
    prefix = _prefixes(words)
    variants = prefix[:-1] + (prefix[-1] - prefix[1:]) * _BACK
    return np.concatenate([prefix[-1:], variants]), np.arange(-1, len(words))


def _lines(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray], list[str]]]:
    """Per document: its identifier, and each line's word hashes and text."""
    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        lines = text.as_py().split("\n")
        words, ends = word_hashes(*text_bytes(pa.array(lines, pa.large_string())))
        yield doc, [words[a:b] for a, b in zip(ends[:-1], ends[1:])], lines


@F.pandas_udf(BooleanType())
def one_word_apart(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two lines are equal but for one word added, missing or different."""
    def apart(one: str, other: str) -> bool:
        short, long = sorted((_WORD.findall(one), _WORD.findall(other)), key=len)
        same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
        return short[same + (len(short) == len(long)):] == long[same + 1:]
    return pd.Series([apart(x, y) for x, y in zip(a, b)], dtype=bool)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop: ``doc_id`` and ``lines``, a sorted list of line numbers from 0.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A line goes
    if an earlier one (smaller ``doc_id``, then smaller number) has the same words,
    or, with at least five words, the same but for one that is added, missing or
    different.  Lines without words stay.  Documents without lines to drop, with
    a null text or a null ``doc_id`` have no row.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "lines")
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts_by_size(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                breaks = np.flatnonzero(data == 10)
                starts = np.unique(np.concatenate([offsets, breaks + 1]))
                words, ends = word_hashes(data, starts)
                digests, halves = line_keys(words, ends)
                sizes, starts = np.diff(ends), starts[:-1]
                doc = np.searchsorted(offsets, starts, side="right") - 1
                number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[doc])
                found = np.flatnonzero(sizes)
                long = sizes[found] >= MIN_WORDS
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc[found])), pa.array(number[found].astype(np.int32)),
                     pa.array(digests[found].view(np.int64)), pa.array(sizes[found].astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(4 * long)).astype(np.int32)),
                                              pa.array(halves[found][long].ravel().view(np.int64)))],
                    ["doc_id", "line", "digest", "words", "halves"])

    (texts.mapInArrow(index, "doc_id long, line int, digest long, words int, halves array<long>")
     .write.parquet(f"{work}/lines"))
    lines = spark.read.parquet(f"{work}/lines")
    (lines.groupBy("digest", "words").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.first("halves").alias("halves"))
     .write.parquet(f"{work}/distinct"))
    distinct = spark.read.parquet(f"{work}/distinct")

    halves = distinct.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a != b").select("half")
    wanted = (halves.join(shared, "half").select("first.*").distinct().groupBy(F.col("doc_id").alias("wanted_id"))
              .agg(F.collect_list("line").alias("wanted")))

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (doc, lines, strings), chosen in zip(_lines(batch), batch.column("wanted")):
                for no in chosen.as_py():
                    keys, places = deletion_keys(lines[no])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), doc)), pa.array(np.full(len(keys), no, np.int32)),
                         pa.array(keys.view(np.int64)), pa.array(places.astype(np.int32)),
                         pa.array(np.full(len(keys), len(lines[no]), np.int32)),
                         pa.array([strings[no]] + [None] * (len(keys) - 1), pa.string())],
                        ["doc_id", "line", "variant", "place", "words", "string"])

    (texts.join(wanted, texts["doc_id"] == wanted["wanted_id"]).select("doc_id", "text", "wanted")
     .mapInArrow(delete, "doc_id long, line int, variant long, place int, words int, string string").write.parquet(f"{work}/variants"))
    variants = spark.read.parquet(f"{work}/variants").withColumn("at", F.struct("doc_id", "line"))
    variants = variants.withColumn("left", F.col("words") - (F.col("place") >= 0).cast("int"))
    # Equal variants with the word deleted at the same place: one word differs.
    # A variant that equals a whole line: one word is added or missing.
    changed = (variants.where("place >= 0").groupBy("variant", "left", "place").agg(F.min("at").alias("earliest"), F.max("at").alias("latest"))
               .where("earliest != latest"))
    whole = variants.where("place < 0").select("variant", "left", F.col("at").alias("whole"))
    longer = variants.where("place >= 0").select("variant", "left", "at").join(whole, ["variant", "left"])
    near = (variants.join(changed, ["variant", "left", "place"]).where("at > earliest").select("at", "earliest")
            .union(longer.select(F.greatest("at", "whole"), F.least("at", "whole"))))
    near = near.groupBy("at").agg(F.min("earliest").alias("earliest"))
    strings = variants.where("place < 0").select("at", "string")
    near = (near.join(strings, "at").withColumnRenamed("string", "later")
            .join(strings.select(F.col("at").alias("earliest"), F.col("string").alias("earlier")), "earliest")
            .where(one_word_apart("later", "earlier")).select("at", "earliest"))

    dropped = distinct.join(near, distinct["first"] == near["at"], "left")
    gone = (lines.join(dropped.select("digest", "words", "first", F.col("earliest").isNotNull().alias("near")), ["digest", "words"])
            .where(F.col("near") | (F.struct("doc_id", "line") != F.col("first"))))
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without its repeated lines and ``lines``, the numbers
    of the lines that went; one row per input row.  A null text comes back empty."""
    gone = repeated_lines(docs).withColumnRenamed("doc_id", "gone_id")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.coalesce("lines", F.array().cast("array<int>"))
    kept = F.filter(F.split("text", "\n", -1), lambda line, no: ~F.array_contains(lines, no))
    return (texts.join(gone, texts["doc_id"] == gone["gone_id"], "left")
            .select("doc_id", F.when(F.size(lines) > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
                    lines.alias("lines")))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of the ``documents`` table: per document which lines go and
    the digest of the text that remains."""
    return (without_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
            .select("doc_id", F.size("lines").alias("n_dropped"), "lines", F.sha2("text", 256).alias("text_sha256")))
