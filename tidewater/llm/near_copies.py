"""Near-duplicate documents by bottom-k sketches.

A document is its set of hashed five-word shingles; its sketch is the k
smallest hashes.  Documents with the same set are one class from the start.
Inverted lists over the sketches bring classes together that may be similar:
two similar sets share most of their sketch, so they also share one of each
sketch's rarest values, and the others need no list.  Inside the families that
the lists form, the sketch of each pair's union estimates how similar the pair
is, and full sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.components import connected_components
from tidewater.llm.words import fold_case, shingle_hashes, text_bytes, texts_by_size, word_hashes
from tidewater.operators.partitioning import rows_with
from tidewater.session import new_work_dir
from tidewater.sources.tables import table_path

SHINGLE_WORDS = 5
#: Links need this share of shingles in common, in percent of the union.
MIN_PERCENT = 75

SKETCH = 64
#: Values that the sketches of a linked pair share at least.  At 75 percent,
#: 48 are expected; fewer than 30 happens once in about a million links.
SHARED = 30
#: The union sketch may fall this far below the limit by chance.
SLACK = 0.27

#: Shingles compared in one task; larger families are split into blocks, and
#: each two blocks meet.
BLOCK_SHINGLES = 1_500_000


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Identifiers and sorted shingle sets of documents."""
    for batch in batches:
        for part in texts_by_size(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            words, ends = word_hashes(fold_case(data), offsets)
            yield part.column(0), [np.unique(shingle_hashes(words[a:b], SHINGLE_WORDS))
                                   for a, b in zip(ends[:-1], ends[1:])]


def shingle_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, sketch`` of every document.  Equal sets
    have equal digests; the sketch is empty for a text without words."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest
        for ids, sets in _sets(batches):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def families(classes: DataFrame) -> DataFrame:
    """Groups of classes within which every link lies: ``family, class_id, n_shingles``.

    ``classes`` has ``class_id, n_shingles, sketch``.  A class may be in several
    families; one that shares no rare value with another is in none.
    """
    values = classes.select("class_id", "n_shingles", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("classes")).where("classes > 1")
    # Of s values, all but SHARED (or 75 percent, if fewer) can be missing from
    # the other sketch; one more, rarest first, holds a common value.
    kept = F.least(F.col("n_shingles"), F.lit(SKETCH))
    needed = F.least(F.ceil(F.col("n_shingles") * MIN_PERCENT / 100), F.lit(SHARED))
    found = values.join(shared, "value")
    by_class = Window.partitionBy("class_id")
    alone = kept - F.count("*").over(by_class)
    rarest = (found.withColumn("rank", alone + F.row_number().over(by_class.orderBy("classes", "value")))
              .where(F.col("rank") <= kept - needed + 1).select("value", "class_id", "n_shingles"))
    first = rarest.groupBy("value").agg(F.min("class_id").alias("family"), F.count("*").alias("n")).where("n > 1")
    return rarest.join(first, "value").select("family", "class_id", "n_shingles").distinct()


def links_within(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar sets; a pair that is connected by others
    already is not compared.  ``side`` tells two blocks apart: with both in
    ``ids``, only pairs across them are compared."""
    order = np.argsort([-len(s) for s in sets], kind="stable")
    ids, sets, side = ids[order], [sets[i] for i in order], side[order]
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    sketches = np.full((len(sets), SKETCH), len(values))
    for i, (a, n) in enumerate(zip(starts, np.minimum(sizes, SKETCH))):
        sketches[i, :n] = place[a: a + n]
    ends = np.where(sizes > SKETCH, sketches[:, -1], len(values) - 1)
    group, two_sided = np.arange(len(sets)), side.min() != side.max()
    mark, links = np.zeros(len(values) + 1, np.uint8), []
    for i in range(len(sets) - 1):
        own = place[starts[i]: starts[i + 1]]
        near = np.arange(i + 1, len(sets))
        near = near[(group[near] != group[i]) & (100 * sizes[near] >= MIN_PERCENT * sizes[i])]
        if two_sided:
            near = near[side[near] != side[i]]
        if not len(near):
            continue
        # The union's sketch: all values of either sketch up to the lower end.
        end = np.minimum(ends[near], ends[i])
        mark[own[:SKETCH]] = 1
        upto = sketches[near] <= end[:, None]
        both = (mark[sketches[near]] * upto).sum(1)
        union = upto.sum(1) + np.searchsorted(own[:SKETCH], end, side="right") - both
        near = near[both >= (MIN_PERCENT / 100 - SLACK) * union]
        mark[own] = 1
        for j in near:
            if group[j] == group[i]:
                continue
            both = int(mark[place[starts[j]: starts[j + 1]]].sum())
            if 100 * both >= MIN_PERCENT * (sizes[i] + sizes[j] - both):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
        mark[own] = 0
    return links


def near_copies(docs: DataFrame) -> DataFrame:
    """Group documents of which at least 75 percent of all shingles agree.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs of characters other than space and tab to carriage return, with A-Z
    lower-cased.  A text of fewer than five words is one shingle; a null text or
    one without words has none and stays alone.  Returns one row per input row:
    ``doc_id, n_shingles, component_id, kept``; the component is the smallest
    ``doc_id`` that links lead to, and that document is kept.  Repeated rows are
    marked alike; rows with a null ``doc_id`` stay alone and are kept.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-copies")
    shingle_sketches(docs).write.parquet(f"{work}/sketches")
    sketches = spark.read.parquet(f"{work}/sketches")
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    (named.groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"),
                                 F.first("sketch").alias("sketch")).write.parquet(f"{work}/classes"))
    classes = spark.read.parquet(f"{work}/classes")
    families(classes).write.parquet(f"{work}/families")
    together = spark.read.parquet(f"{work}/families")

    blocks = together.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    meetings = (together.join(blocks, "family").withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("family", "class_id", "own", F.least("own", "other").alias("low"),
                        F.greatest("own", "other").alias("high")))
    texts = rows_with(docs.select(F.col("doc_id").alias("class_id"), "text"), together.select("class_id"), f"{work}/members")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["class_id", "shingles"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("class_id")
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        links = links_within(group["class_id"].to_numpy(), sets, group["own"].to_numpy())
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    full = texts.mapInArrow(pack, "class_id long, shingles binary")
    (meetings.join(full, "class_id").groupBy("family", "low", "high").applyInPandas(compare, "a long, b long")
     .write.parquet(f"{work}/links"))
    components = connected_components(spark.read.parquet(f"{work}/links"))
    component = F.coalesce("component", "class_id", "doc_id")
    return (sketches.join(classes.select("digest", "class_id"), "digest", "left")
            .withColumn("class_id", F.when(F.col("n_shingles") > 0, F.col("class_id")))
            .join(components, F.col("class_id") == components["node"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'near-copies')}/dropped"
    # Written first, so that Spark knows how few they are before it moves texts.
    near_copies(docs).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct().write.parquet(path)
    dropped = spark.read.parquet(path)
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the ``documents`` table, one row per document."""
    return near_copies(spark.read.parquet(table_path(data_dir, "documents")))
