"""Group vectors that point almost the same way.

Vectors are compared in tiles.  Each is also kept as 8-bit whole numbers with a
bound on what rounding took from it.  Products of these numbers are exact, so
with both bounds they say for most pairs whether the cosine reaches the limit;
only pairs between the bounds are computed again from the vectors themselves.
A tile returns each vector's number of links and one link to what it hangs
together with, not its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.neighbours import usable
from tidewater.session import new_work_dir
from tidewater.sources.tables import table_path

MIN_COSINE = 0.93
#: Vectors on either side of a tile.
TILE_ROWS = 16_384
#: Products held at once.
BLOCK_PRODUCTS = 1 << 21
#: Room for the rounding of double-precision sums, far above what they lose.
ROUNDING = 1e-9


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit numbers times a scale, with the length of what that
    leaves out: ``codes, scales, errors``."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scales[:, None])
    errors = np.linalg.norm(units - codes * scales[:, None], axis=1)
    return codes.astype(np.int8), scales, errors


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked rows; a group's name is its smallest row."""
    while True:
        left, right = group[a], group[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(group, np.maximum(left, right), np.minimum(left, right))
        while (group[group] != group).any():
            group[:] = group[group]


def links_in_tile(vectors: np.ndarray, copies: np.ndarray, side: np.ndarray,
                  min_cosine: float = MIN_COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Per row, how many vectors it links to in this tile, and the smallest row it
    hangs together with.  A row stands for ``copies`` equal vectors.  If ``side``
    has two values, only pairs across them are compared."""
    codes, scales, errors = quantised(vectors)
    # Sums of products of 8-bit numbers are exact in 32-bit floats up to 1,040 of them.
    codes = codes.astype(np.float32 if codes.shape[1] <= 1040 else np.float64)
    lengths = np.linalg.norm(vectors, axis=1)
    links, group = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    first, second = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    alone = side.min() == side.max()
    step = max(1, BLOCK_PRODUCTS // len(second))
    for start in range(0, len(first), step):
        rows = first[start: start + step]
        others = second[start:] if alone else second
        cosine = (codes[rows] @ codes[others].T) * scales[rows, None] * scales[None, others]
        # |u.v - u'.v'| <= |u - u'| + |u'| |v - v'|, and |u'| <= 1 + |u - u'|.
        slack = errors[rows, None] + (1 + errors[rows, None]) * errors[None, others] + ROUNDING
        a, b = np.nonzero(cosine + slack >= min_cosine)
        sure = cosine[a, b] - slack[a, b] >= min_cosine
        a, b = rows[a], others[b]
        if alone:
            once = a < b
            a, b, sure = a[once], b[once], sure[once]
        open_, linked = np.flatnonzero(~sure), sure
        for low in range(0, len(open_), 1 << 16):
            part = open_[low: low + (1 << 16)]
            product = np.einsum("ij,ij->i", vectors[a[part]], vectors[b[part]])
            linked[part] = product / (lengths[a[part]] * lengths[b[part]]) >= min_cosine
        a, b = a[linked], b[linked]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        _joined(group, a, b)
    return links, group


def close_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored.
    Returns one row per input row: ``vec_id, n_links, component_id, kept``.
    ``n_links`` counts the other vectors linked directly; the component is the
    smallest ``vec_id`` that links lead to, and that vector is kept.  A vector
    that is null, zero, or holds a null, NaN or infinity links with nothing, and
    so does one without label or ``vec_id``.  Only vectors of equal length are
    compared.  Rows that repeat a ``vec_id`` with the same vector count each time
    and get the same result.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "close-vectors")
    # Equal vectors are one class from the start, however many there are; two
    # 64-bit hashes stand for the vector.
    rows = vectors.select("vec_id", "embedding", F.struct("label", F.xxhash64("embedding").alias("first"),
                                                          F.xxhash64(F.lit(1), "embedding").alias("second")).alias("key"))
    good = rows.where(F.col("vec_id").isNotNull() & F.col("key.label").isNotNull() & usable(F.col("embedding")))
    (good.groupBy("key").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
     .withColumn("label", F.col("key.label")).withColumn("length", F.size("embedding")).write.parquet(f"{work}/classes"))
    classes = spark.read.parquet(f"{work}/classes")

    blocks = classes.groupBy("label", "length").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"))
    tiles = (classes.join(blocks, ["label", "length"])
             .withColumn("own", F.expr("cast(pmod(xxhash64(class_id), blocks) as int)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", "length", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "class_id", "copies", "embedding"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("class_id", ignore_index=True)
        ids, side = tile["class_id"].to_numpy(), tile["own"].to_numpy()
        if tile["low"][0] != tile["high"][0] and side.min() == side.max():
            return pd.DataFrame({"class_id": [], "below": [], "links": []}, dtype="int64")
        links, group = links_in_tile(np.vstack(tile["embedding"]).astype(float), tile["copies"].to_numpy(), side, min_cosine)
        found = np.flatnonzero(links)
        return pd.DataFrame({"class_id": ids[found], "below": ids[group[found]], "links": links[found]})

    (tiles.groupBy("label", "length", "low", "high").applyInPandas(compare, "class_id long, below long, links long")
     .write.parquet(f"{work}/links"))
    linked = spark.read.parquet(f"{work}/links")
    components = connected_components(linked.select(F.col("class_id").alias("a"), F.col("below").alias("b")))
    (classes.join(linked.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
     .join(components, F.col("class_id") == F.col("node"), "left")
     .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
             F.coalesce("component", "class_id").alias("component_id"))
     .where("n_links > 0").write.parquet(f"{work}/linked"))
    # A row without usable vector, label or identifier shares no class with others.
    usable_key = F.when(F.col("vec_id").isNotNull() & usable(F.col("embedding")), F.col("key"))
    return (rows.select("vec_id", usable_key.alias("key")).join(spark.read.parquet(f"{work}/linked"), "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def document_close_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of almost equal vectors in the ``embeddings`` table."""
    return close_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
