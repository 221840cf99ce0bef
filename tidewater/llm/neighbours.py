"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree halves the vectors along random directions.  A query walks all trees
at once: one priority queue holds the branches it has not taken yet, nearest
first, until the leaves it has reached hold enough vectors.  Those are compared
exactly.  Trees are fitted on a sample and kept small; every vector is indexed.
How many vectors are enough is measured on the sample, so well clustered vectors
take little work.  Vectors go to the tasks of their leaves, and queries to the
leaves they reach; a leaf with too many vectors is several tasks' work.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.sources.tables import table_path

TREES = 4
#: Vectors the trees are fitted on, at most; each leaf gets 16 of them at least.
SAMPLE = 50_000
#: Vectors in a leaf, about; a small table still has ``MIN_DEPTH`` levels.
LEAF_ROWS, MIN_DEPTH = 2_000, 5
#: Share of the true neighbours that queries drawn from the sample find in it.
RECALL = 0.97
SAMPLE_QUERIES = 200
#: Vectors compared in one task, about.
BLOCK_ROWS = 10_000


class Tree(NamedTuple):
    """A full binary tree: node ``i`` has the branches ``2i + 1`` and ``2i + 2``."""
    directions: np.ndarray
    middles: np.ndarray


def grow(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Halve the sample ``depth`` times, each part along a direction of its own."""
    directions = rng.standard_normal((2**depth - 1, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    middles, parts = np.zeros(len(directions)), {0: sample}
    for node, direction in enumerate(directions):
        part = parts.pop(node)
        place = part @ direction
        middles[node] = np.median(place) if len(part) else 0.0
        parts[2 * node + 1], parts[2 * node + 2] = part[place <= middles[node]], part[place > middles[node]]
    return Tree(directions, middles)


def leaves(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """Leaf of each vector, from 0."""
    node = np.zeros(len(vectors), np.int64)
    inner = len(tree.middles)
    while inner and node[0] < inner:
        side = np.einsum("ij,ij->i", vectors, tree.directions[node]) > tree.middles[node]
        node = 2 * node + 1 + side
    return node - inner


def reached(forest: list[Tree], margins: list[np.ndarray], sizes: np.ndarray, enough: float) -> Iterator[tuple[int, int]]:
    """``(tree, leaf)`` of one query, nearest first, until they hold ``enough``
    vectors.  ``margins`` has the query's distance from every node's middle."""
    queue, found = [(0.0, t, 0) for t in range(len(forest))], 0
    while queue and found < enough:
        far, t, node = heapq.heappop(queue)
        while node < len(margins[t]):
            margin = margins[t][node]
            near = 2 * node + 1 + (margin > 0)
            heapq.heappush(queue, (far + margin * margin, t, 4 * node + 3 - near))
            node = near
        leaf = node - len(margins[t])
        found += sizes[t, leaf]
        yield t, leaf


def measured_reach(forest: list[Tree], sample: np.ndarray, count: int) -> float:
    """Vectors that a query has to reach over all trees to find ``RECALL`` of its
    ``count`` nearest, as a multiple of all vectors."""
    asked = sample[:SAMPLE_QUERIES]
    places = np.stack([leaves(tree, sample) for tree in forest])
    sizes = np.stack([np.bincount(place, minlength=len(forest[0].middles) + 1) for place in places])
    margins = [asked @ tree.directions.T - tree.middles for tree in forest]
    scores = asked @ sample.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :min(count, len(sample) - 1)]
    needed = []
    for i in range(len(asked)):
        before, reached_before = np.zeros(sizes.shape), 0
        for t, leaf in reached(forest, [m[i] for m in margins], sizes, np.inf):
            before[t, leaf] = reached_before
            reached_before += sizes[t, leaf]
        needed.append(np.min([before[t, places[t, near[i]]] for t in range(len(forest))], axis=0))
    needed = np.concatenate(needed)
    return float(np.quantile(needed, RECALL, method="higher") + 1) / len(sample) if len(needed) else 1.0


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_of_leaves(asked: np.ndarray, own: np.ndarray, visits: list[np.ndarray], ids: np.ndarray,
                   rows: np.ndarray, leaf: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query, identifiers and scores of the ``count`` best rows in the leaves
    it visits.  ``own`` has the queries' identifiers, ``ids`` those of the rows,
    ascending; ``leaf`` has the row's leaf in every tree, and leaves are numbered
    through all trees."""
    order = np.argsort(leaf, axis=0, kind="stable").T
    held = [leaf[o, t] for t, o in enumerate(order)]
    longest = np.sqrt(np.einsum("ij,ij->i", rows, rows).max())
    for start in range(0, len(asked), 64):
        block = asked[start: start + 64]
        scores = np.full((len(block), len(rows)), -np.inf)
        pairs = np.array([(v, i) for i, found in enumerate(visits[start: start + 64]) for v in found])
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        for part in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1):
            for order_, held_ in zip(order, held):
                low, high = np.searchsorted(held_, [part[0, 0], part[0, 0] + 1])
                if low < high:
                    inside = order_[low:high]
                    scores[part[:, 1][:, None], inside] = block[part[:, 1]] @ rows[inside].T
        for i, vector in enumerate(block):
            at = np.searchsorted(ids, own[start + i])
            if at < len(ids) and ids[at] == own[start + i]:
                scores[i, at] = -np.inf
            least = np.partition(scores[i], -count)[-count] if len(rows) > count else -np.inf
            near = np.flatnonzero((scores[i] >= least - 1e-12 * longest * np.linalg.norm(vector)) & (scores[i] > -np.inf))
            # Summed in one order for every row, so that equal vectors tie.
            exact = (rows[near] * vector).cumsum(1)[:, -1]
            best = np.argsort(-exact, kind="stable")[:count]
            yield ids[near[best]], exact[best]


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, reach: float | None = None, seed: int = 3) -> DataFrame:
    """The ``count`` nearest vectors by inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored, and
    ``is_query`` chooses the queries among its rows.  Returns ``query_id, rank,
    vec_id, score``, nearest first, ties to the smaller ``vec_id``.  A query's own
    row is no neighbour of it.  Vectors that are null, zero, hold a null, NaN or
    infinity, have no ``vec_id``, or are not as long as most take no part.  Rows
    that repeat a ``vec_id`` count once.  ``reach`` is the number of vectors that a
    query looks at over all trees, as a multiple of all vectors; by default it is
    measured.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", "embedding", is_query.alias("is_query"))
    lengths = good.groupBy(F.size("embedding").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    good = good.where(F.size("embedding") == lengths["n"])
    total = lengths["rows"]
    sample = np.array([r[0] for r in good.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id")
                       .limit(min(SAMPLE, total)).toLocalIterator()], float)
    depth = max(0, min(max(MIN_DEPTH, round(math.log2(total / LEAF_ROWS))), int(math.log2(max(16, len(sample)) / 16))))
    rng = np.random.default_rng(seed)
    forest = [grow(sample, depth, rng) for _ in range(TREES if depth else 1)]
    enough = (reach or measured_reach(forest, sample, count)) * total

    def matrix(column: pd.Series) -> np.ndarray:
        return np.vstack(column).astype(float, copy=False)

    def leaves_of(found: np.ndarray) -> np.ndarray:
        """Leaf of each vector in every tree, numbered through all trees."""
        return np.stack([leaves(tree, found) + (t << depth) for t, tree in enumerate(forest)], axis=1)

    def count_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(len(forest) << depth, np.int64)
        for batch in batches:
            if len(batch):
                held += np.bincount(leaves_of(matrix(batch["embedding"])).ravel(), minlength=len(held))
        yield pd.DataFrame({"leaf": np.arange(len(held)), "rows": held})

    sizes = np.zeros(len(forest) << depth)
    for r in good.select("embedding").mapInPandas(count_leaves, "leaf int, rows long").groupBy("leaf").agg(F.sum("rows")).toLocalIterator():
        sizes[r[0]] = r[1]
    # Neighbouring leaves share a task as long as they are small together.
    joined = max(0, min(depth, depth - math.ceil(math.log2(max(1, total / BLOCK_ROWS)))))
    blocks = np.maximum(1, np.ceil(sizes.reshape(-1, 1 << joined).sum(1) / BLOCK_ROWS)).astype(np.int64)
    first = np.cumsum(blocks) - blocks
    sizes = sizes.reshape(len(forest), -1)
    kind = good.schema["embedding"].dataType.simpleString()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for leaf in leaves_of(matrix(batch["embedding"])).T:
                    group = leaf >> joined
                    yield batch.assign(leaf=leaf, task=first[group] + batch["spread"].to_numpy() % blocks[group]).drop(columns="spread")

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            found, rows = matrix(batch["embedding"]), []
            margins = [found @ tree.directions.T - tree.middles for tree in forest]
            for i in range(len(batch)):
                visits = np.sort([(t << depth) + leaf for t, leaf in reached(forest, [m[i] for m in margins], sizes, enough)])
                groups, starts = np.unique(visits >> joined, return_index=True)
                rows += [(i, task, part.astype(np.int32)) for group, part in zip(groups, np.split(visits, starts[1:]))
                         for task in range(first[group], first[group] + blocks[group])]
            place, tasks, visits = zip(*rows)
            yield batch.iloc[list(place)].assign(visits=visits, task=tasks)

    index = good.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)).alias("spread")).mapInPandas(
        place, f"vec_id long, embedding {kind}, leaf int, task long")
    queries = good.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").mapInPandas(
        route, f"query_id long, embedding {kind}, visits array<int>, task long")

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["vec_id", "leaf"]).sort_values("vec_id")
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = list(best_of_leaves(matrix(asked["embedding"]), asked["query_id"].to_numpy(), list(asked["visits"]),
                                    rows["vec_id"].to_numpy(), matrix(rows["embedding"]), rows[["leaf"]].to_numpy(), count))
        return pd.DataFrame({"query_id": np.repeat(asked["query_id"].to_numpy(), [len(ids) for ids, _ in found]),
                             "vec_id": np.concatenate([ids for ids, _ in found]),
                             "score": np.concatenate([scores for _, scores in found])})

    found = queries.groupBy("task").cogroup(index.groupBy("task")).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"])
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth identifier."""
    return nearest(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
