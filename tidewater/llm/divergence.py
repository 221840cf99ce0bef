"""Compare the sources of a language by their words.

Each source is a distribution over the language's terms, smoothed so that every
term has a share.  How far source p is from source q is the sum of (p - q)^2 / q
over all terms.  Most shares are baselines of absent terms, which need no term
by term work: Gustavson's row-by-row product walks a source's own terms through
an index of all terms and adds what each shared term changes to a dense row with
one place a peer.  What only one side holds is added from counts of equal shares.

All arithmetic is in whole numbers: shares count billionths, plus one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.words import texts_by_size
from tidewater.session import new_work_dir
from tidewater.sources.tables import table_path

#: A term counts if so many documents of the language hold it.
MIN_DOCUMENTS = 3
SCALE = 1_000_000_000
#: Distinct terms that a task gathers before it hands their counts on.
GATHERED = 500_000
#: Entries of the term index in one task, or five for each pair of sources where
#: that is more, so that a task gives less than it takes; and pairs in one task.
BLOCK_ENTRIES, BLOCK_PAIRS = 50_000, 4_000_000

#: Bytes as they count in terms: A-Z as a-z, other ASCII characters part terms.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, occurrences, documents``, counted within each task;
    a row with a null term stands for the source itself."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def gathered() -> Iterator[pa.RecordBatch]:
            for (lang, source), (terms, holders) in totals.items():
                n = len(terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (n + 1), pa.string()), pa.array([source] * (n + 1), pa.string()),
                     pa.array([None, *terms], pa.string()), pa.array([0, *terms.values()], pa.int64()),
                     pa.array([0, *(holders[t] for t in terms)], pa.int64())],
                    ["lang", "source", "term", "occurrences", "documents"])
            totals.clear()

        for batch in batches:
            for part in texts_by_size(batch, "text"):
                texts = part.column("text").cast(pa.large_binary())
                for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                    terms, holders = totals.setdefault((lang, source), (Counter(), Counter()))
                    words = (text.as_py() or b"").translate(_LETTERS).split()
                    terms.update(words)
                    holders.update(set(words))
                if sum(len(terms) for terms, _ in totals.values()) > GATHERED:
                    yield from gathered()
        yield from gathered()

    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    return named.mapInArrow(count, "lang string, source string, term string, occurrences long, documents long")


def term_index(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, occurrences, holders``: the sources that hold each term that
    enough documents have, with their counts.  A null term lists all sources."""
    return (term_counts(docs).repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("n").alias("occurrences"), F.sum("documents").alias("documents"),
                                         F.collect_list(F.struct("source", "n")).alias("holders"))
            .where(F.col("term").isNull() | (F.col("documents") >= min_documents)).drop("documents"))


def _share(occurrences: str, size: str, terms: str) -> str:
    """SQL of a smoothed share in billionths, plus one; exact at any count."""
    return f"1 + (cast({occurrences} + 1 as decimal(28,0)) * {SCALE}) div cast({size} + {terms} as decimal(28,0))"


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _shares(occurrences: np.ndarray, size: np.ndarray, terms: int) -> np.ndarray:
    """The same as ``_share``; Python's whole numbers take over where 64 bits end."""
    if len(occurrences) and int(occurrences.max()) >= 2**63 // SCALE - 1:
        return np.array([1 + SCALE * (int(n) + 1) // (int(s) + terms)
                         for n, s in np.broadcast(occurrences, size)], np.int64)
    return 1 + SCALE * (occurrences + 1) // (size + terms)


def distance_rows(term: np.ndarray, source: np.ndarray, n: np.ndarray, sizes: np.ndarray, vocabulary: int,
                  rows: np.ndarray) -> Iterator[np.ndarray]:
    """Distance of each source in ``rows`` from every source, over the terms of
    one block.  ``term, source, n`` are the entries of the block's index in term
    order, with terms and sources numbered from 0; ``sizes`` has each source's
    occurrences and ``vocabulary`` the number of terms, both over all blocks."""
    if not len(term):
        yield from np.zeros((len(rows), len(sizes)), np.int64)
        return
    held = int(term[-1]) + 1
    starts = np.searchsorted(term, np.arange(held + 1))
    share = _shares(n, sizes[source], vocabulary)
    absent = _shares(np.zeros_like(sizes), sizes, vocabulary)
    by_source = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[by_source], np.arange(len(sizes) + 1))
    # Equal shares of a source are counted once.
    level = np.unique(np.stack([source, share], axis=1), axis=0, return_counts=True)
    (level_source, level_share), level_count = level[0].T, level[1]
    level_bounds = np.searchsorted(level_source, np.arange(len(sizes) + 1))
    for row in rows:
        # As if no term were shared: neither holds it, only the peer, or only the row.
        total = held * _distance(absent[row], absent)
        np.add.at(total, level_source, level_count * (_distance(absent[row], level_share)
                                                      - _distance(absent[row], absent[level_source])))
        for k in range(level_bounds[row], level_bounds[row + 1]):
            total += level_count[k] * (_distance(level_share[k], absent) - _distance(absent[row], absent))
        # What shared terms change, scattered to the peers that hold them.
        own = by_source[bounds[row]: bounds[row + 1]]
        first, length = starts[term[own]], np.diff(starts)[term[own]]
        at = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
        mine, peer = np.repeat(share[own], length), source[at]
        np.add.at(total, peer, _distance(mine, share[at]) - _distance(mine, absent[peer])
                  - _distance(absent[row], share[at]) + _distance(absent[row], absent[peer]))
        yield total


def task_plan(index: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, blocks, parts``: a task takes one block of a language's terms and the
    rows of one part of its sources."""
    return (index.where("term is not null").groupBy("lang").agg(F.sum(F.size("holders")).alias("entries"))
            .join(sources.groupBy("lang").agg(F.count("*").alias("n")), "lang", "right")
            .select("lang", F.ceil(F.coalesce("entries", F.lit(1)) / F.greatest(F.lit(BLOCK_ENTRIES), 5 * F.col("n") * F.col("n")))
                    .cast("int").alias("blocks"),
                    F.ceil(F.col("n") * F.col("n") / BLOCK_PAIRS).cast("int").alias("parts")))


def source_distances(index: DataFrame, sources: DataFrame, plan: DataFrame) -> DataFrame:
    """``lang, source, item, value``: distance of each source from each other one
    of its language.  ``sources`` has ``lang, source, size, terms``."""
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    entries = (index.where("term is not null").join(plan, "lang")
               .select("lang", F.expr("cast(pmod(xxhash64(term), blocks) as int)").alias("block"), "holders", each("parts").alias("part")))
    peers = (sources.join(plan, "lang").withColumn("own", F.expr("cast(pmod(xxhash64(source), parts) as int)"))
             .withColumn("block", each("blocks"))
             .select("lang", "block", "source", "size", "terms", "own", each("parts").alias("part")))

    def compare(peers: pa.Table, entries: pa.Table) -> pa.Table:
        names, holders = peers["source"].combine_chunks(), entries["holders"].combine_chunks()
        flat = holders.flatten()
        term = np.repeat(np.arange(len(holders)), holders.value_lengths().to_numpy(zero_copy_only=False))
        source = pc.index_in(flat.field("source"), value_set=names).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(peers["own"].to_numpy() == peers["part"].to_numpy())
        values = distance_rows(term, source.astype(np.int64), flat.field("n").to_numpy(zero_copy_only=False),
                               peers["size"].to_numpy(), peers["terms"][0].as_py(), rows)
        row, item = np.repeat(rows, len(names)), np.tile(np.arange(len(names)), len(rows))
        return pa.table({"lang": peers["lang"].take(pa.array(row)), "source": names.take(pa.array(row)),
                         "item": names.take(pa.array(item)),
                         "value": pa.array(np.concatenate([np.zeros(0, np.int64), *values]))})

    keys = ["lang", "block", "part"]
    return (peers.groupBy(*keys).cogroup(entries.groupBy(*keys))
            .applyInArrow(compare, "lang string, source string, item string, value long")
            .where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = 200) -> DataFrame:
    """How far each source of a language is from the others, and by which terms
    it stands out.

    ``docs`` has ``text, lang, source``; other columns are ignored, nulls count
    as empty, and repeated rows count each time.  A term is a run of ASCII letters
    and non-ASCII characters with A-Z lower-cased; the terms of a language are
    those that ``min_documents`` of its documents hold.  Returns ``lang, source,
    part, item, value, rank``.  Part ``pair`` has each other source of the language
    with the source's distance from it, 0 if the language has no terms.  Part
    ``term`` has the terms that are more frequent in the source than in the whole
    language, with their share of its distance from the language, ``top_terms`` at
    most.  Ranks go by value, largest first, then by item.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "divergence")
    term_index(docs, min_documents).write.parquet(f"{work}/index")
    index = spark.read.parquet(f"{work}/index")
    terms = index.where("term is not null")
    held = terms.select("lang", "term", "occurrences", F.explode("holders").alias("h")).select(
        "lang", "term", "occurrences", "h.source", "h.n")
    whole = terms.groupBy("lang").agg(F.sum("occurrences").alias("lang_size"), F.count("*").alias("terms"))
    sizes = held.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    (index.where("term is null").select("lang", F.explode("holders.source").alias("source"))
     .join(sizes, ["lang", "source"], "left").join(whole, "lang", "left")
     .na.fill(0, ["size", "lang_size", "terms"]).write.parquet(f"{work}/sources"))
    sources = spark.read.parquet(f"{work}/sources")

    # Written, so that Spark knows how small it is and leaves the index where it lies.
    task_plan(index, sources).write.parquet(f"{work}/plan")
    pairs = source_distances(index, sources, spark.read.parquet(f"{work}/plan")).withColumn("part", F.lit("pair"))
    standing_out = (held.join(sources, ["lang", "source"])
                    .withColumn("p", F.expr(_share("n", "size", "terms")))
                    .withColumn("q", F.expr(_share("occurrences", "lang_size", "terms")))
                    .where("p > q").select("lang", "source", F.col("term").alias("item"),
                                           F.expr("(p - q) * (p - q) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", F.row_number().over(order)).select(*columns)
            .union(standing_out.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(order))
                   .where(F.col("rank") <= top_terms).select(*columns)))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language in the ``documents`` table."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
