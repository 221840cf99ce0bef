"""Remove passages that other documents already hold.

Texts are cut where their content says so: a gear hash rolls over the bytes,
and a word starts a new chunk if its hash is the lowest among its neighbours.
An insertion moves the cuts next to it only, so a passage is cut the same way
wherever it stands, and equal chunks have equal digests.  A digest covers a
chunk and the next one, so chunks count only in the order in which they stood
before.  Around a run of chunks that follow each other in an earlier document too,
the text is compared with the one there, word by word up to where they part.  A
long enough run is a repeated passage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import is_space, text_bytes
from tidewater.session import new_work_dir
from tidewater.sources.tables import table_path

#: A chunk starts at the lowest hash among this many words on either side.
REACH = 3
#: Where a phrase of up to ``REACH`` words repeats, hashes only tie, and a chunk
#: starts every so many words; a multiple of each such phrase's length.
REPEATED_WORDS = 12
#: Repeated words in a row that make a passage.
MIN_WORDS = 50
#: Words compared at either edge of a run of repeated chunks, from the last two
#: chunks on.  The copies part within the next chunk, or a few words after it;
#: chunks have 7 words on average.
AROUND = 60

_GEAR = np.random.default_rng(20).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash of the 16 bytes up to each byte: every step shifts the hash
    by two bits and adds the new byte's random number."""
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8):
        before = hashes[:-width] << np.uint32(2 * width)
        hashes = hashes.copy()
        hashes[width:] += before
    return hashes


def cut_text(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text start.  They cover it; a text without words is
    one chunk."""
    solid = ~is_space(data)
    solid[1:] &= ~solid[:-1]
    words = np.flatnonzero(solid)
    if not len(words):
        return np.zeros(min(1, len(data)), np.int64)
    # The hash of the bytes before a word and of its first letter.
    hashes = np.pad(gear_hashes(data)[words].astype(np.int64), REACH, constant_values=2**32)
    here = hashes[REACH: -REACH]
    lowest, tied, period = np.ones(len(words), bool), np.ones(len(words), bool), np.zeros(len(words), np.int64)
    for k in range(REACH, 0, -1):
        before, after = hashes[REACH - k: -REACH - k], hashes[REACH + k: len(hashes) - REACH + k]
        lowest &= (here < before) & (here <= after)
        tied &= (here <= before) & (here <= after)
        period[here == before] = k
    # The oldest bytes hardly count in a hash, so equal ones are checked.
    again = np.flatnonzero(period)
    here, before = words[again], words[again - period[again]]
    same = before >= 15
    for k in range(16):
        same &= data[here - k] == data[before - k]
    period[again[~same]] = 0
    place = np.arange(len(words))
    place -= np.maximum.accumulate(np.where(period == 0, place, 0))  # in the stretch of repeated phrases
    # A stretch can start with a cut; half a length on, that chunk differs from all others.
    lowest |= tied & (place > REACH) & ((place + REPEATED_WORDS // 2) % REPEATED_WORDS < period)
    lowest[0] = True
    starts = words[lowest]
    starts[0] = 0
    return starts


def text_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, start, length, digest`` of every two adjoining chunks, in bytes; a
    text of one chunk has that one."""
    names = ["doc_id", "start", "length", "digest"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            found, rows = [], 0
            for doc, a, b in zip(batch.column("doc_id").to_numpy(), offsets[:-1], offsets[1:]):
                text = data[a:b]
                starts = cut_text(text)
                ends = np.append(starts, len(text))[2:]
                starts = starts[:max(1, len(ends))]
                lengths = (ends if len(ends) else len(text)) - starts
                view = memoryview(text)
                digests = np.fromiter((xxh3_64_intdigest(view[s: s + n]) for s, n in zip(starts.tolist(), lengths.tolist())),
                                      np.uint64, len(starts))
                found.append((np.full(len(starts), doc), starts, lengths, digests.view(np.int64)))
                rows += len(starts)
                if rows > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)
                    found, rows = [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return (docs.where("doc_id is not null and text != ''").select("doc_id", "text")
            .mapInArrow(cut, "doc_id long, start long, length long, digest long"))


def edges_of(doc_id: int, chunks: list[dict]) -> list[tuple[int, int, int, int, int, int]]:
    """What to compare at both edges of each run of repeated chunks: ``(start, end,
    after, here, first_id, first_at)``, the run, the side, and the place from which
    on the text is compared, here and in the first copy.

    Chunks form a run if their first copies follow each other too: pieces that
    stood apart before are no passage, however close they are here.  Where a
    phrase repeats, all its chunks have the same first copy; the place as far
    behind that copy as the last chunk is behind the first is compared as well.
    A phrase said over and over is no copy of itself: chunks are left out if their
    first copy reaches into the run they are in."""
    runs: dict[tuple[int, int], list[list]] = {}
    phrases: list[tuple[dict, dict]] = []
    chain = reached = -1
    for c in sorted(chunks, key=lambda c: (c["start"], c["length"])):
        start, end = c["start"], c["start"] + c["length"]
        if start > reached:
            chain = start
        reached = max(reached, end)
        if c["first_id"] == doc_id and c["first_start"] + c["length"] > chain:
            continue
        if phrases and phrases[-1][1]["first_id"] == c["first_id"] and phrases[-1][1]["first_start"] == c["first_start"]:
            phrases[-1] = phrases[-1][0], c
        else:
            phrases.append((c, c))
        line = runs.setdefault((c["first_id"], start - c["first_start"]), [])
        if not line or start > line[-1][1]:
            line.append([start, end, c, c])
        elif end > line[-1][1]:
            line[-1][1], line[-1][3] = end, c
    edges = []
    for (first_id, apart), line in runs.items():
        for start, end, low, high in line:
            edges += [(start, end, after, here, first_id, here - apart)
                      for after, here in enumerate((start + low["length"], high["start"]))]
    for low, high in phrases:
        if low is not high:
            here = high["start"]
            edges += [(here, here, after, here, low["first_id"], low["first_start"] + here - low["start"]) for after in (0, 1)]
    return edges


def words_around(text: bytes, at: int, after: bool) -> bytes:
    """Up to ``AROUND`` whole words of ``text`` next to a place, with the spaces
    between them."""
    size = 16 * AROUND
    while True:
        part = text[at: at + size] if after else text[max(0, at - size): at]
        words = part.split(None, AROUND) if after else part.rsplit(None, AROUND)
        if len(words) > AROUND:
            rest = len(words[-1] if after else words[0])
            return part[:len(part) - rest] if after else part[rest:]
        if size >= len(text):
            return part
        size *= 4


def equal_words(a: bytes, b: bytes) -> int:
    """Bytes at the start of both texts that are equal up to the end of a word."""
    size = min(len(a), len(b))
    equal = bisect_left(range(size), True, key=lambda i: a[:i + 1] != b[:i + 1])
    if not (a[equal: equal + 1].strip() or b[equal: equal + 1].strip()):
        return equal
    while equal and not a[equal - 1: equal].isspace():
        equal -= 1
    return equal


def passages_of(text: bytes, edges: list[dict]) -> list[tuple[int, int, int]]:
    """``(start, end, words)`` of what runs with enough words cover, given their
    edges and what stands there in the first copy."""
    runs: dict[tuple, list[int]] = {}
    for e in edges:
        here, around = e["here"], e["around"]
        run = runs.setdefault((e["start"], e["end"], e["first_id"], here - e["first_at"]), [e["start"], e["end"]])
        if e["after"]:
            run[1] = max(run[1], here + equal_words(text[here: here + len(around) + 1], around))
        else:
            start = here - equal_words(text[max(0, here - len(around) - 1): here][::-1], around[::-1])
            while text[start: start + 1].isspace():  # the space before stays, to part what is left
                start += 1
            run[0] = min(run[0], start)
    covered: list[list[int]] = []
    for start, end in sorted(run for run in runs.values() if len(text[run[0]: run[1]].split()) >= MIN_WORDS):
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(end, covered[-1][1])
        else:
            covered.append([start, end])
    return [(a, b, len(text[a:b].split())) for a, b in covered]


def without_passages(docs: DataFrame) -> DataFrame:
    """Texts without the passages that stood earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Earlier
    means a smaller ``doc_id``, then a smaller position.  Returns one row per
    input row: ``doc_id, text, removed_words, passages``, a list of ``start, end``
    in code points of the given text.  A null text comes back empty; rows with a
    null ``doc_id`` come back unchanged, and rows that repeat a ``doc_id`` and
    text are one document, treated alike.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "passages")
    text_chunks(docs).write.parquet(f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")
    here = F.struct("doc_id", "start")
    first = (chunks.groupBy("digest").agg(F.min(here).alias("first"), F.max(here).alias("last"))
             .where("first != last").select("digest", "first"))
    repeated = (chunks.join(first, "digest").where(here != F.col("first"))
                .groupBy(F.col("doc_id").alias("chunked_id"))
                .agg(F.collect_set(F.struct("start", "length", F.col("first.doc_id").alias("first_id"),
                                            F.col("first.start").alias("first_start"))).alias("chunks")))
    names = ["chunked_id", "start", "end", "after", "here", "first_id", "first_at"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc.as_py(), *edge) for doc, chunks in zip(*batch.columns) for edge in edges_of(doc.as_py(), chunks.as_py())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    (repeated.mapInArrow(find_edges, "chunked_id long, start long, end long, after int, here long, first_id long, first_at long")
     .write.parquet(f"{work}/edges"))
    edges = spark.read.parquet(f"{work}/edges")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    asked = (edges.select("first_id", "first_at", "after").distinct().groupBy(F.col("first_id").alias("asked_id"))
             .agg(F.collect_list(F.struct("first_at", "after")).alias("places")))

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(*batch.columns):
                if places.is_valid:
                    data = text.as_py().encode()
                    rows += [(doc.as_py(), p["first_at"], p["after"], words_around(data, p["first_at"], p["after"]))
                             for p in places.as_py()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                    ["first_id", "first_at", "after", "around"])

    around = (texts.join(asked, texts["doc_id"] == asked["asked_id"], "left").select("doc_id", "text", "places")
              .mapInArrow(look_around, "first_id long, first_at long, after int, around binary"))
    compared = (edges.join(around, ["first_id", "first_at", "after"]).groupBy("chunked_id")
                .agg(F.collect_set(F.struct("start", "end", "after", "here", "first_id", "first_at", "around")).alias("edges")))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, spans = [], [], []
            for text, edges in zip(batch.column("text"), batch.column("edges")):
                text, edges = text.as_py(), edges.as_py()
                data, rest, last, places = text.encode() if edges else b"", [], 0, []
                found = passages_of(data, edges or [])
                for a, b, _ in found:
                    rest.append(data[last:a])
                    start = (places[-1]["end"] if places else 0) + len(rest[-1].decode())
                    places.append({"start": start, "end": start + len(data[a:b].decode())})
                    last = b
                texts.append(b"".join([*rest, data[last:]]).decode() if found else text)
                removed.append(sum(n for _, _, n in found))
                spans.append(places)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64()),
                                              pa.array(spans, kind)], ["doc_id", "text", "removed_words", "passages"])

    return (texts.join(compared, texts["doc_id"] == compared["chunked_id"], "left").select("doc_id", "text", "edges")
            .mapInArrow(remove, "doc_id long, text string, removed_words long, passages array<struct<start:long,end:long>>"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table: per document how many words
    go, where, and the digest of the text that remains."""
    return (without_passages(spark.read.parquet(table_path(data_dir, "documents")))
            .select("doc_id", F.size("passages").alias("n_passages"), "removed_words", "passages",
                    F.sha2("text", 256).alias("text_sha256")))
