"""Pack tokenised documents into training sequences of several lengths.

A document goes to the tier of the shortest sequence that holds it; whole
longest sequences are cut off longer ones first.  Sequences of each tier are
filled with documents of that tier, the gap that remains with documents of
shorter tiers, and the last few places by cutting one short document.  So
short documents are not scattered over long sequences and almost nothing is
padded.  Sequences of one length form step groups of equally many tokens, so
every training step costs the same.

Each task packs the documents it reads: no shuffle, and memory for a small
stock of waiting pieces only.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidewater.llm.tokens import Encoder, read_ranks
from tidewater.llm.words import texts_by_size
from tidewater.sources.tables import table_path

TIERS = (256, 512, 1024)
STEP_TOKENS = 16_384
#: Tokens that wait in a task before sequences are filled from them.
STOCK_TOKENS = 65_536
END_ID = 0

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, tier int, step_group long")


class Packer:
    """Turns documents into pieces ``(doc, start, ids, doc_tokens, sequence,
    offset, tier, step)``; ``doc`` is handed through."""

    def __init__(self, tiers: tuple[int, ...] = TIERS, stock: int = STOCK_TOKENS, step_tokens: int = STEP_TOKENS):
        self._tiers, self._stock, self._step_tokens = sorted(tiers), stock, step_tokens
        self._waiting = {t: deque() for t in self._tiers}
        self._tokens = dict.fromkeys(self._tiers, 0)
        self._sequences = 0
        self._steps: dict[int, tuple[int, int]] = {}
        self._step_count = 0

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple]:
        longest, start = self._tiers[-1], 0
        while len(ids) - start >= longest:
            yield from self._sequence(longest, [(doc, start, ids[start: start + longest], len(ids))])
            start += longest
        if start < len(ids):
            self._queue((doc, start, ids[start:], len(ids)))
        while sum(self._tokens.values()) >= self._stock:
            yield from self._fill(max(self._tiers, key=self._tokens.get))

    def finish(self) -> Iterator[tuple]:
        """Sequences of what still waits; only the last one can have padding."""
        while left := sum(self._tokens.values()):
            yield from self._fill(max([t for t in self._tiers if t <= left], default=self._tiers[-1]))

    def _queue(self, piece: tuple) -> None:
        tier = next(t for t in self._tiers if len(piece[2]) <= t)
        self._waiting[tier].append(piece)
        self._tokens[tier] += len(piece[2])

    def _take(self, room: int, tier: int) -> tuple | None:
        """The next piece for a gap: one that fits, from the longest tier it can
        come from, else the start of a short one; None if nothing waits."""
        filled = [t for t in self._tiers if self._waiting[t]]
        if not filled:
            return None
        for t in reversed([t for t in filled if t <= tier]):
            if len(self._waiting[t][0][2]) <= room:
                break
        else:
            t = filled[0]
        doc, start, ids, total = self._waiting[t].popleft()
        self._tokens[t] -= len(ids)
        if len(ids) > room:
            self._queue((doc, start + room, ids[room:], total))
        return doc, start, ids[:room], total

    def _fill(self, tier: int) -> Iterator[tuple]:
        room, pieces = tier, []
        while room and (piece := self._take(room, tier)):
            pieces.append(piece)
            room -= len(piece[2])
        yield from self._sequence(tier, pieces)

    def _sequence(self, tier: int, pieces: list[tuple]) -> Iterator[tuple]:
        step, used = self._steps.get(tier, (None, self._step_tokens))
        if used + tier > self._step_tokens:
            step, used = self._step_count, 0
            self._step_count += 1
        self._steps[tier] = step, used + tier
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self._sequences, offset, tier, step
            offset += len(ids)
        self._sequences += 1


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pieces of all documents with their places in sequences.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document
    is its token ids and then id 0; a null or empty text has that last id only.
    Rows that repeat a ``doc_id`` are documents of their own.  ``vocabulary`` is
    the path of the rank file of a byte-level BPE vocabulary.

    Returns one row per piece: ``start`` counts its document's ids before it,
    ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit numbers,
    ``doc_tokens`` the document's number of ids, ``offset`` its place in the
    sequence.  A sequence's length is its ``tier``, but for the last one of each
    task, which is padded to the longest tier.  ``step_group`` joins sequences
    of one tier into steps of equally many tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [{"int": pa.int32()}.get(field.split()[1], pa.int64()) for field in SCHEMA.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, part = Encoder(ranks.value), Packer(), TaskContext.get().partitionId() << 36

        def rows(pieces: Iterator[tuple]) -> Iterator[tuple]:
            for doc, start, ids, total, sequence, offset, tier, step in pieces:
                yield (doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total,
                       part + sequence, offset, tier, part + step)

        def table(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found) if found else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for part_batch in texts_by_size(batch, "text"):
                found = []
                for doc, text in zip(part_batch.column("doc_id").to_pylist(), part_batch.column("text")):
                    ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID))
                    found += rows(packer.add(doc, ids))
                yield table(found)
        yield table(list(rows(packer.finish())))

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of up to 1024 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), default_vocabulary())
