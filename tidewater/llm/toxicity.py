"""Score texts for toxicity by how well they compress.

Two zstandard dictionaries are trained: one on ordinary texts, one on what
toxic texts hold beyond ordinary ones.  A text is read in short windows; each
is compressed with the ordinary dictionary alone and with both.  A window that
gets shorter only with the toxic dictionary speaks like toxic texts do.  The
largest savings of a text, calibrated on labelled texts, give its score.

On letters, this finds toxic words in all their forms.  Those made of ordinary
syllables are found by a second pair of dictionaries, which are not trained: they
list whole words, selected by how much more often toxic texts use them, and the
compressor only looks them up.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import table_path

#: Labelled texts the classifier is fitted on, at most, by label, and the
#: longest text taken for it.  Scoring reads every text whole.
TOXIC_TEXTS, ORDINARY_TEXTS, LONGEST_SAMPLE = 2000, 4000, 100_000

WINDOW = 64
_GRAM = 5  # bytes; also the shortest match the compressor may use
_BLOCK_BYTES = 1 << 16  # of a text that is searched at once

# A gram belongs to toxic texts if it is in so large a share of them and so many
# times more often than in ordinary texts; a phrase if in so large a share.
_GRAM_SHARE, _GRAM_RATIO, _PHRASE_SHARE = 0.02, 10, 0.03
_ORDINARY_BYTES, _TOXIC_BYTES = 16_384, 2_048

# Each word is written as 16 bytes of its own, so that only whole words match.
_WORD, _WORD_BYTES = re.compile(r"[^\W\d_]+"), 16
WINDOW_WORDS = 16
# A word belongs to toxic texts if it is so many times more often in them, and
# chance would do that with a log-probability below this.
_WORD_RATIO, _WORD_EVIDENCE, _DICTIONARY_WORDS = 10, 9.0, 1000


def plain(text: str | None) -> bytes:
    """Text with even spacing and words that start with a capital, so that the
    start of a word differs from the same letters inside one."""
    return " ".join(["", *(text or "").title().split(), ""]).encode(errors="ignore")


def _grams(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    codes = np.zeros(max(0, len(data) - _GRAM + 1), np.uint64)
    for k in range(_GRAM):
        codes = (codes << np.uint64(8)) | data[k: k + len(codes)]
    return codes


def _text_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Grams and the number of texts that hold each."""
    grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for start in range(0, len(texts), 500):
        new, n = np.unique(np.concatenate([np.unique(_grams(t)) for t in texts[start: start + 500]]), return_counts=True)
        grams, place = np.unique(np.concatenate([grams, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(grams)).astype(np.int64)
    return grams, counts


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys, 0 for missing ones; ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], 0)


def toxic_phrases(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Per toxic text, the phrases that toxic texts share and ordinary ones lack."""
    grams, counts = _text_counts(toxic)
    usual = _look_up(*_text_counts(ordinary), grams)
    own = ((counts >= max(4, _GRAM_SHARE * len(toxic)))
           & (counts / len(toxic) >= _GRAM_RATIO * (usual + 0.5) / max(1, len(ordinary))))
    grams, counts = grams[own], counts[own]

    def phrases(text: bytes) -> Iterator[bytes]:
        found = _look_up(grams, counts, _grams(text))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], found > 0, [0]])))
        for start, end in zip(edges[::2], edges[1::2]):
            # Without chance neighbours, which are rarer than the phrase itself.
            core = start + np.flatnonzero(found[start: end] >= 0.6 * found[start: end].max())
            yield text[core[0]: core[-1] + _GRAM]

    found = [list(phrases(t)) for t in toxic]
    texts_with = Counter(p for ps in found for p in set(ps))
    return [b"\0".join(p for p in ps if texts_with[p] >= max(3, _PHRASE_SHARE * len(toxic))) for ps in found]


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def word_codes(found: Iterable[str]) -> bytes:
    from xxhash import xxh3_128_digest
    return b"".join([xxh3_128_digest(word) for word in found])


def toxic_words(toxic: Counter[str], ordinary: Counter[str], n_toxic: int, n_ordinary: int) -> list[str]:
    """Words of toxic texts, clearest last.  The counters hold the number of
    texts with each word."""
    share = n_toxic / (n_toxic + n_ordinary)
    evidence = {}
    for word, k in toxic.items():
        usual = ordinary[word]
        if k / n_toxic >= _WORD_RATIO * usual / n_ordinary:
            seen = k + usual
            evidence[word] = (k * math.log(k / (seen * share))
                              + (usual * math.log(usual / (seen * (1 - share))) if usual else 0.0))
    clear = sorted((e, word) for word, e in evidence.items() if e >= _WORD_EVIDENCE)
    return [word for _, word in clear[-_DICTIONARY_WORDS:]]


def _trained(size: int, samples: Iterable[bytes]) -> bytes:
    """A dictionary of about ``size`` bytes; too few samples are taken as they are."""
    samples = [s for s in samples if len(s) >= 8]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\0".join(samples)[:size]


class Dictionaries(NamedTuple):
    ordinary: bytes = b""
    toxic: bytes = b""


class Model(NamedTuple):
    """Dictionaries of letters and of words, and the weights that turn savings
    into a score."""
    letters: Dictionaries
    words: Dictionaries
    weights: tuple[float, ...]


def _pairs(data: bytes) -> np.ndarray:
    """Each byte and the next one as one number."""
    codes = np.frombuffer(data, np.uint8).astype(np.intp)
    return codes[:-1] * 256 + codes[1:]


class Savings:
    """How much shorter windows get with the toxic dictionary.

    Only windows that hold ``_GRAM`` bytes of that dictionary are compressed: the
    compressor looks up nothing shorter, so it treats the others the same without it.
    """

    def __init__(self, dictionaries: Dictionaries, window: int, step: int):
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=_GRAM, window_log=17, hash_log=15, chain_log=15,
            search_log=6, write_content_size=0, write_checksum=0, write_dict_id=0)
        self._window, self._step = window, step
        self._ordinary, self._both = (
            zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None)
            for content in (dictionaries.ordinary, dictionaries.toxic + dictionaries.ordinary))
        # With too little ordinary text for a dictionary, any window may differ.
        self._every_window = len(dictionaries.ordinary) < 8 and len(dictionaries.toxic) > 0
        # A match may run on from the toxic dictionary into the ordinary one behind it.
        toxic = dictionaries.toxic + dictionaries.ordinary[:_GRAM - 1]
        self._grams = {toxic[i: i + _GRAM] for i in range(len(toxic) - _GRAM + 1)}
        self._begins, self._ends = np.zeros((2, 1 << 16), bool)
        for gram in self._grams:
            self._begins[_pairs(gram[:2])] = self._ends[_pairs(gram[-2:])] = True

    def _toxic_places(self, data: bytes) -> Iterator[int]:
        """Where ``data`` holds ``_GRAM`` bytes of the toxic dictionary."""
        for block in range(0, len(data), _BLOCK_BYTES):
            part = data[block: block + _BLOCK_BYTES + _GRAM - 1]
            pairs = _pairs(part)
            likely = self._begins[pairs[:2 - _GRAM]] & self._ends[pairs[_GRAM - 2:]]
            yield from (block + i for i in np.flatnonzero(likely).tolist() if part[i: i + _GRAM] in self._grams)

    def _windows(self, data: bytes, count: int) -> Iterable[int]:
        """Numbers of the windows that may get shorter, of ``count`` in all."""
        if self._every_window:
            return range(count)
        return {number for place in self._toxic_places(data)
                for number in range(max(0, -((self._window - _GRAM - place) // self._step)),
                                    min(count, place // self._step + 1))}

    def largest(self, data: bytes) -> tuple[int, int, int]:
        """The two largest savings in bytes, and the number of windows."""
        first = second = 0
        count = max(1, math.ceil((len(data) - self._window) / self._step) + 1)
        for number in self._windows(data, count):
            window = data[number * self._step: number * self._step + self._window]
            saved = len(self._ordinary.compress(window)) - len(self._both.compress(window))
            if saved > second:
                first, second = max(first, saved), min(first, saved)
        return first, second, count


class Scorer:
    def __init__(self, model: Model):
        self._weights = np.array(model.weights)
        self._letters = Savings(model.letters, WINDOW, WINDOW // 2)
        self._words = Savings(model.words, WINDOW_WORDS * _WORD_BYTES, WINDOW_WORDS * _WORD_BYTES)

    def features(self, text: str | None) -> tuple[float, ...]:
        """1, the largest savings in letters and in words, and the log of the number of windows."""
        first, second, count = self._letters.largest(plain(text))
        word, next_word, _ = self._words.largest(word_codes(words(text)))
        return (1.0, min(first, 12), min(second, 12), min(word, 24) / 8, min(next_word, 24) / 8, math.log1p(count))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.dot(self._weights, self.features(text)))))


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression with a light ridge, by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1]), slope)
        if np.abs(slope).max() < 1e-6:
            break
    return tuple(weights.tolist())


def fit(labelled: DataFrame) -> Model:
    """Fit on ``labelled``: ``text`` and ``toxic`` (1 or 0; other labels are left
    out).  Takes the texts with the lowest hashes, up to a fixed number of each
    label.  With texts of one label only, or none, every text gets that share
    of toxic texts as its score."""
    texts = {}
    for label, most in ((1, TOXIC_TEXTS), (0, ORDINARY_TEXTS)):
        sample = (labelled.where((F.col("toxic") == label) & (F.length("text") <= LONGEST_SAMPLE))
                  .select("text").orderBy(F.xxhash64("text"), "text").limit(most))
        texts[label] = [r["text"] for r in sample.toLocalIterator()]
    return fit_texts(texts[1], texts[0])


def fit_texts(toxic: list[str], ordinary: list[str]) -> Model:
    """Dictionaries and weights from toxic and ordinary texts."""
    if not toxic or not ordinary:
        return Model(Dictionaries(), Dictionaries(), (4.0 if toxic else -4.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    plain_toxic, plain_ordinary = [plain(t) for t in toxic], [plain(t) for t in ordinary]
    letters = Dictionaries(
        _trained(_ORDINARY_BYTES, (t[i: i + 128] for t in plain_ordinary for i in range(0, len(t), 128))),
        _trained(_TOXIC_BYTES, toxic_phrases(plain_toxic, plain_ordinary)))
    in_toxic, in_ordinary = (Counter(w for t in texts for w in set(words(t))) for texts in (toxic, ordinary))
    usual = sorted(in_ordinary, key=lambda w: (in_ordinary[w], w))[-_DICTIONARY_WORDS:]
    whole = Dictionaries(word_codes(usual),
                         word_codes(toxic_words(in_toxic, in_ordinary, len(toxic), len(ordinary))))
    scorer = Scorer(Model(letters, whole, (0.0,) * 6))
    x = np.array([scorer.features(t) for t in toxic + ordinary])
    return Model(letters, whole, _calibrated(x, np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])))


def toxicity(text: Column, model: Model) -> Column:
    """Score of each text from 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for batch in batches:
            yield batch.map(scorer.score).astype(float) if len(batch) else pd.Series(dtype=float)
    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by identifier, that no classifier is fitted on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on labelled documents that are not held out.  Labels are drawn first,
    so only their documents leave the scan."""
    drawn = [labels.where((F.col("toxic") == label) & ~held_out(F.col("doc_id")))
             .select(F.col("doc_id").alias("labelled_id"), "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for label, most in ((1, TOXIC_TEXTS), (0, ORDINARY_TEXTS))]
    known = F.broadcast(drawn[0].union(drawn[1]))
    return fit(docs.join(known, docs["doc_id"] == known["labelled_id"]).select("text", known["toxic"]))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, which
    has ``doc_id`` and ``text``; other columns are ignored."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from its ``labels``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_documents(docs, fit_on_labels(docs, spark.read.parquet(table_path(data_dir, "labels"))))
