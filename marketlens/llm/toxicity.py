"""Toxicity scores by logistic regression, trained online with FTRL-proximal.

Features are hashed words, word beginnings, beginnings that occur again, word pairs and
skip-grams. Each coordinate has its own learning rate, and the L1 term keeps most weights at exactly zero, so the model is a short
list of at most ``1 << BITS`` weights that every task can hold.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import SLICE_ROWS, WordTable, give_back_memory, with_results

BITS = 20
#: Letters that tell a word's family, loosely and closely: inflected forms share them.
STEM_LETTERS = (4, 6)
#: The model is fitted on at most so many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 20_000
BIAS = 0


def _hashes(word: str) -> bytes:
    plain = word.strip(".,;:!?\"'()[]*#$%&|<>-_") or word
    parts = [plain, *(plain[:n] for n in STEM_LETTERS)]
    return b"".join(xxhash.xxh32_intdigest(p.encode(), k).to_bytes(4, "little") for k, p in enumerate(parts))


def _again(stems: np.ndarray) -> np.ndarray:
    """Features of the stems that occur more than once: one mention says less than several."""
    stems = np.sort(stems)
    return stems[1:][stems[1:] == stems[:-1]] * np.uint32(0x9E3779B1)


def features(text: str, known: WordTable) -> np.ndarray:
    """The distinct feature numbers of a text; the bias alone for a text without words."""
    words = text.lower().split()
    word, *stems = np.frombuffer(b"".join(known.all(words)), "<u4").reshape(-1, 1 + len(STEM_LETTERS)).T
    pairs = word[:-1] * np.uint32(0x9E3779B1) + word[1:] * np.uint32(0x85EBCA77)
    skips = word[:-2] * np.uint32(0xC2B2AE3D) + word[2:] * np.uint32(0x27D4EB2F)
    found = np.zeros(1 << BITS, bool) if len(words) > 50_000 else None
    hashed = np.concatenate([word, *stems, *map(_again, stems), pairs, skips]) >> np.uint32(32 - BITS)
    if found is not None:
        found[hashed] = True
        hashed = np.flatnonzero(found)
    else:
        hashed = np.unique(hashed)
    return np.concatenate([[BIAS], hashed[hashed != BIAS]]).astype(np.int64)


class Ftrl:
    """FTRL-proximal logistic regression on presence features."""

    def __init__(self, alpha: float = 0.3, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = probability(w.sum()) - label
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def probability(score: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, score))))


def fit(labelled: DataFrame, column: str = "text", label: str = "toxic", key: str = "doc_id",
        max_rows: int = TRAINING_ROWS, passes: int = 3) -> dict[int, float]:
    """Non-zero weights by feature number, learned from at most ``max_rows`` rows.

    Rows with a NULL label are left out. FTRL is sequential, so the bounded sample, in the order
    of a hash of ``key``, goes through one task; without rows there are no weights.
    """
    chosen = (labelled.where(F.col(label).isNotNull())
              .select(F.xxhash64(key).alias("o"), F.col(column).alias("t"), F.col(label).cast("int").alias("y"))
              .orderBy("o", "t").limit(max_rows).repartition(1).sortWithinPartitions("o", "t"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, labels, found, ends = WordTable(_hashes), [], array("i"), [0]  # one growing buffer for all rows
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                labels += part.column(2).to_pylist()
                for text in part.column(1).to_pylist():
                    found.frombytes(features(text or "", known).astype(np.int32).tobytes())
                    ends.append(len(found))
        model, rows = Ftrl(), np.frombuffer(found, np.int32)
        for _ in range(passes):
            for a, b, y in zip(ends, ends[1:], labels):
                model.learn(rows[a:b], y)
        w = model.weights()
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["feature", "weight"])
        del known, found, rows
        give_back_memory()

    return dict(map(tuple, chosen.mapInArrow(run, "feature long, weight double").collect()))


def score(docs: DataFrame, weights: dict[int, float], column: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic (0 to 1).

    NULL and empty texts get the bias's score. A column named ``score`` is replaced.
    """
    at, w = np.array([*weights], np.int64), np.array([*weights.values()])
    shared = docs.sparkSession.sparkContext.broadcast((at, w))  # at most 1 << BITS weights

    def start():
        table = np.zeros(1 << BITS)
        table[shared.value[0]] = shared.value[1]
        known = WordTable(_hashes)
        return lambda texts: [[probability(table[features(t, known)].sum()) for t in texts]]

    return with_results(docs, column, "score double", start)


def held_out(key: str = "doc_id"):
    """Whether a document is kept out of training: crc32 of its id as text, mod 5, is 0."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts and labels of at most ``max_rows`` labelled documents that are not held out."""
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
