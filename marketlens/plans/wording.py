"""A classifier of texts by their words and word pairs that is learned in few passes over the texts.

Words and pairs are hashed into TF-IDF vectors of unit length, and a multinomial logistic regression is
fitted by stochastic gradient descent: each task starts from the common weights and goes through its
texts in small groups, and the tasks' weights are averaged after each round. All texts take part in
every round. What leaves a task has the size of the weights, however many texts it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Features for words and as many for pairs, after which comes a constant one.
WORDS = 1 << 16
CONSTANT = 2 * WORDS
#: Rounds over all texts, texts that change the weights together, and the size of the first steps.
ROUNDS, GROUP, RATE = 2, 64, 0.3
#: Texts that are turned into vectors at once.
TEXTS = 4096
#: Bytes of lower-case words as they are, all other ASCII characters as spaces.
WORD_BYTES = np.array([i if i > 127 or chr(i).isalnum() or chr(i) == "'" else 32 for i in range(256)], np.uint8)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words (letters, digits and apostrophes) of all texts, and the text that each is from."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    other = pc.invert(pc.string_is_ascii(lower))
    if pc.any(other).as_py():
        lower = pc.replace_with_mask(lower, other, pc.replace_substring_regex(
            lower.filter(other), r"[^\x00-\x7F\p{L}\p{N}]+", " "))
    lower = pa.concat_arrays([lower, pa.array([""], pa.large_string())])  # has buffers of its own from place 0 on
    _, offsets, data = lower.buffers()
    spaced = WORD_BYTES[np.frombuffer(data or b"", np.uint8)]
    lists = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(lower), [None, offsets, pa.py_buffer(spaced)]))
    found, text = lists.flatten(), np.asarray(pc.list_parent_indices(lists)).astype(np.int64)
    full = np.asarray(pc.greater(pc.binary_length(found), 0))
    return found.filter(pa.array(full)), text[full]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, count) of all words, pairs and the constant, by text and feature."""
    found, text = words(texts)
    coded = found.dictionary_encode()
    word = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[np.asarray(coded.indices)]
    follows = text[1:] == text[:-1]
    pair = ((word[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ word[1:]) * np.uint64(0xD6E8FEB86659FD93))[follows]
    place = lambda hashes: (hashes >> np.uint64(48)).astype(np.int64)
    codes, counts = np.unique(np.concatenate([
        text << 18 | place(word), text[1:][follows] << 18 | WORDS | place(pair),
        np.arange(len(texts)) << 18 | CONSTANT]), return_counts=True)
    return codes >> 18, codes & (1 << 18) - 1, counts


class Vectors:
    """TF-IDF vectors of unit length, and the constant feature, of some texts."""

    def __init__(self, texts: pa.Array, idf: np.ndarray):
        self.text, self.feature, counts = features(texts)
        self.feature = self.feature.astype(np.int32)
        value = counts * idf[self.feature]
        length = np.sqrt(np.bincount(self.text, value ** 2, len(texts)))
        self.value = (value / np.maximum(length, 1e-9)[self.text]).astype(np.float32)
        self.value[self.feature == CONSTANT] = 1
        self.starts = np.searchsorted(self.text, np.arange(len(texts) + 1))

    def scores(self, weights: np.ndarray, first: int, last: int) -> np.ndarray:
        some = slice(self.starts[first], self.starts[last])
        return np.add.reduceat(weights[self.feature[some]] * self.value[some, None], self.starts[first:last] - some.start)


def _learn(vectors: Vectors, labels: np.ndarray, weights: np.ndarray, squares: np.ndarray) -> None:
    """Go through the texts once; ``squares`` sums squared gradients, by which steps get smaller."""
    for first in range(0, len(labels), GROUP):
        last = min(first + GROUP, len(labels))
        odds = vectors.scores(weights, first, last)
        odds = np.exp(odds - odds.max(1, keepdims=True))
        odds /= odds.sum(1, keepdims=True)
        odds[np.arange(last - first), labels[first:last]] -= 1  # the slope of the loss
        some = slice(vectors.starts[first], vectors.starts[last])
        order = np.argsort(vectors.feature[some])
        feature = vectors.feature[some][order]
        at = np.flatnonzero(np.r_[True, feature[1:] != feature[:-1]])
        slope = np.add.reduceat((odds[vectors.text[some] - first] * vectors.value[some, None])[order], at)
        feature = feature[at]
        squares[feature] += slope ** 2
        weights[feature] -= RATE * slope / np.sqrt(squares[feature])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS))


def _idf(texts: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(CONSTANT + 1, np.int64)
        for batch in _slices(batches):
            n += np.bincount(features(batch.column(0))[1], minlength=len(n))
        places = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(n[places])], ["feature", "n"])

    found = texts.mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(CONSTANT + 1)
    n[found.column("feature").to_numpy()] = found.column("n").to_numpy()
    return np.log((n[CONSTANT] + 1) / (n + 1))


def fit(examples: DataFrame, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """(inverse document frequencies, weights) from ``examples`` (text, label), labels being 0 to ``classes`` - 1."""
    examples = examples.select("text", F.col("label").cast("int").alias("label"))
    examples = examples.coalesce(2 * examples.sparkSession.sparkContext.defaultParallelism)
    idf = _idf(examples.select("text"))
    weights = np.zeros((CONSTANT + 1, classes), np.float32)
    squares = np.full_like(weights, 1e-3)
    names = [f"{kind}{i}" for kind in "ws" for i in range(classes)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, sums, seen = weights.copy(), squares.copy(), np.zeros(CONSTANT + 1)
        for batch in _slices(batches):
            vectors, labels = Vectors(batch.column(0), idf), np.asarray(batch.column(1))
            seen += np.bincount(vectors.feature, minlength=len(seen))
            _learn(vectors, labels, mine, sums)
        places = np.flatnonzero(seen)
        # A feature's weights count by the number of texts that have it.
        values = np.c_[mine[places], sums[places]].astype(np.float64) * seen[places, None]
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(seen[places]), *map(pa.array, values.T.copy())],
                                         ["feature", "seen", *names])

    schema = ", ".join(["feature long", "seen double", *(f"{name} double" for name in names)])
    for _ in range(ROUNDS):
        found = examples.mapInArrow(run, schema).groupBy("feature").agg(
            *((F.sum(name) / F.sum("seen")).alias(name) for name in names)).toArrow()  # at most one row per feature
        places = found.column("feature").to_numpy()
        values = np.stack([found.column(name).to_numpy() for name in names], 1)
        weights[places], squares[places] = values[:, :classes], values[:, classes:]
    return idf, weights


def predict(texts: DataFrame, key: str, idf: np.ndarray, weights: np.ndarray) -> DataFrame:
    """(``key``, label): the likeliest label of each of ``texts`` (``key``, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            if batch.num_rows:
                best = Vectors(batch.column(1), idf).scores(weights, 0, batch.num_rows).argmax(1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best.astype(np.int32))], [key, "label"])

    return texts.select(key, "text").mapInArrow(run, f"`{key}` {texts.schema[key].dataType.simpleString()}, label int")
