"""Periodic runs against a direct comparison of all words at every distance. All texts are made up."""

import random

import numpy as np

from marketlens.llm.periods import collapse_runs, find_runs


def _plain_runs(words, shortest=12):
    """(start, end, period) of all runs."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(shortest, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def _looping(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5, 30])) for _ in range(rng.randint(0, 90))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 2))
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words + words[:rng.randint(0, 40)]


def test_runs_equal_a_direct_comparison():
    rng = random.Random(1)
    for _ in range(1500):
        texts = [_looping(rng) for _ in range(rng.randint(1, 6))]
        group = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        got, want, before = find_runs(np.array(sum(texts, []), np.int64), group), [], 0
        for text in texts:
            want += [(s + before, e + before, p) for s, e, p in _plain_runs(text)]
            before += len(text)
        assert [tuple(r) for r in got.tolist()] == want, texts


def test_collapsed_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " \t\n ", "a", "no break " * 12, "  é b\n" * 400, "x " * 100_000]
    texts += [rng.choice([" ", "\n", " \t "]).join(map(str, _looping(rng))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "old", 5) for i, t in enumerate(texts)], "id long, text string, runs string, extra int")
    found = collapse_runs(docs.repartition(3))
    assert set(found.columns) == {"id", "text", "extra", "runs", "collapsed"}
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (row.text or "").encode().split()
        runs = _plain_runs(words) if len(words) < 5000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == [(s, e - s, p) for s, e, p in runs]
        repeated = {i for s, e, p in runs for i in range(s + p, e)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in repeated).decode()
    assert collapse_runs(docs.limit(0)).count() == 0
