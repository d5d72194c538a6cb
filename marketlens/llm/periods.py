"""Periodic runs of words: stretches in which a text repeats the same words again and again.

A run of period ``q`` is a stretch of consecutive words in which words ``q`` apart are equal, ``q``
is the smallest such number, and no neighbouring word could be added. The texts of a batch are
compressed into one grammar: neighbouring symbols that often occur together become a new symbol,
again and again, until each stretch is a single symbol. Every run then crosses the middle of one
of these symbols, so the runs are looked for once per symbol and carried over to all places where
it stands. Of what is found, the intervals that no other one of their period contains are the runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm.rows import split_words, with_results

#: Words of the shortest run that is reported.
MIN_WORDS = 12
#: Word pairs compared at once, which bounds the memory that long texts take.
PAIRS_AT_ONCE = 1 << 20


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def candidate_stretches(ids: np.ndarray, group: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, stretch numbers) of the words that can belong to a run.

    A run of at least twice ``window`` words repeats each of its windows of that length within
    itself, so words outside repeated windows are left out, and then again in what is left.
    """
    places = np.arange(len(ids))
    while len(places) >= window:
        n = len(places) - window + 1
        mixed = group[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for k in range(window):
            mixed = (mixed ^ ids[places[k:n + k]].astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
        inside = np.flatnonzero(group[:n] == group[window - 1:])
        starts = inside[_repeated(mixed[inside])]
        cover = np.bincount(starts, minlength=len(places) + 1) - np.bincount(starts + window, minlength=len(places) + 1)
        kept = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
        if len(kept) == 0:
            break
        breaks = np.r_[False, (np.diff(places[kept]) > 1) | (np.diff(group[kept]) != 0)]
        before = len(places)
        places, group = places[kept], np.cumsum(breaks)
        if len(kept) > 0.95 * before:
            return places, group
    return np.empty(0, np.int64), np.empty(0, np.int64)


class Grammar:
    """Symbols standing for pairs of symbols, and every place in the words where one stands.

    ``first``, ``middle`` and ``end`` give a symbol's words at its first place; ``symbol`` and
    ``start`` list all places.
    """

    def __init__(self, ids: np.ndarray, group: np.ndarray):
        self.sequence = np.unique(ids, return_inverse=True)[1].astype(np.int64)
        self.starts = np.arange(len(ids))
        self.ends = self.starts + 1
        self.group = group
        self.n_symbols = int(self.sequence.max()) + 1
        self.n_words = self.n_symbols
        made = []
        while True:
            chosen, keys = self._frequent_pairs()
            if 20 * len(chosen) < len(self.sequence):
                break
            made.append(self._replace(chosen, keys))
        while True:  # what is left is joined two by two
            rank = np.arange(len(self.sequence)) - np.searchsorted(self.group, self.group)
            chosen = np.flatnonzero((self.group[1:] == self.group[:-1]) & (rank[:-1] % 2 == 0))
            if len(chosen) == 0:
                break
            made.append(self._replace(chosen, self._keys()))
        self.symbol, self.start, self.middle_at, self.end_at = (
            np.concatenate(x) if made else np.empty(0, np.int64) for x in (zip(*made) if made else [()] * 4))
        _, at = np.unique(self.symbol, return_index=True)
        self.first, self.middle, self.end = self.start[at], self.middle_at[at], self.end_at[at]
        self.symbol -= self.n_words

    def _keys(self) -> np.ndarray:
        return self.sequence[:-1] * self.n_symbols + self.sequence[1:]

    def _frequent_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of repeated pairs that occur more often than the pairs they overlap with."""
        keys = self._keys()
        if len(keys) == 0:
            return np.empty(0, np.int64), keys
        distinct, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        order = np.argsort(np.argsort(counts, kind="stable"))[inverse] + 1  # a rank of its own for each pair
        order[(self.group[1:] != self.group[:-1]) | (counts[inverse] < 2)] = 0
        # In a row of equal pairs (one symbol repeated) every second one counts.
        new = np.flatnonzero(np.r_[True, order[1:] != order[:-1]])
        step = np.arange(len(order)) - np.repeat(new, np.diff(np.r_[new, len(order)]))
        weight = 2 * order - step % 2 * (order > 0)
        before, after = np.r_[0, weight[:-1]], np.r_[weight[1:], 0]
        return np.flatnonzero((weight > before) & (weight > after)), keys

    def _replace(self, chosen: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Put one new symbol for each distinct chosen pair; returns their places."""
        distinct, symbols = np.unique(keys[chosen], return_inverse=True)
        symbols = symbols + self.n_symbols
        places = symbols, self.starts[chosen], self.ends[chosen], self.ends[chosen + 1]
        self.n_symbols += len(distinct)
        self.sequence[chosen], self.ends[chosen] = symbols, self.ends[chosen + 1]
        kept = np.ones(len(self.sequence), bool)
        kept[chosen + 1] = False
        self.sequence, self.starts, self.ends, self.group = (
            x[kept] for x in (self.sequence, self.starts, self.ends, self.group))
        return places


class Extensions:
    """How far the words from two places on, or back from them, are equal.

    Level ``k`` numbers the distinct stretches of ``2**k`` words, so a comparison takes one step per level.
    """

    def __init__(self, ids: np.ndarray, longest: int):
        self.levels = [np.unique(ids, return_inverse=True)[1].astype(np.int64)]
        while 2 << len(self.levels) - 1 <= longest:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            pairs = last[:-half] * (int(last.max()) + 1) + last[half:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))

    def ahead(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, at most ``limit``."""
        n = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.levels))):
            level, step = self.levels[k], 1 << k
            fits = np.flatnonzero(n + step <= limit)
            n[fits[level[i[fits] + n[fits]] == level[j[fits] + n[fits]]]] += step
        return n

    def back(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words before ``i`` and ``j``, at most ``limit``."""
        n = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.levels))):
            level, step = self.levels[k], 1 << k
            fits = np.flatnonzero(n + step <= limit)
            n[fits[level[i[fits] - n[fits] - step] == level[j[fits] - n[fits] - step]]] += step
        return n


def _crossing(ids: np.ndarray, grammar: Grammar, equal: Extensions, shortest: int) -> np.ndarray:
    """Rows (symbol, start, end, period) of runs across the middles of symbols, within the symbols.

    Start and end count from the symbol's first word. A run across the middle holds a whole period
    just before or just after it.
    """
    long = np.flatnonzero(grammar.end - grammar.first >= shortest)
    sizes = grammar.end[long] - grammar.first[long]
    found = [np.empty((0, 4), np.int64)]
    at = 0
    while at < len(long):
        upto = max(at + 1, int(np.searchsorted(np.cumsum(sizes[at:]), PAIRS_AT_ONCE)) + at)
        some = long[at:upto]
        at = upto
        for after in (True, False):
            room = (grammar.end - grammar.middle if after else grammar.middle - grammar.first)[some]
            room = np.minimum(room, (grammar.end - grammar.first)[some] // 2)
            s = np.repeat(some, room)
            p = np.arange(len(s)) - np.repeat(np.cumsum(room) - room, room) + 1
            middle = grammar.middle[s]
            here = ids[middle - 1] == ids[middle + p - 1] if after else ids[middle] == ids[middle - p]
            s, p, middle = s[here], p[here], middle[here]
            left = middle if after else middle - p  # the run is periodic from here on, and back from here
            ahead = equal.ahead(left, left + p, grammar.end[s] - left - p)
            back = equal.back(left, left + p, left - grammar.first[s])
            hit = ahead + back >= np.maximum(p, shortest - p)
            s, p, left, ahead, back = (x[hit] for x in (s, p, left, ahead, back))
            start = left - back - grammar.first[s]
            found.append(np.stack([s, start, start + back + ahead + p, p], 1))
    runs = np.concatenate(found)
    return _smallest_periods(runs)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each (key, start, end): that with the smallest period."""
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.r_[True, (runs[1:, :3] != runs[:-1, :3]).any(1)]] if len(runs) else runs


def find_runs(ids: np.ndarray, group: np.ndarray, shortest: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, end, period) of all runs in the numbered words ``ids``, by start and period.

    ``group`` numbers, in ascending order, the text that a word belongs to; no run leaves a text.
    """
    places, stretch = candidate_stretches(ids, group, shortest // 2)
    if len(places) == 0:
        return np.empty((0, 3), np.int64)
    words = ids[places]
    grammar = Grammar(words, stretch)
    equal = Extensions(words, int(np.bincount(stretch).max()))
    runs = _crossing(words, grammar, equal, shortest)
    # Carry the runs of each symbol over to all its places.
    order = np.argsort(grammar.symbol, kind="stable")
    low, high = (np.searchsorted(grammar.symbol[order], runs[:, 0], side) for side in ("left", "right"))
    times = high - low
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    start = grammar.start[order[np.repeat(low, times) + nth]]
    runs = np.repeat(runs, times, 0)
    runs = np.stack([runs[:, 3], start + runs[:, 1], start + runs[:, 2]], 1)
    # Of each period, keep what no other interval contains.
    runs = runs[np.lexsort((-runs[:, 2], runs[:, 1], runs[:, 0]))]
    reach = np.maximum.accumulate(runs[:, 2] + runs[:, 0] * (len(words) + 1)) if len(runs) else np.empty(0)
    new = np.r_[True, runs[1:, 2] + runs[1:, 0] * (len(words) + 1) > reach[:-1]] if len(runs) else []
    runs = runs[new]
    runs = _smallest_periods(np.stack([np.zeros(len(runs), np.int64), runs[:, 1], runs[:, 2], runs[:, 0]], 1))
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1]))]
    return np.stack([places[runs[:, 1]], places[runs[:, 2] - 1] + 1, runs[:, 3]], 1)


def collapse_runs(docs: DataFrame, column: str = "text", shortest: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the columns runs and collapsed.

    ``runs`` lists (start, length, period) of every run of at least ``shortest`` words, counted in
    words from 0, by start and period. ``collapsed`` is the text's words, joined by one space, without
    those that a run only repeats. Words are separated by ASCII white space. NULL, empty and blank
    texts have no runs and an empty ``collapsed``. Columns of ``docs`` with these names are replaced.
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def start():
        def compute(texts: list[str]) -> list[pa.Array]:
            words, starts = split_words(texts)
            ids = np.asarray(words.dictionary_encode().indices).astype(np.int64)
            doc = np.repeat(np.arange(len(texts)), np.diff(starts))
            runs = find_runs(ids, doc, shortest)
            of = doc[runs[:, 0]] if len(runs) else np.empty(0, np.int64)
            structs = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - starts[of]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                fields=list(kind))
            counts = np.r_[0, np.cumsum(np.bincount(of, minlength=len(texts)))].astype(np.int32)
            repeats = (np.bincount(runs[:, 0] + runs[:, 2], minlength=len(ids) + 1)
                       - np.bincount(runs[:, 1], minlength=len(ids) + 1))
            kept = np.cumsum(repeats[:-1]) == 0
            bounds = np.r_[0, np.cumsum(kept)][starts].astype(np.int64)
            left = pa.LargeListArray.from_arrays(pa.array(bounds), words.filter(pa.array(kept)))
            return [pa.ListArray.from_arrays(pa.array(counts), structs),
                    pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())]
        return compute

    fields = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return with_results(docs, column, fields, start)
