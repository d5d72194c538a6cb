"""Removes passages that occur earlier in the corpus, found by sorting suffixes.

Every window of LENGTH bytes is named by one anchor inside it: the GRAM bytes with the smallest
hash. Equal windows have equal anchors, so only suffixes that begin in windows with a common
anchor are compared, and a stretch of windows with one anchor is settled at once where all of it
is repeated. For the others the suffixes themselves are sorted, deep-shallow: by their first
SHALLOW bytes like a multikey quicksort, word by word, and the remaining groups with a long
common prefix by a blind trie, which looks only at the place where a suffix leaves the group's
first one. Where very many stretches have one anchor, such as at the edges of a passage that many
documents share, their windows are told apart by hash instead, so that no task gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import SLICE_ROWS, release_shuffles, split_by_partner, with_results, with_row_numbers

LENGTH, GRAM, SHALLOW = 100, 32, 32
#: Longer texts are hashed in parts of so many windows.
PART = 1 << 22
#: Anchors with more open stretches than this have their windows dealt out one by one.
LARGE = 1000
#: Windows of such anchors whose earliest place a task remembers.
REMEMBERED_WINDOWS = 200_000
_BYTES = np.random.RandomState(31).randint(0, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = _BYTES[:8].copy()
#: One stretch of windows with a common anchor: its hash, that of all its bytes, where it lies.
ANCHOR = np.dtype([("gram", "<u8"), ("all", "<u8"), ("id", "<i8"), ("start", "<i8"), ("windows", "<i4")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def anchors(data: bytes, doc: int) -> np.ndarray:
    """The stretches of windows of ``data`` with a common anchor; none for short texts."""
    found = [_anchors(data[at:at + PART + LENGTH - 1], doc, at)
             for at in range(0, len(data) - LENGTH + 1, PART)]
    return np.concatenate(found) if found else np.empty(0, ANCHOR)


def _anchors(data: bytes, doc: int, base: int) -> np.ndarray:
    grams, size = _BYTES[np.frombuffer(data, np.uint8)], 1
    while size < GRAM:
        grams = grams[:-size] * _STEPS[size.bit_length()] + grams[size:]
        size *= 2
    # Smallest hash in each window, the first of equal ones; the place is in the low bits.
    place = np.uint64((1 << 23) - 1)
    least = (_mix(grams) & ~place) | np.arange(len(grams), dtype=np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    windows = np.diff(np.r_[first, len(least)])
    end = first + windows + LENGTH - 1 - GRAM  # where the stretch's last GRAM bytes begin
    both = windows.astype(np.uint64)
    for at in range(0, 2 * LENGTH - GRAM, GRAM):
        both = _mix(both * np.uint64(3) + grams[np.minimum(first + at, end)])
    rows = np.empty(len(first), ANCHOR)
    rows["gram"], rows["all"] = _mix(grams[(least[first] & place).astype(np.int64)]), both
    rows["id"], rows["start"], rows["windows"] = doc, first + base, windows
    return rows


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of ``data`` at ``starts`` by their first SHALLOW bytes, suffixes with
    equal first ``length`` bytes side by side, and the number of each one's group of equals.

    ``data`` must go on for at least ``length`` + 8 bytes after every start.
    """
    words = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))

    def word(at: np.ndarray) -> np.ndarray:
        return words[at].view(">u8")[:, 0].astype(np.uint64)

    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for depth in range(0, min(SHALLOW, length), 8):
        keys = word(starts[order] + depth)
        again = np.lexsort((keys, group))
        order, keys, group = order[again], keys[again], group[again]
        group = np.cumsum(np.r_[False, (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])])
    # Blind trie: each group's suffixes against its first, then by where and how they leave it.
    unsettled = np.arange(len(order))
    tails = [min(d, length - 8) for d in range(SHALLOW, length, 8)]
    final = group.copy()
    fresh = int(group[-1]) + 1 if len(group) else 0
    while len(unsettled):
        g = group[unsettled]
        head = np.r_[True, g[1:] != g[:-1]]
        first = unsettled[np.flatnonzero(head)[np.cumsum(head) - 1]]
        a, b = starts[order[unsettled]], starts[order[first]]
        leaves, how = np.full(len(unsettled), -1), np.zeros(len(unsettled), np.uint64)
        same = np.arange(len(unsettled))
        for depth in tails:
            mine = word(a[same] + depth)
            differs = mine != word(b[same] + depth)
            leaves[same[differs]], how[same[differs]] = depth, mine[differs]
            same = same[~differs]
        away = np.flatnonzero(leaves >= 0)
        if not len(away):
            break
        again = away[np.lexsort((how[away], leaves[away], g[away]))]
        new = np.r_[True, (g[again][1:] != g[again][:-1]) | (leaves[again][1:] != leaves[again][:-1])
                    | (how[again][1:] != how[again][:-1])]
        unsettled = unsettled[again]
        group[unsettled] = final[unsettled] = fresh + np.cumsum(new) - 1
        fresh += int(new.sum())
    again = np.argsort(final, kind="stable")
    return order[again], final[again]


def _later(rows: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Whether each row (with id and start) has the same keys as an earlier place's row."""
    order = np.lexsort((rows["start"], rows["id"], *keys))
    same = np.ones(len(rows), bool)
    same[:1] = False
    for k in keys:
        same[1:] &= k[order][1:] == k[order][:-1]
    later = np.empty(len(rows), bool)
    later[order] = same
    return later


def _spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """(id, start, end) with the overlapping and adjoining spans of each document joined."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    apart = np.r_[True, (ids[1:] != ids[:-1]) | (starts[1:] > ends[:-1])][:len(ids)]
    at = np.flatnonzero(apart)
    ends = np.maximum.reduceat(ends, at) if len(at) else ends
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[at], starts[at], ends)], ["id", "start", "end"])


def _dealt(rows: np.ndarray, parts: int) -> pa.RecordBatch:
    """Anchors as one packed row for each part of the hash range that has any."""
    part = (rows["gram"] % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    rows, part = rows[order], part[order]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
    packed = [b"".join(np.ascontiguousarray(x[f]).tobytes() for f in ANCHOR.names) for x in np.split(rows, cuts[1:])] if len(rows) else []
    return pa.RecordBatch.from_arrays([pa.array(part[cuts]), pa.array(packed, pa.binary())], ["part", "packed"])


def _undealt(packed: bytes) -> np.ndarray:
    rows = np.empty(len(packed) // ANCHOR.itemsize, ANCHOR)
    at = 0
    for name in ANCHOR.names:
        kind = ANCHOR[name]
        rows[name] = np.frombuffer(packed, kind, len(rows), at)
        at += kind.itemsize * len(rows)
    return rows


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, start, end): the bytes of ``docs`` (id, text) covered by windows of LENGTH bytes that
    begin earlier, too: in a document with a smaller id, or before in the same one. Spans of one
    document may overlap."""
    spark = docs.sparkSession
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    most = LARGE

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * SLICE_ROWS):
                some = batch.slice(at, 4 * SLICE_ROWS)
                yield _dealt(np.concatenate([np.empty(0, ANCHOR)] + [
                    anchors((t or "").encode("utf-8", "replace"), i)
                    for i, t in zip(some.column(0).to_pylist(), some.column(1).to_pylist())]), parts)

    def match_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate([np.empty(0, ANCHOR)] + [_undealt(p) for b in batches for p in b.column(1).to_pylist()])
        rows = rows[np.argsort(rows["gram"], kind="stable")]
        new = np.r_[True, rows["gram"][1:] != rows["gram"][:-1]][:len(rows)]
        rows = rows[~(new & np.r_[new[1:], True][:len(rows)])]  # what occurs once is no repeat
        later = _later(rows, rows["all"], rows["gram"])
        done = rows[later]
        spans = _spans(done["id"], done["start"], done["start"] + done["windows"] + LENGTH - 1)
        names = ["id", "start", "end", "gram", "large"]
        yield pa.RecordBatch.from_arrays(
            [*spans.columns, pa.nulls(len(spans), pa.int64()), pa.nulls(len(spans), pa.bool_())], names)
        # First occurrences whose anchor also stands in other surroundings.
        rest = rows[~later]
        new = np.r_[True, rest["gram"][1:] != rest["gram"][:-1]][:len(rest)]
        rest = rest[~(new & np.r_[new[1:], True][:len(rest)])]
        _, which, sizes = np.unique(rest["gram"], return_inverse=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            rest["id"], rest["start"], rest["start"] + rest["windows"] + LENGTH - 1, rest["gram"].view(np.int64),
            sizes[which] > most)], names)

    found = (docs.select("id", "text").mapInArrow(find_anchors, "part long, packed binary").repartition("part")
             .mapInArrow(match_anchors, "id long, start long, end long, gram long, large boolean").checkpoint())
    release_shuffles(spark)
    settled = found.where("gram is null").select("id", "start", "end")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches to be sorted (with piece), single windows named by their hash (neither end
        nor piece), and spans of windows of which this task knows an earlier place (with end)."""
        earliest: dict[int, tuple[int, int]] = {}

        def deal_windows(data: bytes, i: int, start: int, end: int) -> Iterator[tuple]:
            spans: list[list[int]] = []
            for at in range(start, end - LENGTH + 1):
                name = xxhash.xxh3_64_intdigest(data[at:at + LENGTH]) - (1 << 63)
                if earliest.get(name, (i, at)) < (i, at):
                    if spans and spans[-1][1] == at + LENGTH - 1:
                        spans[-1][1] += 1
                    else:
                        spans.append([at, at + LENGTH])
                else:
                    earliest[name] = i, at
                    yield i, at, None, name, None
            for a, b in spans:
                yield i, a, b, i, None

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows: list[tuple] = []
                some = batch.slice(at, SLICE_ROWS)
                for i, text, stretches in zip(*(some.column(c).to_pylist() for c in range(3))):
                    data = (text or "").encode("utf-8", "replace")
                    for s in stretches:
                        if s["large"]:
                            rows.extend(deal_windows(data, i, s["start"], s["end"]))
                        else:
                            rows.append((i, s["start"], None, s["gram"], data[s["start"]:s["end"]]))
                    if len(earliest) > REMEMBERED_WINDOWS:
                        earliest.clear()
                columns = zip(*rows) if rows else [()] * 5
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["id", "start", "end", "gram", "piece"])

    def match_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list] = []

        def flush() -> pa.RecordBatch:
            data = np.frombuffer(b"".join(r[3] for r in waiting) + bytes(8), np.uint8)
            sizes = np.array([len(r[3]) for r in waiting], np.int64)
            windows = sizes - LENGTH + 1
            owner = np.repeat(np.arange(len(waiting)), windows)
            inner = np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows)
            order, group = sort_suffixes(data, (np.cumsum(sizes) - sizes)[owner] + inner, LENGTH)
            rows = np.empty(len(order), ANCHOR)
            rows["id"] = np.array([r[0] for r in waiting], np.int64)[owner[order]]
            rows["start"] = np.array([r[1] for r in waiting], np.int64)[owner[order]] + inner[order]
            rows = rows[_later(rows, group)]
            waiting.clear()
            return _spans(rows["id"], rows["start"], rows["start"] + LENGTH)
        gram = window = None
        for batch in batches:
            spans = []
            for *row, end in zip(*(batch.column(c).to_pylist() for c in ("id", "start", "gram", "piece", "end"))):
                if row[3] is None:
                    if end is not None:
                        spans.append((row[0], row[1], end))
                    elif row[2] == window:  # its earliest place came first
                        spans.append((row[0], row[1], row[1] + LENGTH))
                    else:
                        window = row[2]
                    continue
                if row[2] != gram and len(waiting) > 8_000:  # groups with one anchor stay together
                    yield flush()
                gram = row[2]
                waiting.append(row)
            if spans:
                yield _spans(*np.array(spans, np.int64).T)
        if waiting:
            yield flush()

    open_ = found.where("gram is not null").groupBy("id").agg(F.collect_list(F.struct("start", "end", "gram", "large")).alias("s"))
    texts = split_by_partner(docs.select("id", "text"), open_.select("id"))[0]
    suffixes = (texts.join(open_, "id").select("id", "text", "s").mapInArrow(
        cut_out, "id long, start long, end long, gram long, piece binary")
        .repartition("gram").sortWithinPartitions("gram", "id", "start"))
    return settled.unionByName(suffixes.mapInArrow(match_suffixes, "id long, start long, end long"))


def _cut(text: str, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The text's bytes outside ``spans``, how many lie inside, and in how many runs."""
    data = text.encode("utf-8", "replace")
    kept, done, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > done or not runs:
            kept.append(data[done:start])
            runs += 1
        done = max(done, end)
    rest = b"".join([*kept, data[done:]])
    return rest, len(data) - len(rest), runs


def remove_repeats(docs: DataFrame, key: str = "doc_id", column: str = "text", as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary: the text's UTF-8 bytes without repeated passages; with
    ``as_text`` string, without characters of which only a part is left),
    n_removed and n_spans (long: bytes removed, and in how many runs).

    A byte is removed when a string of LENGTH bytes around it begins earlier as well, in a
    document with a smaller ``key`` or before in the same one; all are judged on the input. NULL
    counts as the empty text. Keys are whole numbers; rows that repeat a key or have none are
    documents of their own, which come after all others (see with_row_numbers). Columns with the
    new names are replaced, others kept.
    """
    docs = with_row_numbers(docs, key, column)
    spans = (repeated_spans(docs.select(F.col("__id").alias("id"), F.col(column).alias("text")))
             .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("__spans")).checkpoint())
    release_shuffles(docs.sparkSession)
    touched, whole = split_by_partner(docs, spans.select("id"), "__id")
    touched = touched.join(spans.withColumnRenamed("id", "__id"), "__id", "left")
    whole = whole.withColumn("__spans", F.lit(None).cast(spans.schema["__spans"].dataType))

    def start():
        def compute(texts: list[str], spans: list) -> list:
            kept, removed, runs = zip(*map(_cut, texts, spans)) if texts else ((), (), ())
            return [[k.decode("utf-8", "ignore") for k in kept] if as_text else list(kept), list(removed), list(runs)]
        return compute

    order = whole.columns
    return with_results(whole.unionByName(touched.select(order)).drop("__id"), column,
                        f"kept {'string' if as_text else 'binary'}, n_removed long, n_spans long", start, using="__spans")
