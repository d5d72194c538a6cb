"""Packs token pieces into sequences of a fixed length by exact complements.

Which sequences to form depends only on how many pieces there are of each length, a table with
at most one row per length whatever the input's size. The plan is made from that table; the
pieces themselves are numbered within their length and look their place up in the plan.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.bpe import byte_symbols, share_file
from marketlens.llm.rows import SLICE_ROWS
from marketlens.session import ensure_checkpoint_dir

#: Splits a text into the stretches within which byte-level merges happen.
STRETCHES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of one length are numbered in this many groups, so that a common length is no hot key.
NUMBERING_GROUPS = 32


#: White space too long for the splitting pattern, whose search for its end takes memory per character.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}+")


def around_long_spaces(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in parts, and whether a part is one very long white space. Parts end where stretches
    do: the last character of white space goes with what follows."""
    at = 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        yield from ((text[at:space.start()], False), (text[space.start():end], True))
        at = end
    yield text[at:], False


@functools.lru_cache(maxsize=4)
def load_byte_encoding(path: str, stretches: str = STRETCHES) -> tuple[tiktoken.Encoding, set[str]]:
    """The byte-level BPE of a tokenizers definition, and its special tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    back = {c: b for b, c in enumerate(byte_symbols())}
    ranks = {bytes(back[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("pieces", pat_str=stretches, mergeable_ranks=ranks,
                             special_tokens=special), set(special)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", column: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece of every document: ``id_col``, piece, start, length, ids_crc32, and with
    ``keep_ids`` the ids themselves (binary, little-endian unsigned 32-bit).

    A document is its token ids followed by ``end_id``; NULL counts as the empty text. Only a
    document longer than ``capacity`` is cut: into full pieces, the first taking what is over.
    """
    name = share_file(docs, tokenizer)
    source = docs.select(id_col, F.col(column).alias("__text"))
    fields = [source.schema[0].simpleString().replace(":", " ", 1),
              "piece int, start long, length long, ids_crc32 long"] + ["ids binary"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, special = load_byte_encoding(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                owner, rows, packed = [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    text = text or ""
                    ids = []
                    for some, is_space in around_long_spaces(text):
                        if is_space:
                            ids += load_byte_encoding(SparkFiles.get(name), r"\s+")[0].encode_ordinary(some)
                        else:
                            ids += (encoding.encode(some, allowed_special=special) if "<|" in some
                                    else encoding.encode_ordinary(some))
                    ids.append(end_id)
                    data = memoryview(np.array(ids, "<u4").tobytes())
                    first = len(ids) % capacity or capacity
                    cuts = [0, *range(first, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        owner.append(i)
                        rows.append((k, a, b - a, zlib.crc32(data[4 * a:4 * b])))
                        if keep_ids:
                            packed.append(bytes(data[4 * a:4 * b]))
                numbers = np.array(rows, np.int64).reshape(-1, 4)
                columns = [part.column(0).take(pa.array(owner, pa.int64())),
                           pa.array(numbers[:, 0].astype(np.int32)), *map(pa.array, numbers.T[1:])]
                names = [id_col, "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(packed, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return source.mapInArrow(run, ", ".join(fields))


def best_fit_plan(rest: list[tuple[int, int]], capacity: int) -> list[tuple[list[int], int]]:
    """Best fit for (length, number) in descending order, over groups of sequences with equal
    contents; returns the lengths in each sequence of a group and the group's size."""
    open_: dict[int, list[tuple[list[int], int]]] = {}  # free room -> sequences with that room
    for length, n in rest:
        while n:
            room = min((r for r in open_ if r >= length), default=None)
            if room is None:
                fit = min(capacity // length, n)
                lengths, m = [length] * fit, n // fit
                room = capacity
            else:
                lengths, have = open_[room].pop()
                if not open_[room]:
                    del open_[room]
                fit, m = 1, min(n, have)
                if have > m:
                    open_.setdefault(room, []).append((lengths, have - m))
                lengths = [*lengths, length]
            n -= fit * m
            open_.setdefault(room - fit * length, []).append((lengths, m))
    return [x for group in open_.values() for x in group]


def exact_complement_plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Sequences to form, as (lengths in one sequence, number of such sequences).

    Longest first, each length looks for one, two or three other lengths that fill its gap
    exactly, and takes as many such sets as the counts allow. Lengths without an exact
    complement are packed by best fit at the end.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[list[int], int]] = []
    rest: list[tuple[int, int]] = []

    def times(lengths: list[int]) -> int:
        return min(int(left[x]) // lengths.count(x) for x in set(lengths))

    def pair(gap: int, others: list[int]) -> list[int] | None:
        """Two lengths with the sum ``gap``; the larger as large as can be."""
        here = left[1:gap] > 0
        for a in np.flatnonzero(here & here[::-1])[::-1] + 1:
            if 2 * a < gap:
                break
            if times(found := [*others, int(a), gap - int(a)]):
                return found
        return None

    def fill(length: int) -> list[int] | None:
        gap = capacity - length
        if gap == 0 or gap > 0 and times([length, gap]):
            return [length, gap] if gap else [length]
        if found := pair(gap, [length]):
            return found
        here = (left[:gap + 1] > 0).astype(np.float32)
        sums = np.convolve(here, here)[:gap + 1] > 0.5  # the sums of two lengths that are left
        for a in np.flatnonzero((here > 0) & sums[::-1])[::-1]:
            if 3 * a < gap:
                break
            if found := pair(gap - int(a), [length, int(a)]):
                return found
        return None

    for length in range(capacity, 0, -1):
        while left[length]:
            lengths = fill(length)
            if lengths is None:
                rest.append((length, int(left[length])))
                left[length] = 0
                break
            n = times(lengths)
            for x in lengths:
                left[x] -= n
            plan.append((lengths, n))

    plan += best_fit_plan(rest, capacity)
    # With few pieces the exact sets can use up what other lengths need.
    plain = best_fit_plan(sorted(counts.items(), reverse=True), capacity)
    return min(plan, plain, key=lambda p: sum(n for _, n in p))


def pack(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with sequence_id and offset: their place in gapless sequences of at most
    ``capacity``. ``length`` must lie between 1 and ``capacity``, and ``order`` name the columns
    that tell pieces apart.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.withColumn("__group", F.pmod(F.xxhash64(order[0]), F.lit(NUMBERING_GROUPS)).cast("int"))
    pieces = pieces.checkpoint(eager=True)  # small rows; texts are tokenised once
    table = np.zeros((capacity + 1, NUMBERING_GROUPS), np.int64)
    for length, group, n in pieces.groupBy("length", "__group").count().collect():  # bounded by both
        table[length, group] = n
    before = np.cumsum(table, axis=1) - table
    totals = table.sum(axis=1)
    plan = exact_complement_plan({i: int(n) for i, n in enumerate(totals) if n}, capacity)

    # For each length, the stretches of its numbering that fill the same place of a sequence.
    taken = np.zeros(capacity + 1, np.int64)
    runs, sequence = [], 0
    for lengths, n in plan:
        offset = 0
        for x in lengths:
            runs.append((x, taken[x], sequence, offset))
            taken[x] += n
            offset += x
        sequence += n
    places = np.array(sorted(runs), np.int64).reshape(-1, 4)
    shift = int(totals.max(initial=0)) + 1
    keys = places[:, 0] * shift + places[:, 1]

    numbered = pieces.withColumn("__n", F.row_number().over(
        Window.partitionBy("length", "__group").orderBy(*order)).cast("long"))
    kept = [f for f in pieces.schema.fields if f.name not in ("__group", "sequence_id", "offset")]
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + ["sequence_id long, offset long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            number = batch.column("__n").to_numpy() - 1 + before[length, batch.column("__group").to_numpy()]
            at = np.searchsorted(keys, length * shift + number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept]
                + [pa.array(places[at, 2] + number - places[at, 1]), pa.array(places[at, 3])],
                [f.name for f in kept] + ["sequence_id", "offset"])

    return numbered.mapInArrow(run, fields)
