"""Similarity join of documents by the Jaccard similarity of their word shingles.

Shingles have one global order, rare ones first. Two sets that are similar enough share a
shingle among the first few of both in this order, so only documents that share one of these are
compared. A comparison stores the sets of a block in a trie in that order and walks it with the
other set: documents that begin alike share their partial overlap, and a branch is left as soon
as its remaining shingles cannot bring the overlap that is needed.

Equal sets are compared once. Documents already linked through others need no direct comparison,
so a large group of near copies costs about one comparison per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import WordTable, release_shuffles, split_by_partner, with_row_numbers
from marketlens.operators.graph import connected_components, undirected_adjacency
from marketlens.session import ensure_checkpoint_dir

#: Slots in which shingles are counted to find the frequent ones. Any counts give right results;
#: good ones keep common passages out of the comparisons.
COUNT_BITS = 20
#: Documents compared with one other set by one trie.
BLOCK = 256
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def word_table() -> WordTable:
    return WordTable(xxhash.xxh3_64_intdigest)


def shingles(text: str, size: int, known: WordTable) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's windows of ``size`` words, A-Z lower-cased.

    A text with fewer words is one shingle; without words it has none.
    """
    words = text.encode("utf-8", "replace").lower().split()  # ASCII letters and white space only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(known.all(words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed += hashes[k:len(words) - size + 1 + k] * _FACTORS[k]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def frequent_slots(docs: DataFrame, size: int) -> np.ndarray:
    """A table over all slots: how often its shingles occur, or 0 where that is nothing unusual.

    ``docs`` has the columns id and text. Each task reports only slots far above its average.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = np.zeros(1 << COUNT_BITS, np.int64), word_table()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts[_slot(shingles(text or "", size, known))] += 1  # once per text and slot
        slots = np.flatnonzero(counts > 4 * counts.mean() + 8)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    table = np.zeros(1 << COUNT_BITS, np.int64)
    found = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table[found.column("slot").to_numpy()] = found.column("n").to_numpy()  # at most one row per slot
    return table


def ordered(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """A set in the global order: by the frequency of the slot, then by hash."""
    return hashes[np.argsort(frequent[_slot(hashes)], kind="stable")]


def shingle_sets(docs: DataFrame, size: int, percent: int, frequent) -> DataFrame:
    """(id, n, digest, first): size and digest of each set, and the shingles of which it must
    share one with any set that is at least ``percent`` similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_table()
        for batch in batches:
            n, digests, first = [], [], []
            for text in batch.column(1).to_pylist():
                hashes = shingles(text or "", size, known)
                n.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                short = len(hashes) - (percent * len(hashes) + 99) // 100 + 1 if len(hashes) else 0
                first.append(ordered(hashes, frequent.value)[:short].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int32()), pa.array(digests, pa.binary()),
                 pa.array(first, pa.list_(pa.int64()))], ["id", "n", "digest", "first"])

    return docs.select("id", "text").mapInArrow(run, "id long, n int, digest binary, first array<long>")


def sharing_groups(sets: DataFrame) -> DataFrame:
    """(g, id, n, w): groups of documents that share first shingles, and how many. Groups with
    equal members are one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b.column(i).to_numpy() for i in range(3)] for b in batches]
        if not parts:
            return
        token, ids, n = (np.concatenate(x) for x in zip(*parts))
        starts = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        sizes = np.diff(np.r_[starts, len(token)])
        mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        members = np.add.reduceat(mixed ^ (mixed >> np.uint64(30)), starts).view(np.int64)
        shared = np.flatnonzero(sizes > 1)
        _, at, counts = np.unique(members[shared], return_index=True, return_counts=True)
        weights = np.zeros(len(starts), np.int64)
        weights[shared[at]] = counts
        weights = np.repeat(weights, sizes)
        rows = weights > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(members, sizes)[rows]), pa.array(ids[rows]),
                                          pa.array(n[rows]), pa.array(weights[rows])], ["g", "id", "n", "w"])

    tokens = sets.select(F.explode("first").alias("token"), "id", "n").repartition("token").sortWithinPartitions("token")
    return tokens.mapInArrow(run, "g long, id long, n int, w long").groupBy("g", "id", "n").agg(F.sum("w").alias("w"))


def trie_overlaps(query: set[int], sets: list[list[int]], needed: list[int]) -> list[int]:
    """Overlap of ``query`` with each ordered set, or -1 where it is below the needed one.

    The sets form a trie: they are visited in order, each from the node where it leaves its
    predecessor, with the overlap counted up to there. A node whose overlap and remaining
    shingles cannot reach what is needed ends the branch.
    """
    found = [-1] * len(sets)
    before: list[int] = []
    counts = [0]  # overlap at each depth of the path to the current node
    for i in sorted(range(len(sets)), key=sets.__getitem__):
        path = sets[i]
        depth, limit = 0, min(len(counts) - 1, len(path))
        while depth < limit and path[depth] == before[depth]:
            depth += 1
        del counts[depth + 1:]
        overlap, spare = counts[depth], len(path) - needed[i]  # shingles that may be missing
        while depth < len(path) and depth - overlap <= spare:
            overlap += path[depth] in query
            depth += 1
            counts.append(overlap)
        if depth == len(path) and overlap >= needed[i]:
            found[i] = overlap
        before = path
    return found


def linked(docs: DataFrame, pairs: DataFrame, size: int, percent: int, frequent) -> DataFrame:
    """The distinct ``pairs`` (a, b) whose sets are at least ``percent`` similar."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=6)
        for batch in batches:
            packed = [packer.compress((t or "").encode()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "packed"])

    # Compressed texts take a fraction of the room of their shingles, which are hashes.
    texts = split_by_partner(docs.select("id", "text"), ids)[0].mapInArrow(compress, "id long, packed binary")
    # One document meets its partners in blocks, so that a popular one is no hot key.
    blocks = pairs.groupBy("a").agg(F.floor(F.count("b") / BLOCK).cast("int").alias("last"))
    members = pairs.join(blocks, "a").select("a", F.pmod(F.xxhash64("b"), F.col("last") + 1).cast("int").alias("block"),
                                             F.col("b").alias("id"))
    heads = blocks.select("a", F.explode(F.sequence(F.lit(0), "last")).alias("block"), F.col("a").alias("id"))
    rows = members.unionByName(heads).join(texts, "id").repartition("a", "block").sortWithinPartitions(
        "a", "block", F.col("id") != F.col("a"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, query, waiting = None, [], []
        known, unpacker = word_table(), zstandard.ZstdDecompressor()

        def flush() -> pa.RecordBatch:
            n = len(query)
            needed = [-(-percent * (n + len(s)) // (100 + percent)) for _, s in waiting]
            overlaps = trie_overlaps(set(query), [s for _, s in waiting], needed) if waiting else []
            hits = [i for (i, _), o in zip(waiting, overlaps) if o >= 0]
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array([key[0]] * len(hits) if key else [], pa.int64()),
                                               pa.array(hits, pa.int64())], ["a", "b"])
        for batch in batches:
            for i, a, block, packed in zip(*(batch.column(c).to_pylist() for c in ("id", "a", "block", "packed"))):
                text = unpacker.decompress(packed).decode()
                hashes = ordered(shingles(text, size, known), frequent.value).tolist()
                if (a, block) != key or len(waiting) == BLOCK:
                    yield flush()
                if (a, block) != key:
                    key, query = (a, block), hashes
                else:
                    waiting.append((i, hashes))
        yield flush()

    return rows.mapInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, key: str = "doc_id", column: str = "text", size: int = 5,
                   percent: int = 80) -> DataFrame:
    """(``key``, n_shingles, component_id) for every document.

    Two documents are linked when 100 * intersection >= ``percent`` * union of their sets of
    ``size``-word shingles; component_id is the smallest key reachable by links. NULL, empty and
    blank texts have no shingles and no links. Keys are whole numbers. Rows that share a key or
    have none are documents like all others; component_id is NULL where no linked one has a key.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = with_row_numbers(docs.select(F.col(key).cast("long").alias("key"), F.col(column).alias("text")),
                            "key", "text", "id")
    renamed = docs.where("key IS NULL OR id != key").select("id", "key", F.lit(True).alias("renamed")).checkpoint()
    frequent = spark.sparkContext.broadcast(frequent_slots(docs, size))
    sets = shingle_sets(docs, size, percent, frequent).checkpoint()
    classes = sets.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("id")).checkpoint()
    groups = sharing_groups(sets.join(classes.select("id"), "id", "left_semi")).checkpoint()
    release_shuffles(spark)

    # First each document with one other of about its size: of the first ones of its groups, the
    # one with which it shares most. Pairs that share little there are left to the exact test below.
    def needed(n, m):
        """Shared first shingles without which sets of these sizes, the smaller first, cannot be linked."""
        return F.ceil(percent * (n + m) / (100 + percent)) - F.ceil(percent * m / 100) + 1

    band = F.floor(F.log(F.col("n")) / float(np.log(100 / percent)))
    heads = groups.groupBy("g", band.alias("band")).agg(F.min(F.struct("id", "n")).alias("head"))
    votes = (groups.withColumn("band", band).join(heads, ["g", "band"]).where("head.id < id")
             .groupBy("head", F.col("id").alias("b"), "n").agg(F.sum("w").alias("w")))
    enough = 4 * F.col("w") >= needed(F.least("n", "head.n"), F.greatest("n", "head.n"))
    first = votes.where(enough).groupBy("b").agg(F.min(F.struct(-F.col("w"), F.col("head.id").alias("a"))).alias("best")).select(
        "best.a", "b").checkpoint()
    links = linked(docs, first, size, percent, frequent).checkpoint()
    release_shuffles(spark)
    found = connected_components(undirected_adjacency(links))

    # Then whatever is not yet connected and shares enough first shingles. All common shingles up
    # to the end of the shorter beginning are shared there, so the overlap is at most the number
    # shared plus what follows that beginning.
    placed = groups.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "g", "id", "n", "w", F.coalesce("component", "id").alias("c"))
    open_ = placed.groupBy("g").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high").select("g")
    placed = placed.join(open_, "g", "left_semi")
    # No pair can share more than either of the two shares with anyone.
    most = placed.groupBy("id").agg(F.sum("w").alias("most"))
    placed = placed.join(most, "id").checkpoint()
    x, y = placed.alias("x"), placed.alias("y")
    n, m = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    rest = (x.join(y, (F.col("x.g") == F.col("y.g")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.c") != F.col("y.c"))
                   & (100 * n >= percent * m) & (F.least("x.most", "y.most") >= needed(n, m)))
            .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
            .agg(F.sum("x.w").alias("w"), F.first(needed(n, m)).alias("needed")).where("w >= needed").select("a", "b")
            .join(first, ["a", "b"], "left_anti").checkpoint())
    release_shuffles(spark)
    more = linked(docs, rest, size, percent, frequent).checkpoint()
    release_shuffles(spark)
    if not more.isEmpty():
        found = connected_components(undirected_adjacency(links.unionByName(more)))

    by_class = classes.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", "n", F.coalesce("component", "id").alias("component_id"))
    placed = sets.select("id", "n", "digest").join(by_class, ["digest", "n"], "left").select(
        "id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    if not renamed.isEmpty():  # from numbers of rows back to keys
        placed = placed.join(renamed, "id", "left").withColumn("id", F.when(F.col("renamed"), F.col("key")).otherwise(F.col("id")))
        lowest = placed.groupBy("component_id").agg(F.min("id").alias("lowest"))
        placed = placed.join(lowest, "component_id").withColumn("component_id", F.col("lowest"))
    return placed.select(F.col("id").alias(key), "n_shingles", "component_id")
