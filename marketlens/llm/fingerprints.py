"""Document fingerprints by a randomised edit embedding.

All texts take the same random walk: at each step a coin shared by all texts, which depends on
the step and on the character just read, decides whether to read on or to stay. Two texts that
differ by an edit soon walk in step again, so a small edit distance becomes a small number of
steps at which the walks see different text. A fingerprint samples the walk at regular steps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import SLICE_ROWS, with_results
from marketlens.operators.graph import connected_components, undirected_adjacency

#: A walk of about 2n steps over n characters is sampled at up to about so many steps.
SAMPLES = 256
#: Characters that one sample looks at.
GRAM = 4
PERIOD = 4096
_COINS = np.random.RandomState(20).randint(0, 2, (PERIOD, 256)).astype(np.uint8)
_FEW = 24  # texts still walking for which plain steps are quicker than array steps


def _walk(texts: list[str]) -> list[str]:
    """The fingerprint of each text: the scale of its sampling steps and one digit per sample."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    points = np.frombuffer("".join(texts[i] + "\0" * GRAM for i in order).encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = ((points * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
    grams = points[:len(points) - GRAM + 1].copy()
    for k in range(1, GRAM):
        grams = grams * np.uint32(0x85EBCA6B) + points[k:len(points) - GRAM + 1 + k]
    digits = ((grams * np.uint32(0xC2B2AE35)) >> np.uint32(28)).astype(np.uint8)

    at = np.concatenate([[0], np.cumsum(sizes + GRAM)[:-1]]).astype(np.int64)
    ends = at + sizes
    scale = np.maximum(0, np.ceil(np.log2(np.maximum(1, 2 * sizes) / SAMPLES))).astype(np.int64)
    samples = np.full((len(texts), 4 * SAMPLES), 16, np.uint8)  # 16: the walk has ended
    # Texts are sorted by length, so those sampled at a step are the last ones of a lower scale.
    first = [int(np.searchsorted(-scale, -k)) for k in range(int(scale.max(initial=0)) + 1)]
    walking = np.flatnonzero(sizes > 0)
    step = 0
    while len(walking) > _FEW:
        for _ in range(64):
            here = at[walking]
            zeros = (step & -step).bit_length() - 1 if step else len(first) - 1
            low = np.searchsorted(walking, first[min(zeros, len(first) - 1)])
            if low < len(walking):
                who = walking[low:]
                column = step >> scale[who]
                fits = (column < samples.shape[1]) & (here[low:] < ends[who])
                samples[who[fits], column[fits]] = digits[here[low:][fits]]
            at[walking] = np.minimum(here + _COINS[step % PERIOD][symbols[here]], ends[walking])
            step += 1
        walking = walking[at[walking] < ends[walking]]
    coins = _COINS.tobytes()
    for i in walking:
        here, end, k, t = int(at[i]), int(ends[i]), int(scale[i]), step
        base = here
        text, seen, mask = symbols[base:end].tobytes(), samples[i], (1 << k) - 1
        here, size = 0, end - base
        while here < size:
            if not t & mask and t >> k < len(seen):
                seen[t >> k] = digits[base + here]
            here += coins[(t % PERIOD << 8) + text[here]]
            t += 1
    found = [""] * len(texts)
    for row, i in enumerate(order):
        seen = samples[row]
        found[i] = f"{int(scale[row]):02d}:" + "".join(map("0123456789abcdef".__getitem__, seen[seen < 16]))
    return found


def fingerprint(docs: DataFrame, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of the whole text, in a column ``name`` that is replaced if
    there is one. Equal texts have equal fingerprints; NULL counts as the empty text."""
    return with_results(docs, column, f"`{name}` string", lambda: lambda texts: [_walk(texts)], slice_rows=16 * SLICE_ROWS)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints, 0 to 1; 1 for two empty texts.

    Texts of different length are sampled at different steps; the finer one is thinned to the
    steps of the other. Samples that one walk alone has count as different.
    """
    scale = F.greatest(F.substring(a, 1, 2), F.substring(b, 1, 2)).cast("int")

    def thinned(x: Column) -> Column:
        every = F.expr("1").cast("int") * F.pow(F.lit(2), scale - F.substring(x, 1, 2).cast("int")).cast("int")
        return F.filter(F.split(F.substring(x, 4, 8 * SAMPLES), ""), lambda c, i: (c != "") & (i % every == 0))

    def share(x: Column, y: Column) -> Column:
        equal = F.size(F.filter(F.zip_with(x, y, lambda p, q: p == q), lambda e: e))
        longest = F.greatest(F.size(x), F.size(y))
        return F.when(longest == 0, F.lit(1.0)).otherwise(equal / longest)
    return F.when(a == b, F.lit(1.0)).otherwise(share(thinned(a), thinned(b)))


def near_groups(docs: DataFrame, key: str = "doc_id", threshold: float = 0.8, bands: int = 24,
                digits: int = 6) -> DataFrame:
    """(``key``, group_id) of fingerprinted ``docs``: documents linked by likeness.

    Each of ``bands`` bands samples ``digits`` digits at fixed places; in every bucket of equal
    samples each document is compared with the bucket's first, and kept links are followed to
    groups. ``group_id`` is the group's smallest key; keys must be distinct.
    """
    places = np.random.RandomState(21).randint(0, SAMPLES // 2, (bands, digits)) + 4
    keys = F.array(*[F.concat(F.lit(f"{i}:"), F.substring("fingerprint", 1, 3), *[
        F.substring(F.col("fingerprint"), int(p), 1) for p in row]) for i, row in enumerate(places)])
    buckets = docs.select(F.col(key).alias("id"), "fingerprint", F.explode(keys).alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min(F.struct("id", "fingerprint")).alias("head"), F.count("id").alias("n"))
    links = (buckets.join(heads.where("n > 1"), "bucket").where("id != head.id")
             .where(likeness(F.col("fingerprint"), F.col("head.fingerprint")) >= threshold)
             .select(F.col("id").alias("a"), F.col("head.id").alias("b")))
    groups = connected_components(undirected_adjacency(links))
    return docs.select(key).join(groups.withColumnRenamed("node", key), key, "left").select(
        key, F.coalesce("component", key).alias("group_id"))
