"""Judges page addresses: fixed rules first, then naive Bayes over the words of the address.

Names in addresses run words together, so each name is split by a unigram Viterbi search: the
split whose words are most frequent in the pages' own text. Names, words and their weights stay
in tables that are joined; nothing that grows with the pages is held by one task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

#: Verdict by rule: a host and the beginning of a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Trades that are blocked from the start: each word counts as SEED_SHARE of all blocked words.
SEED_WORDS = ("ads", "bets", "betting", "casino", "malware", "pharmacy", "phishing", "pills", "poker", "porn",
              "spam", "viagra", "warez", "xxx")
SEED_SHARE = 0.05
MAX_WORD = 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of an address; both empty without ``://`` or for NULL."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the address, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def word_counts(pages: DataFrame, column: str = "html") -> DataFrame:
    """(word, n): how often each word of a-z, at most MAX_WORD letters, occurs in the pages."""
    table = bytes(b if 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 126 if b > 127 else 32 for b in range(256))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()),
                                              pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out
        for batch in batches:
            for html in batch.column(0).to_pylist():
                counts.update(w for w in (html or "").encode("utf-8", "replace").translate(table).split()
                              if len(w) <= MAX_WORD and b"~" not in w)
            if len(counts) > 300_000:
                yield flush()
        yield flush()

    return pages.select(column).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def viterbi(name: str, log_share: dict[tuple[int, int], float], unknown: float) -> list[str]:
    """The most probable split of ``name``; ``log_share`` has the known words by start and end.

    A letter in no known word costs ``unknown``; neighbouring ones stay together.
    """
    best = [(0.0, 0, False)] + [(-math.inf, 0, False)] * len(name)
    for end in range(1, len(name) + 1):
        best[end] = (best[end - 1][0] + unknown, end - 1, False)
        for start in range(max(0, end - MAX_WORD), end):
            share = log_share.get((start, end))
            if share is not None and best[start][0] + share > best[end][0]:
                best[end] = (best[start][0] + share, start, True)
    words, end, loose = [], len(name), ""
    while end:
        _, start, known = best[end]
        if known:
            words += [loose] * bool(loose) + [name[start:end]]
            loose = ""
        else:
            loose = name[start:end] + loose
        end = start
    return (words + [loose] * bool(loose))[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for the distinct ``names`` (column name), by the unigram ``counts``."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    parts = starts.select("name", "start", F.explode(F.sequence(F.lit(1), F.least(
        F.lit(MAX_WORD), F.length("name") - F.col("start") + 1))).alias("size"))
    known = (parts.withColumn("word", F.substring(F.col("name"), F.col("start"), F.col("size")))
             .join(counts.where((F.length("word") > 2) & (F.col("n") > 1)), "word")
             .groupBy("name").agg(F.collect_list(F.struct("start", "size", "n")).alias("known")))
    source = names.join(known, "name", "left")  # at most MAX_WORD entries for each letter of a name

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [viterbi(name, {(k["start"] - 1, k["start"] - 1 + k["size"]): math.log(k["n"] / total)
                                    for k in known or ()}, -math.log(total) - 3)
                     for name, known in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(split, pa.list_(pa.string()))], ["name", "words"])

    return source.select("name", "known").mapInArrow(run, "name string, words array<string>")


def judge(pages: DataFrame, rules: dict[str, str] | None = None, url: str = "url", html: str = "html",
          key: str = "page_id") -> DataFrame:
    """(``key``, host, path, rule, verdict) for every page.

    The classifier learns how the words of blocked addresses differ from those of all others; a
    page is blocked when addresses with its words are more often blocked than not. Words named in
    the rules are no evidence, and a page without any other word is allowed. Repeated rows stay
    repeated.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col(url))
    parsed = pages.select(key, host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map()
    parsed = parsed.withColumn("ruled", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))

    named = {w for rule in rules for w in rule.replace("/", ".").split(".") if w}
    names = F.array_except(F.regexp_extract_all(F.lower(F.concat_ws("/", "host", "path")), F.lit("[a-z]+"), F.lit(0)),
                           F.array(*[F.lit(w) for w in sorted(named)]).cast("array<string>"))
    # One row per address that differs in names or verdict, so that busy hosts weigh little.
    distinct = parsed.groupBy(names.alias("names"), "ruled").agg(F.count(F.lit(1)).alias("pages"))
    by_name = (distinct.select(F.explode("names").alias("name"), "ruled", "pages").groupBy("name")
               .agg(F.sum(F.when(F.col("ruled") == "block", F.col("pages")).otherwise(0)).alias("block"),
                    F.sum(F.when(F.col("ruled") == "block", 0).otherwise(F.col("pages"))).alias("other")))
    words = by_name.join(split_names(by_name.select("name"), word_counts(pages, html).checkpoint()), "name").checkpoint()
    seen = words.select(F.explode("words").alias("word"), "block", "other").groupBy("word").agg(
        F.sum("block").alias("block"), F.sum("other").alias("other"))
    n_block, n_other, n_words = (x or 0 for x in seen.agg(F.sum("block"), F.sum("other"), F.count("word")).first())
    prior = math.log((n_block + 1) / (n_other + 1))
    seeded = F.when(F.col("word").isin(*SEED_WORDS), SEED_SHARE * (n_block + n_other + 100)).otherwise(0.0)
    weights = seen.select("word", (F.log((F.col("block") + seeded + 1) / (n_block + n_words + 1))
                                   - F.log((F.col("other") + 1) / (n_other + n_words + 1))).alias("weight"))
    name_weights = (words.select("name", F.explode("words").alias("word")).join(weights, "word")
                    .groupBy("name").agg(F.sum("weight").alias("weight")))
    scored = (distinct.select("names").distinct().select("names", F.explode("names").alias("name"))
              .join(name_weights, "name").groupBy("names").agg(F.sum("weight").alias("score")))
    judged = parsed.withColumn("names", names).join(scored, "names", "left")
    return judged.select(key, "host", "path", "rule", F.coalesce(
        "ruled", F.when(F.col("score") + prior > 1e-9, "block").otherwise("allow")).alias("verdict"))
