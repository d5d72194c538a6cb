"""Text quality rules run as a short-circuit cascade, all in built-in functions.

Every rule rejects on its own evidence, so a text is kept exactly when no rule rejects it and
the order of the rules changes only the work: a text that one rule rejects is spared the rest.
The order is found on a bounded sample: each rule is timed there and its rejections counted,
and the rules that reject most per second run first.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words.
SPACE = " \t\n\x0b\f\r"
#: Rules are timed and their rejections counted on at most so many rows.
SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """A named condition over the text and its measures that rejects a text when true."""

    name: str
    rejects: Column


def measures(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    A NULL text has no words. n_repeat_words counts the words that lie in a window of three
    words which occurs at least twice in the text; windows are told apart by a 64-bit hash.
    Columns with these names are replaced; others are kept.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce(F.col(column), F.lit(""))
    kept = [c for c in docs.columns if c.lower() not in made]
    step = docs.select(
        *kept, F.array_remove(F.split(text, f"[{SPACE}]+"), "").alias("__words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("__lines"),
        F.length(text).alias("__n"), F.length(F.translate(text, "#*$%&|<>", "")).alias("__plain"))
    step = step.select(
        *kept, F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        (F.col("__n") - F.col("__plain")).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.transform("__words", lambda w: F.xxhash64(w)).alias("__w"))
    # Windows with their positions, equal windows side by side.
    step = step.withColumn("__sorted", F.sort_array(F.transform(
        F.slice("__w", 1, F.greatest(F.col("n_words").cast("int") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("__w", i + 1), F.get("__w", i + 2)).alias("h"),
                              i.alias("i"))))).drop("__w")
    step = step.withColumn("__starts", F.sort_array(F.transform(
        F.filter("__sorted", lambda x, i: F.coalesce(x.h == F.get("__sorted", i + 1).h, F.lit(False))
                 | F.coalesce(x.h == F.get("__sorted", F.when(i > 0, i - 1)).h, F.lit(False))),
        lambda x: x.i))).drop("__sorted")
    covered = F.aggregate(
        F.transform("__starts", lambda s, i: F.least(F.lit(3), F.coalesce(
            F.get("__starts", i + 1) - s, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return step.withColumn("n_repeat_words", covered.cast("long")).drop("__starts")


def prose_rules(column: str = "text") -> list[Rule]:
    """Rules for running prose: no symbol noise, shouting, repeated lines or odd word lengths.

    A text without words passes them; how much text a document must have is for the caller.
    """
    text, words = F.coalesce(F.col(column), F.lit("")), F.col("n_words")
    return [
        Rule("symbols", 5 * F.col("n_symbols") > words),
        Rule("repeated lines", 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n"))),
        Rule("word length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
        Rule("shouting", 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > F.col("word_chars")),
        Rule("exclamation", 5 * F.regexp_count(text, F.lit("!!")) > words),
    ]


def cascade_order(measured: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second, most first, as seen on at most ``sample_rows`` rows."""
    sample = measured.limit(sample_rows).cache()
    sample.count()
    rate = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        rate[rule.name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda r: -rate[r.name])


def passes(rules: list[Rule]) -> Column:
    """Whether no rule rejects; a rule is evaluated only if all before it let the text pass."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(False)).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, column: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with its measures, base_failed and kept.

    base_failed: fewer than 50 words, or over half of them in repeated windows; such a text is
    not kept, and the cascade of ``rules`` (prose_rules by default) is not run on it.
    """
    measured = measures(docs.drop("base_failed", "kept"), column)
    order = cascade_order(measured, prose_rules(column) if rules is None else rules)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    return judged.withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(order)))
