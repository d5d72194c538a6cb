"""Finds personal data: fixed formats by pattern, and their variants by a semi-Markov CRF.

The patterns give exact spans of four kinds. The same spans, also rewritten in looser formats,
teach a conditional random field that scores whole candidate spans: their shape, length and the
word before them. For each stretch of words with digits or ``@`` it chooses boundaries and kinds
together, by dynamic programming over spans of at most MAX_WORDS words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import with_results

#: Kinds with a fixed format, in the order that breaks ties between spans with one start.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
MAX_WORDS = 5
#: The field is trained on at most so many stretches, from at most so many documents.
TRAINING_STRETCHES, TRAINING_ROWS = 3_000, 10_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S*")
_SECRET = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{16,}")
_DIGITS = str.maketrans("", "", " ().+-")
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the card number's check digit is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done, "email"
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[Span]:
    """(start, end, kind) of every email, ip, card and phone in its fixed format, by start."""
    spans = list(_emails(text))
    if _TRIGGER.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split(".")):
                spans.append((*m.span(), "ip"))
        for m in _CARD.finditer(text):
            digits = m[0].translate(_DIGITS)
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(m[0].translate(_DIGITS)) <= 15:
                    spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or ``@``, as word bounds without the
    punctuation around them."""
    run: list[tuple[int, int]] = []
    end = 0
    while m := _TRIGGER.search(text, end):
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        if run and start > end + 1:
            yield run
            run = []
        end = _WORD.match(text, m.start()).end()
        inner = text[start:end].rstrip(".,;:!?\"'#*$%&")
        lead = len(inner) - len(inner.lstrip("\"'"))
        run.append((start + lead, start + len(inner)))
    if run:
        yield run


def span_features(text: str, start: int, end: int) -> list[str]:
    """What a whole span looks like: its shape, exactly and run by run, its digits, its context."""
    span = text[start:min(end, start + 80)]  # the shape of a longer span is that of no entity
    shape = re.sub(r"[A-Za-z]", "a", re.sub(r"[0-9]", "9", span))
    runs = re.sub(r"(.)\1+", r"\1", shape)
    digits = shape.count("9")
    check = 13 < digits < 20 and luhn(re.sub("[^0-9]", "", span))
    before = text[max(0, start - 16):start].split()[-1:] or ["^"]
    return [f"shape {shape}" if len(shape) < 24 else "shape long", f"runs {runs[:24]}", f"digits {digits} check {check}",
            f"length {min(end - start, 40) // 4}", f"at {'@' in span} dots {min(span.count('.'), 4)}",
            f"mixed {digits > 3 and 'a' in shape and '.' not in span} {min(end - start, 16)}", f"before {before[0].lower()[-8:]}"]


class SpanField:
    """A semi-Markov conditional random field over the words of a stretch."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = defaultdict(float, weights or {})

    def _scores(self, text: str, words: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[list[str], dict[str, float]]]:
        """Features and score by kind of every span; a word outside all entities scores 0."""
        w, table = self.weights, {}
        for i in range(len(words)):
            for j in range(i + 1, min(len(words), i + MAX_WORDS) + 1):
                f = span_features(text, words[i][0], words[j - 1][1])
                table[i, j] = f, {k: -2.0 + sum(w.get((k, x), 0.0) for x in f) for k in KINDS}
        return table

    def best(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The spans and kinds with the highest joint score."""
        best = [(0.0, None)] + [(-math.inf, None)] * len(words)
        scores = self._scores(text, words)
        for j in range(1, len(words) + 1):
            best[j] = (best[j - 1][0], None)
            for i in range(max(0, j - MAX_WORDS), j):
                kind, value = max(scores[i, j][1].items(), key=lambda x: x[1])
                if best[i][0] + value > best[j][0]:
                    best[j] = (best[i][0] + value, (i, kind))
        spans, j = [], len(words)
        while j:
            if best[j][1]:
                i, kind = best[j][1]
                spans.append((words[i][0], words[j - 1][1], kind))
                j = i
            else:
                j -= 1
        return spans[::-1]

    def learn(self, text: str, words: list[tuple[int, int]], gold: dict[tuple[int, int], str], rate: float) -> None:
        """One gradient step on the log-likelihood of the given segmentation."""
        n, scores = len(words), self._scores(text, words)
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
        ahead, back = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            ahead[j] = ahead[j - 1]
            for i in range(max(0, j - MAX_WORDS), j):
                for v in scores[i, j][1].values():
                    ahead[j] = add(ahead[j], ahead[i] + v)
        for i in range(n - 1, -1, -1):
            back[i] = back[i + 1]
            for j in range(i + 1, min(n, i + MAX_WORDS) + 1):
                for v in scores[i, j][1].values():
                    back[i] = add(back[i], v + back[j])
        for (i, j), (features, by_kind) in scores.items():
            for kind, v in by_kind.items():
                step = rate * ((gold.get((i, j)) == kind) - math.exp(ahead[i] + v + back[j] - ahead[n]))
                if abs(step) > 1e-4:
                    for x in features:
                        self.weights[kind, x] += step


def variants(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """Training texts: each known span with its surroundings, as it is and in looser formats."""
    for start, end, kind in spans:
        before, after = text[max(0, start - 24):start], text[end:end + 24]
        forms = {text[start:end]}
        if kind == "phone":
            forms |= {re.sub(r"^\+[0-9]+[ -]?", "", text[start:end])}
        elif kind == "card" and end - start == 16:
            forms |= {sep.join(text[i:i + 4] for i in range(start, end, 4)) for sep in " -"}
        for form in sorted(forms):
            yield before + form + after, [(len(before), len(before) + len(form), kind)]


def fit(docs: DataFrame, column: str = "text", max_rows: int = TRAINING_ROWS,
        max_stretches: int = TRAINING_STRETCHES) -> dict[tuple[str, str], float]:
    """Weights of the field, learned from the fixed formats found in at most ``max_rows``
    different texts; without any there are no weights and the field finds nothing.

    Texts, and the stretches found in them, are chosen by their hashes, so equal tables give equal
    weights however their rows are dealt.
    """
    hashed = docs.select(F.col(column).alias("t"), F.xxhash64(column).alias("h")).where("t rlike '[0-9@]'")
    last = hashed.select("h").distinct().orderBy("h").limit(max_rows).agg(F.max("h")).first()[0]
    if last is None:
        return {}
    sample = hashed.where(F.col("h") <= last).groupBy("h").agg(F.min("t").alias("t")).select("t")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                known = base_spans(text)
                known += [(*m.span(), "secret") for m in _SECRET.finditer(text)]
                # Numbers as long as a card's that fail its check are examples of no entity.
                known += [(*m.span(), "none") for m in _CARD.finditer(text) if 13 < m.end() - m.start() < 20
                          and not any(a <= m.start() < b for a, b, _ in known)]
                found.update((t, *s) for t, (s,) in variants(text, known))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], t) for i, t in enumerate(
                (pa.string(), pa.int32(), pa.int32(), pa.string()))], ["t", "start", "end", "kind"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = sorted(row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(5))))
        field = SpanField()
        for rate in (0.3, 0.1):
            for _, text, start, end, kind in chosen:
                for words in stretches(text):
                    inside = [k for k, (a, b) in enumerate(words) if a < end and b > start]
                    gold = {(inside[0], inside[-1] + 1): kind} if inside and kind in KINDS else {}
                    if len(words) <= 12:
                        field.learn(text, words, gold, rate)
        kept = [(k, x, w) for (k, x), w in field.weights.items() if abs(w) > 0.01]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in kept], t) for i, t in enumerate(
            (pa.string(), pa.string(), pa.float64()))], ["kind", "feature", "weight"])

    columns = ["t", "start", "end", "kind"]
    chosen = (sample.mapInArrow(examples, "t string, start int, end int, kind string").distinct()
              .select(F.xxhash64(*columns).alias("h"), *columns).orderBy("h", *columns).limit(max_stretches))
    weights = chosen.coalesce(1).mapInArrow(learn, "kind string, feature string, weight double")
    return {(k, x): w for k, x, w in weights.collect()}


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The fixed-format spans, and these with the field's further spans, by start."""
    base = base_spans(text)
    more = []
    for words in stretches(text):
        free = [w for w in words if not any(a < w[1] and w[0] < b for a, b, _ in base)] if base else words
        if free:
            more += [s for s in field.best(text, free) if not any(a < s[1] and s[0] < b for a, b, _ in base)]
    order = {k: i for i, k in enumerate(KINDS)}
    return base, sorted([*base, *more], key=lambda s: (s[0], order[s[2]]))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with every span, overlapping ones as one, replaced by its kind in brackets."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find(docs: DataFrame, weights: dict[tuple[str, str], float], column: str = "text",
         masked: bool = False) -> DataFrame:
    """``docs`` with ``base_spans`` and ``all_spans``, text lists ``kind:start:end`` joined by
    commas (code points, end exclusive), and with ``masked`` also ``masked_text``.

    NULL counts as the empty text, without spans. Columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # from a bounded sample

    def start():
        field = SpanField(shared.value)
        join = lambda spans: ",".join(f"{k}:{a}:{b}" for a, b, k in spans)

        def compute(texts: list[str]) -> list:
            found = [all_spans(t, field) for t in texts]
            columns = [[join(b) for b, _ in found], [join(s) for _, s in found]]
            return columns + [[mask(t, s) for t, (_, s) in zip(texts, found)]] * masked
        return compute

    return with_results(docs, column, "base_spans string, all_spans string" + ", masked_text string" * masked, start)
