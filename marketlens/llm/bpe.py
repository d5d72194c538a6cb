"""Byte-pair encoding as a streaming transducer, and its decoder.

A merge list fixes which tokens may stand side by side: ``a`` then ``b`` is a legal pair when
encoding their joined symbols gives exactly ``a, b``. A token sequence is the encoding of its
text exactly when every adjacent pair is legal, so the encoding of every prefix has one known
last token, and that token depends only on a window as long as the longest token. The
transducer reads symbol by symbol, keeps that window, and emits tokens as soon as every
continuation agrees on them; its memory does not grow with the length of the input.
"""

from __future__ import annotations

import codecs
import functools
import json
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator

import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from marketlens.llm.rows import with_results

#: Distinct words whose encoding a task remembers; the table is emptied when it is full.
REMEMBERED_WORDS = 600_000
#: A lone full stop or comma at a word's end, which is a token of its own.
SENTENCE_STOP = re.compile(r"[.,](?<=[a-z][.,])(?=\s|\Z)")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: visible
    Latin-1 characters stand for themselves, the others take characters from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class Merges:
    """A vocabulary with its merge list, and the lookahead that the list needs."""

    def __init__(self, vocab: dict[str, int], merges: Iterable, word_end: str | None):
        self.vocab, self.word_end = vocab, word_end or ""
        pairs = (tuple(m.split(" ", 1)) if isinstance(m, str) else tuple(m) for m in merges)
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        #: Symbols after which a token can no longer change: the longest token's length.
        self.lookahead = max(map(len, map(self._bare, vocab)), default=1)
        self._legal: dict[tuple[str, str], bool] = {}

    def _bare(self, token: str) -> str:
        return token.removesuffix(self.word_end) if self.word_end else token

    def _symbols(self, token: str) -> list[str]:
        bare = self._bare(token)
        return [*bare[:-1], bare[-1] + token[len(bare):]] if bare else [token]

    def _merged(self, symbols: list[str]) -> list[str]:
        """Apply the merge list to a few symbols, lowest rank first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def legal(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` (the empty ``left``: may start a text)."""
        key = (left, right)
        known = self._legal.get(key)
        if known is None:
            if len(self._legal) > 500_000:
                self._legal.clear()
            want = [t for t in key if t]
            known = self._merged([s for t in want for s in self._symbols(t)]) == want
            self._legal[key] = known
        return known

    def transduce(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of a stream of symbols, each emitted once no later symbol can change it.

        Every symbol is one character; the last one of a word also carries the word's end mark.
        """
        vocab, known = self.vocab, self._legal
        window = ""  # the symbols read and not yet emitted
        last: list[str] = []  # for each of them, the last token of the text up to it, if one ends there
        before = ""  # the last emitted token
        for symbol in symbols:
            window += symbol
            size = len(last)
            token = ""
            for start in range(size, max(size - self.lookahead, -1), -1):
                text = window[start:]
                if text in vocab:
                    left = last[start - 1] if start else before
                    if left or not start:
                        fits = known.get((left, text))
                        if fits or fits is None and self.legal(left, text):
                            token = text
                            break
            last.append(token)
            if size >= 2 * self.lookahead:
                done = self._agreed(last)
                for token in self._back(last, done):
                    yield token
                    before = token
                window = window[done:]
                del last[:done]
        yield from self._back(last, len(last))

    def _agreed(self, last: list[str]) -> int:
        """The last boundary through which the encodings of all recent prefixes pass."""
        ends = {i for i in range(len(last) - self.lookahead + 1, len(last) + 1) if last[i - 1]}
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(self._bare(last[end - 1])))
        return ends.pop() if ends else 0

    def _back(self, last: list[str], end: int) -> list[str]:
        """The tokens up to the boundary ``end``, found from there backwards."""
        tokens = []
        while end > 0:
            token = last[end - 1]
            if token:
                tokens.append(token)
            end -= len(self._bare(token)) or 1
        return tokens[::-1]


class WordEncoder:
    """Encodes whole texts by a tokenizer definition that lower-cases and drops white space.

    The definition is the JSON of the tokenizers library with the NFC, white space and
    lower-case normalizers, a splitting pattern and byte-level symbols. No token spans white
    space, so a text is a stream of words, and a word met before is looked up.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.bytes = byte_symbols()
        self.token_text = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = []
        parts = self.special_pattern.split(word) if "<" in word and self.special_pattern else [word]
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
                continue
            plain = self._plain(part)
            for piece in [plain] if plain.isalpha() and plain.isascii() and plain else self.split.findall(plain):
                symbols = piece if piece.isascii() and piece.isprintable() else "".join(
                    map(self.bytes.__getitem__, piece.encode("utf-8", "replace")))
                tokens = self.merges.transduce([*symbols[:-1], symbols[-1] + self.merges.word_end])
                ids += map(self.merges.vocab.__getitem__, tokens)
        return struct.pack(f"<{len(ids)}I", *ids)

    @staticmethod
    def _plain(text: str) -> str:
        """Composed and lower-cased; sigma without its special form at a word's end."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, text: str) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not any(s in text for s in self.special):
            # Fewer different words to look up: one letter case, and a stop apart from its word.
            text = SENTENCE_STOP.sub(r" \g<0>", self._plain(text))
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python, not to the pattern
            words = [w for w in re.split(r"[^\S\x1c-\x1f]+", text) if w]
        else:
            words = text.split()
        known = self.known
        new = set(words).difference(known)
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = set(words)
        for word in new:
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


class Decoder:
    """Turns token ids back into text, incrementally.

    With ``byte_level`` the tokens' bytes pass through an incremental UTF-8 state machine, so a
    character split over two tokens comes out whole and broken bytes become U+FFFD. Without it
    the tokens' own texts are joined by single spaces, as the tokenizers library decodes a
    definition that names no decoder.
    """

    def __init__(self, token_text: dict[int, str], byte_level: bool):
        self.byte_level = byte_level
        back = {c: b for b, c in enumerate(byte_symbols())}
        self.table = {i: bytes(back[c] for c in t) if byte_level and all(c in back for c in t)
                      else t.encode() for i, t in token_text.items()}

    def stream(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Text pieces for chunks of packed ids, ready as soon as their characters are whole."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        joint, lead = (b"", b"") if self.byte_level else (b" ", b"")
        for ids in chunks:
            if ids:
                numbers = memoryview(ids).cast("I")
                yield machine.decode(lead + joint.join(map(self.table.__getitem__, numbers)))
                lead = joint
        yield machine.decode(b"", True)

    def decode(self, ids: bytes, chunk_bytes: int = 1 << 18) -> str:
        return "".join(self.stream(ids[i:i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)))


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> tuple[WordEncoder, Decoder]:
    """One encoder and decoder per Python worker, kept over its tasks with the words they know."""
    with open(path, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    return encoder, Decoder(encoder.token_text, byte_level=False)


def share_file(df: DataFrame, path: str) -> str:
    """Give every executor a copy of a small definition file; returns its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_and_decode(df: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """``df`` with ``ids`` (binary: little-endian unsigned 32-bit token ids of the whole text)
    and ``decoded`` (the text that those ids decode to).

    ``tokenizer`` is the path of a tokenizer definition that WordEncoder accepts. NULL counts as
    the empty text, which has no ids. Columns named ``ids`` or ``decoded`` are replaced; all
    others, and repeated rows, are kept.
    """
    name = share_file(df, tokenizer)

    def start():
        encoder, decoder = load_encoder(SparkFiles.get(name))

        def compute(texts: list[str]) -> list:
            ids = [encoder.encode(t) for t in texts]
            return [ids, [decoder.decode(i) for i in ids]]
        return compute

    return with_results(df, column, "ids binary, decoded string", start)
