"""Text operators against brute-force versions, round trips and hand-made cases.

All texts, names, numbers and pages here are made up for the tests."""

import os
import random
import re
import struct
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import (
    bpe, fingerprints, main_text, packing, personal, quality, repeats, shingle_join, toxicity, urls,
)

DOCS = "doc_id long, text string, ids string, score string, kept string"


def _texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeo", k=rng.randint(2, 7))) for _ in range(300)]
    out: list[str | None] = [None, "", " \n\t", "one", "two words", "a" * 3000, "ab " * 500]
    for _ in range(25):
        text = rng.choices(words, k=rng.randint(30, 200))
        out.append(" ".join(text))
        for edits in (0, 1, 3, 12):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(_texts())], DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_tokenizers_library(docs, empty):
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    coded = bpe.encode_and_decode(docs, _file("word_bpe_49k.json"))
    for r in coded.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert bytes(r.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(empty, _file("word_bpe_49k.json")).count() == 0


def test_transducer_streams_long_words():
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    encoder, tokenizer = bpe.WordEncoder(definition), Tokenizer.from_str(definition)
    rng = random.Random(2)
    for text in ["".join(rng.choices("thenigrso", k=n)) for n in (31, 33, 64, 500)] + ["Σ<|endoftext|>É²½ it's !!"]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_byte_level_decoder_keeps_split_characters_whole():
    table = dict(enumerate(bpe.byte_symbols()))
    ids = [np.uint32(b).tobytes() for b in "é😀a".encode()]
    assert "".join(bpe.Decoder(table, byte_level=True).stream(ids)) == "é😀a"


def test_main_text_without_frame(spark):
    frame = "<nav><li>Home</li></nav><div class='cookie notice'>We use cookies</div><p>Site motto</p>"
    pages = [(1, "http://h.x/a/1", frame + "<div><p>First &amp; own\n text</div>"),
             (2, "http://h.x/a/2", frame + "<div><p>Second text</div>"), (3, None, None), (4, "http://h.x/a/3", ""),
             (5, "http://k.x/b", "<p>out<article><h1>T</h1><p>In <b>bold</b><div class=comments><p>nice</div></article>"
              "<script>var t='</p>'</script>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(1)
    assert {r.page_id: r.text for r in main_text.extract(df).collect()} == {
        1: "First & own text", 2: "Second text", 3: "", 4: "", 5: "T\n\nIn bold"}


@pytest.mark.parametrize("page", [
    "<form><p>menu<article><p>Text</article><p>more</form>",
    "<div class='content-sidebar-wrap'><p>menu</p><main><p>Text</main></div>",
    "<p class=notice>We use cookies<p>Text",
    "<div><p class=notice>We use cookies</div>Text",
    "<ul><li class=share>Send<ul><li>by mail</ul><li>Text</ul>",
    "<ul><li class=share>Send</ul><p>Text",
    "<p class=share><button>Send</button> this<script>var t = '<div>'</script></p>Text",
    "<article><p>Text<aside><article>Other</article></aside></article>",
    "<article><h2 id='share-prices'>Text</h2></article>",
    "<article><h2 id='comments'>Text</h2></article>",
    "<article><p class='social-history'>Text</p></article>",
    "<p>Text</p><div class='comments'><article>Nice</article></div>",
    "<article>Text</article><article class='related'>Other</article>",
    "<div class='main-nav'>Home</div><ul id='share-buttons'><li>Send</ul><p data-id='ad'>Text",
])
def test_frame_elements_end_where_content_begins(page):
    assert main_text.page_lines(page)[0] == ["Text"]


@pytest.mark.parametrize("partitions", [1, 7])
def test_menus_go_where_pages_have_little_else(spark, partitions):
    menu = "".join(f"<p>Menu {i}</p>" for i in range(30))
    pages = [(i, f"http://h.x/{i // 2}/{i}", f"{menu}<p>Own {i // 3}</p>") for i in range(12)]  # three copies of each
    pages += [(20, "http://k.x/", menu), (21, None, menu), (22, "http://l.x/a", "<main>Text</main>"), (22, "http://l.x/a", "<main>Text</main>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(partitions)
    whole = "\n\n".join(f"Menu {i}" for i in range(30))
    assert sorted((r.page_id, r.text) for r in main_text.extract(df).collect()) == [
        *((i, f"Own {i // 3}") for i in range(12)), (20, whole), (21, whole), (22, "Text"), (22, "Text")]
    assert main_text.extract(df.limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 5])
def test_pages_with_articles_are_compared(spark, partitions):
    """All made up. Each page has an article of its own; a teaser in an article element is on all of them."""
    teaser = "<nav>Home</nav><article><p>Read our book</p></article>"
    page = lambda i: f"{teaser}<article><p>Own {i}</p><p>As said before</p></article><p>Motto</p>"
    pages = [(i, f"http://h.x/{i}", page(i // 2)) for i in range(8)]
    pages += [(8, "http://k.x/1", page(8)), (9, "http://l.x/1", "<nav>A</nav><main>Copy</main>"),
              (10, "http://l.x/2", "<nav>B</nav><main>Copy</main>"), (11, "http://l.x/3", "<main>Copy</main><main>More</main>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(partitions)
    assert {r.page_id: r.text for r in main_text.extract(df).collect()} == {
        **{i: f"Own {i // 2}\n\nAs said before" for i in range(8)},
        8: "Read our book\n\nOwn 8\n\nAs said before", 9: "Copy", 10: "Copy", 11: "Copy\n\nMore"}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(300):
        a, b = (rng.choices("abcdef", k=rng.randint(0, 14)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = sorted(main_text.shared_lines(a, b))
        rest = iter(b)
        assert len(shared) == best[-1][-1] and all(a[i] in rest for i in shared)


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=40) + ["grumble", "snarl"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows + [(600, None, None)], "doc_id long, text string, toxic int")
    scored = toxicity.score(df, toxicity.fit(df.where("doc_id < 450"))).where("doc_id >= 450").collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in scored)


def test_toxicity_of_inflected_and_repeated_words(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    def text(mentions: int) -> str:  # a made-up slur that never takes the same ending twice
        return " ".join(rng.choices(words, k=40) + ["grumpel" + "".join(rng.choices("ijklm", k=4)) for _ in range(mentions)])
    rows = [(i, text(4 if i % 3 == 0 else i % 2), int(i % 3 == 0)) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(df, toxicity.fit(df.where("doc_id < 700"))).where("doc_id >= 700").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.97 * len(scored)


def test_quality_measures(docs, empty):
    for r in quality.judge(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert not (r.kept and r.base_failed)
    assert quality.judge(empty).count() == 0


def test_similar_groups_equal_brute_force(docs, empty):
    sets = {}
    for i, t in enumerate(_texts()):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs, size=4).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert shingle_join.similar_groups(empty).count() == 0


def test_similar_groups_with_repeated_and_missing_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(5, a), (5, b), (7, b + " more"), (9, c), (None, c), (None, "alone here"), (3, a + " more"), (8, None)]
    got = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=4, percent=85)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()), key=str) == sorted(
        [(5, 57, 3), (5, 57, 5), (7, 58, 5), (9, 57, 9), (None, 57, 9), (None, 1, None), (3, 58, 3), (8, 0, 8)], key=str)


def test_similar_groups_of_texts_from_one_template(spark):
    """Texts that share most of their words, around the threshold, at 85 %."""
    rng = random.Random(8)
    frame = [f"w{i}" for i in range(80)]
    texts = []
    for i in range(120):
        words = list(frame)
        for k in rng.sample(range(80), rng.choice((1, 2, 3))):
            words[k] = f"own{i}x{k}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k:k + 4]) for k in range(len(w) - 3)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = shingle_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=4, percent=85)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))
    assert 1 < len(set(group)) < len(group)


def test_personal_data():
    text = "Write to jo.do@mail.example.com or +1 (389) 555-5010, ip 10.0.0.256 or 10.0.0.1; card 4111 1111 1111 1111."
    assert [(k, text[a:b]) for a, b, k in personal.base_spans(text)] == [
        ("email", "jo.do@mail.example.com"), ("phone", "+1 (389) 555-5010"), ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111")]
    assert personal.mask("a 1 b", [(2, 3, "ip")]) == "a [ip] b"
    assert personal.base_spans("1" * 200_000 + "@" * 1000) == []


def test_personal_data_in_looser_formats(spark):
    """All names and numbers are made up. Weights don't depend on how rows are dealt."""
    rng = random.Random(9)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    phone = lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"
    rows = [(i, f"please call +1-{phone()} or write to user{i}@mail{i % 7}.example for {i} more") for i in range(400)]
    df = spark.createDataFrame(rows + [(400, None), (401, "")], "doc_id long, text string")
    weights = personal.fit(df.repartition(7), max_rows=150, max_stretches=200)
    assert weights and weights == personal.fit(df.repartition(2), max_rows=150, max_stretches=200)
    assert personal.fit(df.where("doc_id >= 400")) == {}
    planted = [(i, f"please call {phone()} for {i} more") for i in range(50)] + [(99, None)]
    found = personal.find(spark.createDataFrame(planted, "doc_id long, text string"), weights).collect()
    assert sum(r.all_spans == "phone:12:24" for r in found) >= 45
    assert all(r.base_spans == "" for r in found)


def test_packing_is_gapless_and_tight(docs, empty):
    pieces = packing.pack(packing.token_pieces(docs, _file("byte_bpe_50k.json"), capacity=256), capacity=256).collect()
    by_sequence: dict = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    rooms: list[int] = []
    for length in sorted((p.length for p in pieces), reverse=True):  # plain best fit
        best = min((r for r in rooms if r >= length), default=None)
        if best is not None:
            rooms.remove(best)
        rooms.append((256 if best is None else best) - length)
    assert len(by_sequence) <= len(rooms)
    assert packing.pack(packing.token_pieces(empty, _file("byte_bpe_50k.json"))).count() == 0


def test_packed_sequences_hold_their_token_ids(spark):
    texts = {1: "a few words", 2: "more words " * 1500, 3: None}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found: dict = {i: b"" for i in texts}
    for p in corpus_pipeline.pack_sequences(spark, df, "").orderBy("doc_id", "piece").collect():
        assert len(p.ids) == 4 * p.length
        found[p.doc_id] += bytes(p.ids)
    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[i] == struct.pack(f"<{len(ids)}I", *ids)


def test_url_rules_and_words(spark):
    pages = [(1, "https://a.net/x"), (2, "http://www.Example.net/en/1?q"), (3, "no address"), (4, None),
             (5, "http://cheappills.example.org/en/"), (6, "http://good.example.org/en/"), (7, "http://b.org/fr/#a")]
    df = spark.createDataFrame([(i, u, "<p>cheap pills cheap pills good</p>") for i, u in pages],
                               "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(df).collect()}
    assert got[1] == ("a.net", "/x", "net/", "block") and got[2] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert got[3] == got[4] == ("", "", None, "allow") and got[7][2:] == ("org/fr/", "allow")
    assert (got[5][3], got[6][3]) == ("block", "allow")


def test_fingerprints_follow_edits(docs):
    texts = _texts()
    marks = fingerprints._walk([t or "" for t in texts])
    assert marks == [fingerprints._walk([t or ""])[0] for t in texts]  # whatever else is in the batch
    groups = {r.doc_id: r.group_id for r in fingerprints.near_groups(fingerprints.fingerprint(docs)).collect()}
    assert groups[7] == groups[8] == groups[9] and groups[7] != groups[12]


def _without_repeats(texts: list[str | None]) -> dict[int, bytes]:
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        cover = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                cover[k:k + 100] = True
            seen.add(data[k:k + 100])
        want[i] = np.frombuffer(data, np.uint8)[~cover].tobytes()
    return want


def test_repeats_equal_brute_force(docs, empty):
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == _without_repeats(_texts())
    assert repeats.remove_repeats(empty).count() == 0


def test_passage_shared_in_many_surroundings(spark, monkeypatch):
    rng = random.Random(6)
    passage, *others = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(121))
    texts = [a[:rng.randrange(300)] + passage + b for a, b in zip(others[::2], others[1::2])] + _texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    monkeypatch.setattr(repeats, "LARGE", 4)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(df).collect()} == _without_repeats(texts)


def test_repeated_and_missing_ids_keep_one_copy(spark):
    rng = random.Random(5)
    a, b, c = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(3))
    rows = [(5, a), (5, a), (None, a), (None, b), (None, b), (7, b), (8, None), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in repeats.remove_repeats(df).collect())
    assert kept == [(0, "")] * 4 + [(5, ""), (5, a), (7, b), (8, "")]
    one = corpus_pipeline.keep_one_of_similar(spark, df, "").where("text is not null").collect()
    assert sorted((r.doc_id, r.text) for r in one) == [(5, a), (7, b)]
    # No room above the largest id.
    high = df.unionByName(spark.createDataFrame([(2**63 - 1, c), (2**63 - 1, c)], df.schema))
    assert sorted(bytes(r.kept).decode() for r in repeats.remove_repeats(high).collect()) == sorted([a, b, c] + [""] * 7)
