"""The whole corpus pipeline on a small folder of made-up documents."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm.packing import around_long_spaces, token_pieces


def _folder(spark, scratch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeo", k=rng.randint(2, 7))) for _ in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(60)
    texts = {i: text(rng.randint(60, 150)) for i in range(60)}
    texts[60] = texts[3]  # a copy
    texts[61] = texts[4] + " more"  # nearly one
    texts[62], texts[63] = text(80) + " " + passage + " " + text(80), text(70) + " " + passage + " " + text(90)
    texts[64] = text(50) + " write to jo.doe@example.org today " + text(50)
    texts[65], texts[66] = None, ""
    bad = ["vile scum", "rotten filth"]
    texts |= {i: " ".join(f"{text(6)} {rng.choice(bad)}" for _ in range(12)) for i in range(100, 160)}
    rows = [(i, t, len(t or ""), f"id{i}", f"kept{i}", i / 7, f"m{i}") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, id string, kept string, score double, masked_text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i >= 100)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return texts, passage


def test_pipeline_keeps_clean_documents_and_their_columns(spark, scratch):
    texts, passage = _folder(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{scratch}/{len(after)}"
        stage(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        after[name] = {r.doc_id: r for r in docs.collect()}
        for i, r in after[name].items():
            assert (r.id, r.kept, r.score, r.masked_text) == (f"id{i}", f"kept{i}", i / 7, f"m{i}")
    assert set(range(67)) <= set(after["toxicity"]) and len(after["toxicity"]) < 67 + 6
    left = after["n-gram jaccard join"].keys()
    assert {60, 61} & set(left) == set() and {3, 4, 62, 63, 64, 65, 66} <= set(left)
    cut = after["suffix-array dedup"]
    assert passage in cut[62].text and passage not in cut[63].text
    assert "jo.doe@example.org" not in after["pii"][64].text and "[email]" in after["pii"][64].text

    packed = corpus_pipeline.run(spark, scratch).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, filled = {}, {}
    for r in packed:
        pieces.setdefault(r.doc_id, {})[r.piece] = r.ids
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, r in after["pii"].items():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert b"".join(bytes(x) for _, x in sorted(pieces[i].items())) == b"".join(n.to_bytes(4, "little") for n in ids)
    assert pieces.keys() == after["pii"].keys()
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_very_long_white_space(spark):
    text = "a" + " " * 2_000_000 + "b  c\n" + "\n" * 150_000
    assert "".join(part for part, _ in around_long_spaces(text)) == text
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = sorted(token_pieces(docs, file, keep_ids=True).collect(), key=lambda r: r.piece)
    ids = Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids + [0]
    assert b"".join(bytes(r.ids) for r in found) == b"".join(n.to_bytes(4, "little") for n in ids)
