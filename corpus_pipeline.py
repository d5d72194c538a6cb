"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept, as written to the shared folder, so
a lost executor or a restart costs one stage at most. ``run`` goes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import packing, personal, repeats, shingle_join, toxicity
from marketlens.llm.jobs import tokenizer_file
from marketlens.llm.rows import read_table, split_by_partner, with_row_numbers
from marketlens.session import run_folder


def _bare(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns as one, so that no column of a stage clashes with theirs."""
    return docs.select("doc_id", "text", F.struct([c for c in docs.columns if c != "text"]).alias("__columns"))


def _whole(bare: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` again, with the column ``text`` of ``bare`` as the text."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")} if text != "text" else {"text": F.col("text")}
    return bare.select([new[c].alias(c) if c in new else F.col("__columns")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the classifier does not hold to be toxic."""
    labels = read_table(spark, sf_dir, "labels")
    weights = toxicity.fit(toxicity.training_rows(docs, labels))
    return _whole(toxicity.score(_bare(docs), weights).where("score < 0.5"), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id. Rows that repeat
    an id or have none are documents like all others."""
    rows = with_row_numbers(_bare(docs), "doc_id", "text", "row_id")
    groups = shingle_join.similar_groups(rows, "row_id")
    copies = groups.where("component_id != row_id").select(F.col("row_id").alias("id")).checkpoint()
    touched, others = split_by_partner(rows, copies, "row_id")
    return _whole(others.unionByName(touched.join(copies, F.col("row_id") == F.col("id"), "left_anti")), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; a text may become empty."""
    return _whole(repeats.remove_repeats(_bare(docs), as_text=True), docs, "kept")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    return _whole(personal.find(_bare(docs), personal.fit(docs), masked=True), docs, "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all pieces and their places in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeats),
    ("pii", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
