"""Held-out quality of the learned models and shape of the segmentations."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import wording
from marketlens.plans.warehouse import Warehouse


def test_words_are_letters_digits_and_apostrophes():
    texts = ["Don't  STOP-now!\n2x", None, "Été—über☕️café", "", "x\u00a0y\x00z ١٢", "'", "a_b"]
    found, text = wording.words(pa.array(texts))
    want = [(i, w) for i, t in enumerate(texts) for w in re.findall(r"(?:[^\W_]|')+", (t or "").lower())]
    assert list(zip(text.tolist(), found.to_pylist())) == want
    part = wording.words(pa.array(texts)[2:5])
    assert part[0].to_pylist() == [w for i, w in want if 2 <= i < 5]


def test_words_and_pairs_are_counted():
    text, feature, count = wording.features(pa.array(["Good, good pie!", "...", None, "pie good"]))
    assert sorted(count[text == 0]) == [1, 1, 1, 1, 2] and (feature[text == 1] == wording.CONSTANT).all()
    words = lambda i: set(feature[(text == i) & (feature < wording.WORDS)])
    assert words(0) == words(3) and len(words(0)) == 2
    assert set(feature[text == 0]) != set(feature[text == 3])
    assert set(wording.features(pa.array(["?!", ""]))[1]) == {wording.CONSTANT}


def test_classifier_takes_few_passes(spark):
    """Made-up texts whose label only the order of two words tells; each label fills partitions of its own."""
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choices("the a of we it to in".split(), k=8))
    rows = [(i, f"{filler()} {('not good', 'good not')[i * 2 // 4000]} {filler()}", i * 2 // 4000) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, text string, label int").repartitionByRange(8, "id")
    spark.sparkContext.setJobGroup("few passes", "fit a classifier")
    try:
        fitted = wording.fit(df.where("id % 5 > 0"), classes=2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few passes")) <= 4 * (wording.ROUNDS + 1)
    found = wording.predict(df.where("id % 5 = 0"), "id", *fitted).collect()
    assert len(found) == 800 and sum(r.label == r.id * 2 // 4000 for r in found) >= 780


def test_recommendations_are_unreviewed_and_ranked(spark, odd):
    recs = jobs.recommend_businesses(spark, odd)
    wh = Warehouse.from_sources(spark, odd)
    reviewed = wh.fact_review.select("user_id", "business_id").distinct()
    assert recs.count() > 0
    assert recs.join(reviewed, ["user_id", "business_id"], "left_semi").count() == 0
    assert recs.groupBy("user_id").agg(F.max("rank").alias("k")).where("k > 10").count() == 0


def test_segments_cover_every_member(spark, odd):
    seg = jobs.reviewer_segments(spark, odd)
    assert seg.count() == Warehouse.from_sources(spark, odd).dim_user.count()
    clusters = jobs.cluster_businesses_by_attributes(spark, odd)
    assert clusters.select("business_id").distinct().count() == clusters.count() > 0
