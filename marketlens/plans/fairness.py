"""Business ratings with allowance for how generous their reviewers are.

Each business has a quality and each user a generosity; a review's stars are the overall mean plus both.
Their values minimise the squared errors over all reviews plus a penalty on their own squares, which
keeps those with few reviews near zero. For given qualities the best generosities follow directly, so
only the qualities are searched, by the conjugate gradient method: each round is two joins of the reviews
(one row per business and user) with current values and two grouped sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_mean
from marketlens.session import ensure_checkpoint_dir

MAX_ROUNDS = 500


def fair_business_ratings(fact_review: DataFrame, penalty: float = 5.0, tolerance: float = 1e-5) -> DataFrame:
    """(business_id, reviews, plain_stars, fair_stars) per business with a rated review.

    ``tolerance`` bounds the distance of every fair_stars from the exact solution. It is a proven bound:
    in the equations of the qualities each diagonal entry exceeds the sum of the others of its row by
    a known slack, so no quality is further off than the largest remainder divided by its slack.
    """
    ensure_checkpoint_dir(fact_review.sparkSession)
    links = (fact_review.where("stars IS NOT NULL").groupBy("business_id", "user_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")).checkpoint())
    whole = links.agg(F.sum("n"), F.sum("s")).first()
    mean = whole[1] / whole[0] if whole[0] else 0.0

    def answered(values: DataFrame, value: Column) -> DataFrame:
        """Per business, what its reviewers' best generosities take from it when users hold ``value``."""
        shares = values.select("user_id", (value / (F.col("un") + penalty)).alias("g"))
        return links.join(shares, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("g")).alias("taken"))

    per_user = links.groupBy("user_id").agg(F.sum("n").alias("un"), F.sum(F.col("s") - mean * F.col("n")).alias("excess")).checkpoint()
    per_business = links.groupBy("business_id").agg(F.sum("n").alias("bn"), F.sum("s").alias("bs"))
    slack = answered(per_user, F.col("un")).withColumnRenamed("taken", "shared")
    start = (per_business.join(answered(per_user, F.col("excess")), "business_id").join(slack, "business_id")
             .select("business_id", "bn", "bs", (F.col("bn") + penalty).alias("d"),
                     (F.col("bn") + penalty - F.col("shared")).alias("slack"), F.lit(0.0).alias("q"),
                     (F.col("bs") - mean * F.col("bn") - F.col("taken")).alias("r")))
    state = start.withColumn("p", F.col("r") / F.col("d")).checkpoint()
    remainder = [F.sum(F.col("r") * F.col("r") / F.col("d")), F.max(F.abs("r") / F.col("slack"))]
    size, worst = state.agg(*remainder).first()
    for _ in range(MAX_ROUNDS):
        if worst is None or worst <= tolerance:
            return state.select("business_id", F.col("bn").alias("reviews"), exact_mean(F.col("bs"), F.col("bn")).alias("plain_stars"),
                                (F.lit(mean) + F.col("q")).alias("fair_stars"))
        felt = links.join(state.select("business_id", "p"), "business_id").groupBy("user_id").agg(
            F.sum(F.col("n") * F.col("p")).alias("felt")).join(per_user, "user_id")
        pushed = (state.join(answered(felt, F.col("felt")), "business_id")
                  .withColumn("w", F.col("d") * F.col("p") - F.col("taken")).drop("taken").checkpoint())
        step = size / pushed.agg(F.sum(F.col("p") * F.col("w"))).first()[0]
        moved = pushed.withColumns({"q": F.col("q") + step * F.col("p"), "r": F.col("r") - step * F.col("w")}).drop("w")
        before = size
        size, worst = moved.agg(*remainder).first()
        state = moved.withColumn("p", F.col("r") / F.col("d") + (size / before) * F.col("p"))
    raise RuntimeError("fair ratings did not converge")
