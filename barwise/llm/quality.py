"""Text quality as a Bradley-Terry ranking learnt from preference pairs.

Each labelled good text is preferred to each labelled poor one. Logistic regression on the differences of their
features gives every text a score on one scale, and the share of poor texts among the labels sets the quantile at
which the scale is cut. All labelled texts count: their features are summed along the scale by Spark, and only those
sums, as many at any size, are paired with each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from barwise.llm.labelled import held_out
from barwise.llm.words import encoded, window_hashes, word_hashes

SCALE_POINTS = 1_001
FEATURES = ("capitals", "symbols", "digits", "adjacent repeats", "repeated phrases", "long words", "one-letter words")

_SYMBOLS = np.frombuffer(b"#$%&*+<=>@[\\]^_`{|}~!/", np.uint8)


def text_features(data: bytes) -> list[float]:
    """Shares between 0 and 1 that tell running text from shouting, tables, noise and repetition.

    Square roots make small shares count. An empty text has no share of anything.
    """
    hashes = word_hashes(data)
    if not len(hashes):
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    words = len(hashes)
    phrases = window_hashes(hashes, 3)
    visible = counts[33:].sum()
    shares = (capitals / max(1, capitals + small), counts[_SYMBOLS].sum() / visible, counts[48:58].sum() / visible,
              np.count_nonzero(hashes[1:] == hashes[:-1]) / words,
              1 - len(np.unique(phrases)) / len(phrases) if len(phrases) else 0.0,
              min(1.0, visible / words / 40), min(1.0, words / visible))
    return [float(share) ** 0.5 for share in shares]


@dataclass
class PairwiseRanking:
    """Linear score whose sign tells good (positive) from poor."""

    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights - self.threshold, -50, 50)))


def scored(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``texts`` with the weighted sum of the features ``x`` as ``score``."""
    return texts.withColumn("score", sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0)))


def sums_along_scale(texts: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Points over the range of scores, and for poor and good texts their number, features and feature products at each.

    A text between two points belongs to both in part, so a smooth function of its score is interpolated linearly.
    """
    n = len(weights)
    points = np.linspace(np.minimum(weights, 0).sum(), max(np.maximum(weights, 0).sum(), 1e-6), SCALE_POINTS)
    place = (F.col("score") - float(points[0])) / float(points[1] - points[0])
    placed = scored(texts, weights).select("label", "x", F.greatest(F.lit(0.0), F.least(place, F.lit(SCALE_POINTS - 1.0))).alias("place"))
    point = F.least(F.floor("place"), F.lit(SCALE_POINTS - 2)).cast("int")
    parts = placed.select("label", "x", F.inline(F.array(
        F.struct(point.alias("point"), (1 - F.col("place") + point).alias("part")),
        F.struct((point + 1).alias("point"), (F.col("place") - point).alias("part")))))
    x = [F.col("x")[i] for i in range(n)]
    upper = np.triu_indices(n)
    values = [F.lit(1.0), *x, *(x[i] * x[j] for i, j in zip(*upper))]
    table = parts.groupBy("label", "point").agg(*(F.sum(F.col("part") * v).alias(f"s{i}") for i, v in enumerate(values))).toPandas()
    sums = np.zeros((2, SCALE_POINTS, len(values)))
    sums[table["label"], table["point"]] = table.iloc[:, 2:]
    products = np.zeros((2, SCALE_POINTS, n, n))
    products[:, :, upper[0], upper[1]] = products[:, :, upper[1], upper[0]] = sums[:, :, n + 1:]
    return points, [(sums[k, :, 0], sums[k, :, 1:n + 1], products[k]) for k in (0, 1)]


def score_at_rank(scores: DataFrame, rank: int) -> float:
    """The ``rank``-th smallest ``score``, counted from 1, by counts over ever finer ranges."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while low < high:
        part = F.floor((F.col("score") - low) / (high - low) * SCALE_POINTS)
        for row in scores.where(F.col("score").between(low, high)).groupBy(part).agg(
                F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).orderBy("low").collect():
            if rank <= row.n:
                low, high = row.low, row.high
                break
            rank -= row.n
    return low


def fit_ranking(texts: DataFrame) -> PairwiseRanking | None:
    """Fit the score by Newton steps on all pairs of a good and a poor text; None without texts of both kinds.

    ``texts`` has the features ``x`` and the ``label``, 1 for good and 0 for poor.
    """
    number = {row.label: row["count"] for row in texts.groupBy("label").count().collect()}
    if len(number) < 2:
        return None
    pairs, weights = float(number[0]) * number[1], np.zeros(len(FEATURES))
    for _ in range(25):
        points, ((poor, x_poor, xx_poor), (good, x_good, xx_good)) = sums_along_scale(texts, weights)
        doubt = 1 / (1 + np.exp(np.clip(points[:, None] - points, -50, 50)))  # that a good text (row) beats a poor one
        slope = (x_good.T @ (doubt @ poor) - x_poor.T @ (good @ doubt)) / pairs - 1e-3 * weights
        bend = doubt * (1 - doubt)
        mixed = x_good.T @ bend @ x_poor
        bend = (np.tensordot(bend @ poor, xx_good, 1) + np.tensordot(good @ bend, xx_poor, 1) - mixed - mixed.T) / pairs
        step = np.linalg.solve(bend + 1e-3 * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    scores = scored(texts, weights).select("score")
    last_poor = score_at_rank(scores, number[0])
    first_good = scores.where(F.col("score") > last_poor).agg(F.min("score")).first()[0]
    return PairwiseRanking(weights, last_poor if first_good is None else (last_poor + first_good) / 2)


def train(docs: DataFrame, labels: DataFrame) -> PairwiseRanking | None:
    """Learn from all labelled texts that are not held out."""

    @pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(data) for data in encoded(texts)], dtype=object)

    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    # Features before the join, so that no text is shuffled.
    texts = docs.where(~held_out()).select("doc_id", features("text").alias("x")).join(known, "doc_id").select("x", "label").persist()
    try:
        return fit_ranking(texts)
    finally:
        texts.unpersist()


def quality_score(text: Column | str, ranking: PairwiseRanking | None) -> Column:
    """Score from 0 to 1 of whole texts, null ones as empty; 0.5 and up is good. Without a ranking all get 0.5."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if ranking is None or texts.empty:
            return pd.Series(0.5, index=texts.index)
        return pd.Series(ranking.score(np.array([text_features(data) for data in encoded(texts)])), dtype="float64")

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text scores as good, in their own columns."""
    return docs.where(quality_score(F.col("text"), train(docs, labels)) >= 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    ranking = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score("text", ranking).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
