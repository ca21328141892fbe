"""A regularised quadratic discriminant that scores the quality of documents.

Statistics of the text, transformed to be closer to normal, are modelled as one
normal distribution per class.  Each class covariance is shrunk towards the
variances of all classes together.  The score is the logistic of the difference
of log densities, worked out from Mahalanobis distances with Cholesky factors
that are computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import materialize
from kiln.sources.tables import read_table

#: Statistics over ``text`` and its ``words``; shares as square roots, counts as logarithms.
STATISTICS: dict[str, str] = {
    "words": "ln(1 + size(words))",
    "word_length": "ln(1 + length(text) / (1 + size(words)))",
    "distinct_words": "sqrt(size(array_distinct(words)) / (1 + size(words)))",
    "lines": "ln(1 + length(text) - length(replace(text, '\n', '')))",
    "capitals": r"sqrt(regexp_count(text, '\\p{Lu}') / (1 + length(text)))",
    "digits": r"sqrt(regexp_count(text, '[0-9]') / (1 + length(text)))",
    "symbols": r"sqrt(regexp_count(text, '[^\\p{L}\\p{N}\\s.,;:\'\"()?-]') / (1 + length(text)))",
    "stops": r"sqrt(regexp_count(text, '[.,;:?]') / (1 + length(text)))",
}


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id, features``: the statistics of each whole text; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        docs.select("doc_id", text.alias("text"))
        .withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
        .select("doc_id", F.array(*[F.expr(s).cast("double") for s in STATISTICS.values()]).alias("features"))
    )


@dataclass
class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors of the covariances and log terms, for labels 0 and 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    logs: list[float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """How likely label 1 is, from 0 to 1."""
        density = [log - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, log in zip(self.means, self.factors, self.logs)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(rows: DataFrame, shrinkage: float = 0.1) -> QuadraticDiscriminant:
    """Fit on ``features`` and ``label`` (0 or 1; other labels are left out).

    Spark adds up counts, sums and products, one row per class.  Every class
    starts with one row at the common mean, so that a class without labels, or
    a table without any, still gives scores.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.get("features", i) for i in range(d)]
    sums: list[Column] = [F.count("*"), *map(F.sum, x), *[F.sum(x[i] * x[j]) for i, j in pairs]]
    found = {r[0]: np.asarray(r[1:], dtype=float)
             for r in rows.where(F.col("label").isin(0, 1)).groupBy("label").agg(*sums).collect()}
    moments = [found.get(label, np.zeros(1 + d + len(pairs))) for label in (0, 1)]
    total = sum(moments)
    centre = total[1:d + 1] / max(total[0], 1)
    spread = _covariance(total, pairs, d, centre).diagonal() + 1e-6
    means, factors, logs = [], [], []
    for m in moments:
        n = m[0] + 1
        mean = (m[1:d + 1] + centre) / n
        own = _covariance(m, pairs, d, mean)
        covariance = (1 - shrinkage) * own + shrinkage * np.diag(spread)
        root = np.linalg.cholesky(covariance + 1e-9 * np.eye(d))
        means.append(mean)
        factors.append(np.linalg.inv(root))
        logs.append(float(np.log(n / (total[0] + 2)) - np.log(root.diagonal()).sum()))
    return QuadraticDiscriminant(means, factors, logs)


def _covariance(m: np.ndarray, pairs: list[tuple[int, int]], d: int, mean: np.ndarray) -> np.ndarray:
    """Around ``mean``, from a count, sums and sums of products."""
    products = np.zeros((d, d))
    for (i, j), value in zip(pairs, m[d + 1:]):
        products[i, j] = products[j, i] = value
    crossed = np.outer(m[1:d + 1], mean)
    return (products - crossed - crossed.T + m[0] * np.outer(mean, mean)) / max(m[0], 1)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    A third of the ids is held out: their labels are never learned from.
    ``labels`` holds ``doc_id`` and ``quality``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    features = materialize(text_features(docs).withColumn("held_out", F.coalesce(held_out, F.lit(False))))
    known = labels.select("doc_id", F.col("quality").alias("label"))
    model = fit(features.where(~F.col("held_out")).join(known, "doc_id"))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(x.to_list())) if len(x) else np.empty(0))

    return (
        features.select("doc_id", "held_out", score("features").alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of two thirds of the ids."""
    return score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
