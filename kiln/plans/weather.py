"""Play-or-not weather decisions: label codes, a seeded split and a comparison
of tree, forest, boosting and kernel-SVM classifiers on held-out days."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.features import apply_codes, code_dictionary, impute, standardize
from kiln.operators.metrics import accuracy
from kiln.operators.models import (
    assemble,
    fit_boosted_trees,
    fit_coded_forest,
    fit_decision_tree,
    fit_random_forest,
    fit_rbf_svm,
    side_by_side,
)
from kiln.operators.relational import drop_nulls
from kiln.operators.splits import split_random
from kiln.session import materialize, output_dir
from kiln.sources.tables import read_table

TEXT = ["outlook", "temperature", "humidity", "wind", "decision"]
FEATURES = ["outlook", "temperature", "humidity", "wind"]
LABEL = "decision"


def complete_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_nulls(read_table(spark, base_dir, "weather_days"))


def weather_label_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return code_dictionary(complete_days(spark, base_dir), TEXT)


def label_encode(days: DataFrame) -> DataFrame:
    """Days with every text column replaced by its code-point-order code."""
    return apply_codes(days, code_dictionary(days, TEXT), TEXT).select(
        "day", *[F.col(c).cast("int") for c in TEXT])


def weather_label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_encode(complete_days(spark, base_dir))


def split_days(encoded: DataFrame) -> DataFrame:
    """Seed 0; test holds exactly ceil(0.4 n) days."""
    return split_random(encoded, "day", seed=0, test_size=0.4)


def weather_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_days(weather_label_encode(spark, base_dir)).select("day", "split")


def compare_classifiers(split: DataFrame, seed: int = 0) -> DataFrame:
    """Held-out accuracy of four classifiers; statistics come from train rows only."""
    split = split.withColumn("label", F.col(LABEL).cast("double"))
    train_raw = split.where(F.col("split") == "train")
    filled = materialize(impute(split, FEATURES, "mean", over=train_raw))
    data = assemble(filled, FEATURES)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    # The SVM sees features standardized over train rows; gamma follows the
    # library default 1 / (d * variance of those features).
    z = standardize(filled, FEATURES, over=filled.where(F.col("split") == "train"))
    zdata = materialize(assemble(z, FEATURES))
    ztrain = zdata.where(F.col("split") == "train")
    var = ztrain.select(F.explode(F.array(*FEATURES)).alias("v")).agg(F.var_pop("v")).first()[0]
    gamma = 1.0 / (len(FEATURES) * var) if var else 1.0 / len(FEATURES)
    fits = {
        "decision_tree": lambda: fit_decision_tree(train, impurity="entropy", seed=seed),
        "random_forest": lambda: fit_random_forest(train, trees=100, seed=seed),
        "boosted_trees": lambda: fit_boosted_trees(train, n_classes=2, rounds=100, depth=6, step=0.3, seed=seed),
        "svm_rbf": lambda: fit_rbf_svm(ztrain, n_features=len(FEATURES), gamma=gamma, c=1.0, seed=seed),
    }
    tables = {"svm_rbf": zdata.where(F.col("split") == "test")}
    scored = {name: model.transform(tables.get(name, test))
              for name, model in zip(fits, side_by_side(list(fits.values())))}
    parts = [accuracy(df, "label", "prediction").select(
        F.lit(name).alias("model"), F.col("n").alias("n_test"), "accuracy")
        for name, df in scored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weather_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    encoded = weather_label_encode(spark, base_dir)
    split = split_days(encoded)
    return compare_classifiers(split)


def save_weather_model(spark: SparkSession, base_dir: str, path: str, seed: int = 0) -> None:
    """Fit codes, mean codes and a forest of 100 trees on the train days, and save them as one object."""
    days = complete_days(spark, base_dir)
    train = split_random(days, "day", seed=0, test_size=0.4).where("split = 'train'")
    fit_coded_forest(train, FEATURES, LABEL, trees=100, seed=seed).write().save(path)


def decide_days(days: DataFrame, path: str) -> DataFrame:
    """The saved model's codes and decision for every day, whatever other days there are."""
    return PipelineModel.load(path).transform(days.select("day", *FEATURES)).select(
        "day", *[F.col(f"{c}_code").alias(c) for c in FEATURES], F.col("predicted").alias("prediction"))


def weather_saved_model_scoring(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Save the fitted model, load it again and decide every day, also those with missing readings."""
    target = output_dir(spark, "weather_saved_model_scoring", out)
    save_weather_model(spark, base_dir, f"{target}/model")
    scores = decide_days(read_table(spark, base_dir, "weather_days"), f"{target}/model")
    scores.join(weather_split(spark, base_dir), "day", "left").select(
        "day", "split", *FEATURES, "prediction").write.parquet(f"{target}/scores")
    return spark.read.parquet(f"{target}/scores")


# --- reference SQL ---------------------------------------------------------

_COMPLETE = """
SELECT * FROM weather_days
WHERE day IS NOT NULL AND outlook IS NOT NULL AND temperature IS NOT NULL
  AND humidity IS NOT NULL AND wind IS NOT NULL AND decision IS NOT NULL
"""

WEATHER_LABEL_DICTIONARY_SQL = f"""
WITH d AS ({_COMPLETE}),
long AS (
  SELECT DISTINCT "column", value FROM (
    UNPIVOT d ON outlook, temperature, humidity, wind, decision INTO NAME "column" VALUE value)
)
SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE C) - 1 AS INTEGER)
       AS code, value
FROM long
"""

WEATHER_LABEL_ENCODE_SQL = f"""
WITH d AS ({_COMPLETE}),
dict AS ({WEATHER_LABEL_DICTIONARY_SQL})
SELECT day,
  (SELECT code FROM dict WHERE "column" = 'outlook' AND value = d.outlook) AS outlook,
  (SELECT code FROM dict WHERE "column" = 'temperature' AND value = d.temperature) AS temperature,
  (SELECT code FROM dict WHERE "column" = 'humidity' AND value = d.humidity) AS humidity,
  (SELECT code FROM dict WHERE "column" = 'wind' AND value = d.wind) AS wind,
  (SELECT code FROM dict WHERE "column" = 'decision' AND value = d.decision) AS decision
FROM d
"""

WEATHER_SPLIT_SQL = f"""
WITH d AS ({_COMPLETE}),
r AS (
  SELECT day, row_number() OVER (ORDER BY md5('0:' || CAST(day AS VARCHAR)), day) AS rn,
         count(*) OVER () AS n
  FROM d
)
SELECT day, CASE WHEN rn <= ceil(n * 0.4::DOUBLE) THEN 'test' ELSE 'train' END AS split FROM r
"""
