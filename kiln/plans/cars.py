"""Used-car offers: standardized features and targets, category codes and
embedding lookups, a stratified split and per-epoch mini-batches, and the
evaluation of owner-class and price predictions.

Owner classes are ranked by exact text (First 0 ... Fourth & Above 3); offers
with another owner text are left out.  The stand-in predictions score the
evaluation jobs from the car's age alone, so every metric can be checked
against a plain SQL statement of it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.arrays import argmax, distance_scores, logsumexp, one_hot, softmax
from kiln.operators.features import apply_codes, code_dictionary, standardize
from kiln.operators.metrics import (
    accuracy,
    confusion_counts,
    confusion_percent,
    huber,
    macro_f1,
    mean_over_targets,
    squared,
)
from kiln.operators.models import fit_hashed_regression
from kiln.operators.relational import map_values
from kiln.operators.splits import assign_batches, split_random, split_stratified
from kiln.operators.stats import class_weights
from kiln.session import output_dir
from kiln.sources.tables import read_table

# Owner texts and their class codes, in rank order.
OWNER_CLASSES = {"First Owner": 0, "Second Owner": 1, "Third Owner": 2, "Fourth & Above Owner": 3}
N_OWNER = len(OWNER_CLASSES)
# Category columns in embedding order (column index c = 0, 1, 2, 3).
CATEGORIES = ["brand", "fuel", "transmission", "seller_type"]
EMBED_WIDTH = 8
REFERENCE_YEAR = 2021
PRICE_FEATURES = ["brand", "year", "km_driven", "fuel", "seller_type", "transmission", "owner"]
BATCH_SIZE, BATCH_EPOCHS, SEED = 16, (0, 1, 2), 0


def with_owner_class(offers: DataFrame) -> DataFrame:
    """Offers with one of the four owner texts, and their ``owner_class``."""
    return offers.where(F.col("owner").isin(*OWNER_CLASSES)).withColumn(
        "owner_class", map_values("owner", OWNER_CLASSES).cast("int"))


def owner_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_owner_class(read_table(spark, base_dir, "car_offers"))


def kept_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers with a price and a known owner class: the rows the networks use."""
    return owner_offers(spark, base_dir).where(F.col("selling_price").isNotNull())


def standardized(kept: DataFrame) -> DataFrame:
    return standardize(kept, {"year": "year_z", "km_driven": "km_z", "owner_class": "owner_z",
                              "selling_price": "price_z"})


def feature_vectors(kept: DataFrame) -> DataFrame:
    """codes (brand, fuel, transmission, seller_type), numbers and targets."""
    coded = apply_codes(standardized(kept), code_dictionary(kept, CATEGORIES), CATEGORIES)
    return coded.select(
        "offer_id",
        F.array(*[F.col(c).cast("int") for c in CATEGORIES]).alias("codes"),
        F.array("year_z", "km_z").alias("numbers"),
        F.array("owner_z", "price_z").alias("targets"))


def stand_in_embeddings(dictionary: DataFrame) -> DataFrame:
    """``(column, code, vector)`` for every coded value: element j of column
    c's vector for code v is sin((c + 1)(v + 1)(j + 1))."""
    index = F.create_map(*[x for i, c in enumerate(CATEGORIES) for x in (F.lit(c), F.lit(i))])
    c = F.element_at(index, F.col("column"))
    vector = F.transform(F.sequence(F.lit(0), F.lit(EMBED_WIDTH - 1)),
                         lambda j: F.sin(((c + 1) * (F.col("code") + 1) * (j + 1)).cast("double")))
    return dictionary.select("column", "code", vector.alias("vector"))


def embedding_lookup(vectors: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Append each category's vector after the numbers, by a join per column.

    The embedding table has one row per category value; the planner sees its
    size at run time and copies it to every task when it is small.
    """
    out = vectors
    for i, c in enumerate(CATEGORIES):
        table = embeddings.where(F.col("column") == c).select(
            F.col("code").alias(f"_code{i}"), F.col("vector").alias(f"_vec{i}"))
        out = out.withColumn(f"_code{i}", F.col("codes")[i]).join(table, f"_code{i}", "left")
    return out.select("offer_id", F.concat("numbers", *[f"_vec{i}" for i in range(len(CATEGORIES))])
                      .alias("features"))


def owner_split(offers: DataFrame) -> DataFrame:
    """Exact 70/30 split stratified by owner class, seed 0 by offer id."""
    return split_stratified(offers, "offer_id", "owner_class", 0.7, seed=SEED)


def stand_in_logits(year: Column) -> Column:
    """Owner-class scores from age alone: logit k = -|age / 3 - k|."""
    age = (F.lit(REFERENCE_YEAR) - year).cast("double")
    return distance_scores(age / 3, N_OWNER)


def stand_in_scored(offers: DataFrame) -> DataFrame:
    logits = stand_in_logits(F.col("year"))
    return offers.select("offer_id", F.col("owner_class").alias("label"), logits.alias("logits"),
                         argmax(logits).alias("prediction"))


def owner_confusion(offers: DataFrame) -> DataFrame:
    return confusion_percent(confusion_counts(stand_in_scored(offers), list(range(N_OWNER))))


def price_errors() -> list[Column]:
    """Errors of the stand-in predictions p1 = age / 3 and p2 = 1.2 * 0.9^age
    against owner class and price in millions."""
    age = (F.lit(REFERENCE_YEAR) - F.col("year")).cast("double")
    e1 = age / 3 - F.col("owner_class")
    e2 = F.lit(1.2) * F.pow(F.lit(0.9), age) - F.col("selling_price") / 1_000_000
    return [e1, e2]


# --- jobs over the tables -------------------------------------------------


def car_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    return standardized(kept_offers(spark, base_dir)).select(
        "offer_id", "year_z", "km_z", "owner_z", "price_z")


def car_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_vectors(kept_offers(spark, base_dir))


def car_embedding_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = kept_offers(spark, base_dir)
    embeddings = stand_in_embeddings(code_dictionary(kept, CATEGORIES))
    return embedding_lookup(feature_vectors(kept), embeddings)


def car_owner_stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return owner_split(owner_offers(spark, base_dir)).select("offer_id", "owner_class", "split")


def car_owner_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    offers = owner_offers(spark, base_dir)
    weights = class_weights(offers, "owner_class")
    names = offers.groupBy("owner_class").agg(F.max("owner").alias("owner"))
    return weights.join(names, "owner_class").select("owner_class", "owner", "n", "weight")


def car_owner_one_hot_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return owner_offers(spark, base_dir).select(
        "offer_id", "owner_class", one_hot("owner_class", N_OWNER).alias("one_hot"))


def car_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    train = owner_split(owner_offers(spark, base_dir)).where(F.col("split") == "train")
    return assign_batches(train, "offer_id", BATCH_SIZE, BATCH_EPOCHS, seed=SEED, drop_singleton=True)


def car_owner_softmax_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = stand_in_scored(owner_offers(spark, base_dir))
    probs = softmax("logits")
    return scored.select("offer_id", probs.alias("probs"), "prediction",
                         F.array_max(probs).alias("max_prob"))


def car_owner_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return accuracy(stand_in_scored(owner_offers(spark, base_dir)))


def car_owner_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    return owner_confusion(owner_offers(spark, base_dir))


def car_owner_macro_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    return macro_f1(owner_confusion(owner_offers(spark, base_dir)))


def car_owner_cross_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = stand_in_scored(owner_offers(spark, base_dir))
    loss = logsumexp("logits") - F.element_at("logits", F.col("label") + 1)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("cross_entropy"))


def car_price_mse(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_over_targets(kept_offers(spark, base_dir), price_errors(), squared).withColumnRenamed("value", "mse")


def car_price_huber(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_over_targets(kept_offers(spark, base_dir), price_errors(), huber(1.0)).withColumnRenamed("value", "huber")


def save_price_model(priced: DataFrame, path: str, seed: int = SEED) -> None:
    """Fit and save a model of the price's logarithm, so that errors count in proportion."""
    fit_hashed_regression(priced.withColumn("log_price", F.log1p("selling_price")), PRICE_FEATURES, "log_price",
                          seed=seed).write().save(path)


def predict_prices(offers: DataFrame, path: str) -> DataFrame:
    """``offers`` with the saved model's ``predicted_price``, in the currency of the offers."""
    scored = PipelineModel.load(path).transform(offers)
    return scored.withColumn("predicted_price", F.expm1("prediction")).select(*offers.columns, "predicted_price")


def car_missing_price_prediction(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Prices for the offers without one, and for the priced offers held out to check the model.

    The mean absolute error over the held-out offers is written beside the
    model, with that of always saying their mean price.
    """
    target = output_dir(spark, "car_missing_price_prediction", out)
    offers = read_table(spark, base_dir, "car_offers")
    priced = split_random(offers.where("selling_price IS NOT NULL"), "offer_id", seed=SEED, train_size=0.7)
    save_price_model(priced.where("split = 'train'"), f"{target}/model")
    asked = priced.where("split = 'test'").withColumnRenamed("split", "part").unionByName(
        offers.where("selling_price IS NULL").withColumn("part", F.lit("unpriced")))
    predict_prices(asked, f"{target}/model").select(
        "offer_id", "part", F.col("selling_price").cast("long"), "predicted_price").write.parquet(f"{target}/prices")
    prices = spark.read.parquet(f"{target}/prices")

    test = prices.where("part = 'test'")
    mean = test.agg(F.avg("selling_price")).scalar()
    test.agg(F.count("*").alias("n"), F.avg(F.abs(F.col("selling_price") - F.col("predicted_price"))).alias("mean_error"),
             F.avg(F.abs(F.col("selling_price") - mean)).alias("mean_error_of_mean")).write.parquet(f"{target}/errors")
    return prices


# --- reference SQL ---------------------------------------------------------

_OWNERS = """
SELECT *, CASE owner WHEN 'First Owner' THEN 0 WHEN 'Second Owner' THEN 1
  WHEN 'Third Owner' THEN 2 WHEN 'Fourth & Above Owner' THEN 3 END AS owner_class
FROM car_offers
WHERE owner IN ('First Owner', 'Second Owner', 'Third Owner', 'Fourth & Above Owner')
"""

_KEPT = f"SELECT * FROM ({_OWNERS}) o WHERE selling_price IS NOT NULL"


def _z(col: str, out: str) -> str:
    return (f"CASE WHEN stddev_pop({col}) OVER () = 0 THEN 0.0 ELSE ({col} - avg({col}) OVER ()) "
            f"/ stddev_pop({col}) OVER () END AS {out}")


CAR_STANDARDIZE_SQL = f"""
SELECT offer_id, {_z('CAST(year AS DOUBLE)', 'year_z')}, {_z('CAST(km_driven AS DOUBLE)', 'km_z')},
  {_z('CAST(owner_class AS DOUBLE)', 'owner_z')}, {_z('CAST(selling_price AS DOUBLE)', 'price_z')}
FROM ({_KEPT}) k
"""


def _code(col: str) -> str:
    return (f"CAST(dense_rank() OVER (ORDER BY {col} COLLATE C) - 1 AS INTEGER) AS {col}_code")


CAR_FEATURE_VECTORS_SQL = f"""
WITH k AS ({_KEPT}),
z AS ({CAR_STANDARDIZE_SQL}),
c AS (SELECT offer_id, {_code('brand')}, {_code('fuel')}, {_code('transmission')},
             {_code('seller_type')} FROM k)
SELECT offer_id, [brand_code, fuel_code, transmission_code, seller_type_code] AS codes,
  [year_z, km_z] AS numbers, [owner_z, price_z] AS targets
FROM c JOIN z USING (offer_id)
"""


def _embedding(c: int, code: str) -> str:
    return f"list_transform(range(8), lambda j: sin(({c} + 1) * ({code} + 1) * (j + 1)))"


CAR_EMBEDDING_LOOKUP_SQL = f"""
SELECT offer_id, list_concat(numbers, {_embedding(0, 'codes[1]')}, {_embedding(1, 'codes[2]')},
  {_embedding(2, 'codes[3]')}, {_embedding(3, 'codes[4]')}) AS features
FROM ({CAR_FEATURE_VECTORS_SQL}) v
"""

_QUOTAS = f"""
WITH o AS ({_OWNERS}),
c AS (SELECT owner_class, count(*) AS n_c FROM o GROUP BY owner_class),
t AS (SELECT *, floor(sum(n_c) OVER () * 0.7::DOUBLE) AS tt, sum(n_c) OVER () AS n FROM c),
f AS (SELECT *, tt * n_c / n AS share, floor(tt * n_c / n) AS base FROM t),
r AS (SELECT *, row_number() OVER (ORDER BY share - base DESC, owner_class) AS place,
             tt - sum(base) OVER () AS seats_left FROM f)
SELECT owner_class, CAST(base + CASE WHEN place <= seats_left THEN 1 ELSE 0 END AS BIGINT) AS quota
FROM r
"""

CAR_OWNER_STRATIFIED_SPLIT_SQL = f"""
WITH q AS ({_QUOTAS}),
o AS ({_OWNERS}),
ranked AS (
  SELECT offer_id, owner_class, row_number() OVER (PARTITION BY owner_class
    ORDER BY md5('0:' || CAST(offer_id AS VARCHAR)), offer_id) AS rn FROM o
)
SELECT offer_id, owner_class, CASE WHEN rn <= quota THEN 'train' ELSE 'test' END AS split
FROM ranked JOIN q USING (owner_class)
"""

CAR_BATCHES_SQL = f"""
WITH s AS ({CAR_OWNER_STRATIFIED_SPLIT_SQL}),
t AS (SELECT offer_id FROM s WHERE split = 'train'),
m AS (SELECT count(*) AS m FROM t),
r AS (
  SELECT e.epoch, offer_id, row_number() OVER (PARTITION BY e.epoch
    ORDER BY md5('0:' || CAST(e.epoch AS VARCHAR) || ':' || CAST(offer_id AS VARCHAR)), offer_id) - 1 AS r
  FROM t, (VALUES (0), (1), (2)) e(epoch)
)
SELECT CAST(epoch AS INTEGER) AS epoch, offer_id, CAST(floor(r / 16) AS INTEGER) AS batch_id
FROM r, m WHERE NOT (m % 16 = 1 AND r = m - 1)
"""

CAR_OWNER_CLASS_WEIGHTS_SQL = f"""
SELECT owner_class, max(owner) AS owner, count(*) AS n,
  (SELECT count(*) FROM ({_OWNERS}) x) / count(*) AS weight
FROM ({_OWNERS}) o GROUP BY owner_class
"""

CAR_OWNER_ONE_HOT_LABEL_SQL = f"""
SELECT offer_id, owner_class,
  list_transform(range(4), lambda k: CASE WHEN k = owner_class THEN 1 ELSE 0 END)::INTEGER[] AS one_hot
FROM ({_OWNERS}) o
"""

_LOGITS = f"""
SELECT offer_id, owner_class AS label,
  list_transform(range(4), lambda k: -abs((2021 - year)::DOUBLE / 3 - k)) AS logits
FROM ({_OWNERS}) o
"""

_SCORED = f"""
SELECT *, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS prediction
FROM ({_LOGITS}) l
"""

CAR_OWNER_SOFTMAX_PREDICTION_SQL = f"""
WITH s AS ({_SCORED}),
p AS (SELECT offer_id, prediction,
  list_transform(logits, lambda x: exp(x - list_max(logits)) /
    list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) AS probs FROM s)
SELECT offer_id, probs, prediction, list_max(probs) AS max_prob FROM p
"""

CAR_OWNER_ACCURACY_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct,
  count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM ({_SCORED}) s
"""

CAR_OWNER_CONFUSION_SQL = f"""
WITH s AS ({_SCORED}),
g AS (SELECT a.k AS label, b.k AS prediction FROM range(4) a(k), range(4) b(k)),
c AS (SELECT g.label, g.prediction, count(s.offer_id) AS n FROM g LEFT JOIN s
        ON s.label = g.label AND s.prediction = g.prediction GROUP BY ALL)
SELECT CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction, n,
  CAST(round_even(100.0 * n / sum(n) OVER (), 0) AS BIGINT) AS percent
FROM c
"""

CAR_OWNER_MACRO_F1_SQL = f"""
WITH c AS ({CAR_OWNER_CONFUSION_SQL}),
k AS (
  SELECT cls,
    sum(n) FILTER (WHERE label = cls AND prediction = cls) AS tp,
    sum(n) FILTER (WHERE prediction = cls AND label <> cls) AS fp,
    sum(n) FILTER (WHERE label = cls AND prediction <> cls) AS fn
  FROM c, range(4) r(cls) GROUP BY cls
)
SELECT avg(CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END) AS macro_f1_skip,
  avg(CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END) AS macro_f1,
  CAST(count(*) FILTER (WHERE tp > 0) AS INTEGER) AS n_classes_used
FROM k
"""

CAR_OWNER_CROSS_ENTROPY_SQL = f"""
SELECT count(*) AS n,
  avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))
      - logits[label + 1]) AS cross_entropy
FROM ({_LOGITS}) l
"""

_PRICE_ERRORS = f"""
SELECT (2021 - year)::DOUBLE / 3 - owner_class AS e1,
  1.2 * pow(0.9, (2021 - year)::DOUBLE) - selling_price / 1000000 AS e2
FROM ({_KEPT}) k
"""

CAR_PRICE_MSE_SQL = f"""
SELECT count(*) AS n, sum(e1 * e1 + e2 * e2) / (2 * count(*)) AS mse FROM ({_PRICE_ERRORS}) e
"""

CAR_PRICE_HUBER_SQL = f"""
SELECT count(*) AS n,
  sum(CASE WHEN abs(e1) < 1 THEN 0.5 * e1 * e1 ELSE abs(e1) - 0.5 END
    + CASE WHEN abs(e2) < 1 THEN 0.5 * e2 * e2 ELSE abs(e2) - 0.5 END) / (2 * count(*)) AS huber
FROM ({_PRICE_ERRORS}) e
"""
