"""Fruit images: validation and quarantine, channel-first pixels, per-channel
normalization, a fixed convolution feature map, class statistics, a
stratified split and the evaluation of class scores.

Images are 28 x 28 colour pictures stored as flat height-width-channel
arrays of raw 0-255 values.  The stand-in class score of an image depends on
its mean brightness only, which lets every evaluation job be checked in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.arrays import argmax, distance_scores, one_hot, softmax
from kiln.operators.images import (
    channel_moments,
    conv_features,
    hwc_to_chw,
    mean_value,
    normalize_channels,
    split_valid_images,
)
from kiln.operators.relational import decode_labels, top_k
from kiln.operators.splits import split_stratified
from kiln.operators.stats import class_counts, class_weights
from kiln.session import output_dir
from kiln.sources.tables import read_table

N_CLASSES = 67
AUDIT_ROWS = 9
LOG_EPS = 1e-8


def valid_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_valid_images(read_table(spark, base_dir, "fruit_images"))[0]


def to_chw(valid: DataFrame) -> DataFrame:
    return valid.select("image_id", "label", "height", "width", "channels", hwc_to_chw(
        F.col("pixels"), F.col("height"), F.col("width"), F.col("channels")).alias("chw"))


def stand_in_logits(pixels: str = "pixels") -> F.Column:
    """logit k = -|m - k| with m the mean pixel value scaled to 0..66."""
    m = mean_value(F.col(pixels)) / 255.0 * (N_CLASSES - 1)
    return distance_scores(m, N_CLASSES)


# --- jobs over the tables -------------------------------------------------


def fruit_image_validation(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the valid images and the quarantine with reasons; return the valid table."""
    target = output_dir(spark, "fruit_image_validation", out)
    valid, quarantine = split_valid_images(read_table(spark, base_dir, "fruit_images"))
    quarantine.write.mode("errorifexists").parquet(f"{target}/quarantine")
    valid.write.mode("errorifexists").parquet(f"{target}/images")
    return spark.read.parquet(f"{target}/images")


def fruit_images_chw(spark: SparkSession, base_dir: str) -> DataFrame:
    return to_chw(valid_images(spark, base_dir)).select("image_id", "label", "chw")


def fruit_channel_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    chw = to_chw(valid_images(spark, base_dir))
    return normalize_channels(chw, channel_moments(chw)).select("image_id", "label", "normalized")


def fruit_conv_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature map of every valid image, under a kernel that averages 3 x 3 pixels over all channels."""
    chw = to_chw(valid_images(spark, base_dir))
    return chw.select("image_id", conv_features(
        F.col("chw"), F.col("channels"), F.col("height"), F.col("width")).alias("features"))


def fruit_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = read_table(spark, base_dir, "fruit_labels")
    counts = class_counts(valid_images(spark, base_dir), "label")
    return labels.join(counts, "label", "left").select(
        "label", "name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def fruit_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_weights(valid_images(spark, base_dir), "label").select("label", "n", "weight")


def fruit_stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = valid_images(spark, base_dir)
    return split_stratified(valid, "image_id", "label", 0.7, seed=0).select("image_id", "label", "split")


def fruit_label_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    images = read_table(spark, base_dir, "fruit_images")
    return images.select("image_id", "label", one_hot("label", N_CLASSES).alias("one_hot"))


def fruit_prediction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine valid images with the smallest ids, named truth and stand-in prediction."""
    shown = top_k(valid_images(spark, base_dir).select(
        "image_id", "label", argmax(stand_in_logits()).alias("prediction"),
        (-F.col("image_id")).alias("_order")), "_order", AUDIT_ROWS)
    names = read_table(spark, base_dir, "fruit_labels")
    named = decode_labels(shown, "label", names, "label", "name", "true_name")
    named = decode_labels(named, "prediction", names, "label", "name", "predicted_name")
    return (named
            .select("image_id", "label", "true_name", "prediction", "predicted_name",
                    (F.col("prediction") == F.col("label")).alias("correct")))


def fruit_weighted_cross_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """-sum(w_label * ln(p_label + 1e-8)) / (N * K) over the valid images."""
    valid = valid_images(spark, base_dir)
    weights = class_weights(valid, "label").select("label", "weight")
    logits = valid.select("label", stand_in_logits().alias("logits"))
    scored = logits.select("label", F.element_at(softmax("logits"), F.col("label") + 1).alias("p_label"))
    joined = scored.join(weights, "label")
    return joined.agg(
        F.count(F.lit(1)).alias("n"),
        (-F.sum(F.col("weight") * F.log(F.col("p_label") + F.lit(LOG_EPS)))
         / (F.count(F.lit(1)) * F.lit(N_CLASSES))).alias("loss"))


# --- reference SQL ---------------------------------------------------------

_VALID = """
SELECT * FROM fruit_images
WHERE height > 0 AND width > 0 AND channels > 0
  AND len(pixels) = height * width * channels
  AND NOT list_bool_or(list_transform(pixels, lambda x: x IS NULL))
"""

FRUIT_IMAGE_VALIDATION_SQL = _VALID

FRUIT_IMAGES_CHW_SQL = f"""
SELECT image_id, label, list_transform(range(height * width * channels), lambda i:
  pixels[((i % (height * width)) * channels + i // (height * width)) + 1]) AS chw
FROM ({_VALID}) v
"""

FRUIT_CHANNEL_NORMALIZE_SQL = f"""
WITH c AS (SELECT image_id, label, height, width, chw FROM ({_VALID}) v,
  LATERAL (SELECT list_transform(range(height * width * channels), lambda i:
    pixels[((i % (height * width)) * channels + i // (height * width)) + 1]) AS chw)),
e AS (SELECT CAST((i - 1) // (height * width) AS INTEGER) AS ch, CAST(chw[i] AS DOUBLE) AS x
      FROM c, range(1, len(chw) + 1) t(i)),
m AS (SELECT ch, avg(x) AS mean, var_pop(x) AS var FROM e GROUP BY ch),
mm AS (SELECT map(list(ch ORDER BY ch), list(mean ORDER BY ch)) AS mean,
              map(list(ch ORDER BY ch), list(var ORDER BY ch)) AS var FROM m)
SELECT image_id, label, list_transform(range(len(chw)), lambda i: CAST(
  (CAST(chw[i + 1] AS DOUBLE) - mean[CAST(i // (height * width) AS INTEGER)])
  / sqrt(var[CAST(i // (height * width) AS INTEGER)] + 0.00001) AS FLOAT)) AS normalized
FROM c, mm
"""

FRUIT_CLASS_COUNTS_SQL = f"""
SELECT l.label, l.name, count(v.image_id) AS n
FROM fruit_labels l LEFT JOIN ({_VALID}) v ON v.label = l.label GROUP BY l.label, l.name
"""

FRUIT_CLASS_WEIGHTS_SQL = f"""
SELECT label, count(*) AS n, (SELECT count(*) FROM ({_VALID}) x) / count(*) AS weight
FROM ({_VALID}) v GROUP BY label
"""

FRUIT_STRATIFIED_SPLIT_SQL = f"""
WITH o AS ({_VALID}),
c AS (SELECT label, count(*) AS n_c FROM o GROUP BY label),
t AS (SELECT *, floor(sum(n_c) OVER () * 0.7::DOUBLE) AS tt, sum(n_c) OVER () AS n FROM c),
f AS (SELECT *, tt * n_c / n AS share, floor(tt * n_c / n) AS base FROM t),
r AS (SELECT *, row_number() OVER (ORDER BY share - base DESC, label) AS place,
             tt - sum(base) OVER () AS seats_left FROM f),
q AS (SELECT label, base + CASE WHEN place <= seats_left THEN 1 ELSE 0 END AS quota FROM r),
ranked AS (SELECT image_id, label, row_number() OVER (PARTITION BY label
  ORDER BY md5('0:' || CAST(image_id AS VARCHAR)), image_id) AS rn FROM o)
SELECT image_id, label, CASE WHEN rn <= quota THEN 'train' ELSE 'test' END AS split
FROM ranked JOIN q USING (label)
"""

FRUIT_LABEL_ONE_HOT_SQL = """
SELECT image_id, label,
  list_transform(range(67), lambda k: CASE WHEN k = label THEN 1 ELSE 0 END)::INTEGER[] AS one_hot
FROM fruit_images
"""

_LOGITS = f"""
WITH m AS (
  SELECT image_id, label,
    list_sum(list_transform(pixels, lambda x: CAST(x AS DOUBLE))) / len(pixels) / 255.0 * 66 AS m
  FROM ({_VALID}) v
)
SELECT image_id, label, list_transform(range(67), lambda k: -abs(m - k)) AS logits FROM m
"""

FRUIT_PREDICTION_AUDIT_SQL = f"""
WITH s AS (SELECT image_id, label, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)
                  AS prediction FROM ({_LOGITS}) l ORDER BY image_id LIMIT 9)
SELECT s.image_id, s.label, t.name AS true_name, s.prediction, p.name AS predicted_name,
  s.prediction = s.label AS correct
FROM s LEFT JOIN fruit_labels t ON t.label = s.label LEFT JOIN fruit_labels p ON p.label = s.prediction
"""

FRUIT_WEIGHTED_CROSS_ENTROPY_SQL = f"""
WITH l AS ({_LOGITS}),
p AS (SELECT label, exp(logits[label + 1] - list_max(logits))
        / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))) AS p_label FROM l),
w AS (SELECT label, (SELECT count(*) FROM l) / count(*) AS weight FROM l GROUP BY label)
SELECT count(*) AS n, -sum(weight * ln(p_label + 1e-8)) / (count(*) * 67) AS loss
FROM p JOIN w USING (label)
"""
