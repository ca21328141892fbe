"""A model of which word follows which, counted from quotes.

The model is a table: for every two words in a row, for every single word and
for no word at all, what follows most often.  A prediction takes the longest of
these contexts that the training quotes hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans.quotes import QUOTE_SPLIT_SQL, QUOTE_TOKEN_LONG_FORM_SQL, quote_split_of, valid_quotes
from kiln.session import materialize, output_dir


def word_steps(quotes: DataFrame) -> DataFrame:
    """``quote_id, pos, before, token, target``: each word with the next one and the one before, if any."""
    n = F.size("tokens") - 1
    before = F.concat(F.array(F.lit(None).cast("bigint")), F.slice("tokens", 1, F.greatest(n - 1, F.lit(0))))
    steps = F.arrays_zip(before.alias("before"), F.slice("tokens", 1, n).alias("token"), F.slice("tokens", 2, n).alias("target"))
    return quotes.where("size(tokens) > 1").select("quote_id", F.posexplode(steps).alias("pos", "step")).select(
        "quote_id", "pos", "step.before", "step.token", "step.target")


def count_followers(steps: DataFrame) -> DataFrame:
    """``before, token, target, n``: how often a word follows two others; ``before`` is null at a quote's start."""
    return steps.groupBy("before", "token", "target").agg(F.count("*").alias("n"))


def choose_followers(counts: DataFrame) -> DataFrame:
    """``context, before, token, prediction, n``: what most often follows two words, one word, or any; ties to the smallest id.

    The counts of shorter contexts are sums over those of longer ones.
    """
    ones = counts.groupBy("token", "target").agg(F.sum("n").alias("n"))
    every = ones.groupBy("target").agg(F.sum("n").alias("n"))
    none = F.lit(None).cast("bigint")
    rows = [(2, counts.where("before is not null")), (1, ones.withColumn("before", none)),
            (0, every.withColumns({"before": none, "token": none}))]
    found = None
    for context, table in rows:
        keys = ["before", "token"][2 - context:]
        best = table.groupBy(*keys).agg(F.max(F.struct("n", (-F.col("target")).alias("last"))).alias("best")).where("best is not null")
        part = best.select(F.lit(context).alias("context"), *[F.col(c) if c in keys else none.alias(c) for c in ("before", "token")],
                           (-F.col("best.last")).alias("prediction"), "best.n")
        found = part if found is None else found.unionByName(part)
    return found


def predict_next(steps: DataFrame, model: DataFrame) -> DataFrame:
    """``quote_id, pos, target, context, prediction`` for every step."""
    two = model.where("context = 2").select("before", "token", F.col("prediction").alias("by_two"))
    one = model.where("context = 1").select("token", F.col("prediction").alias("by_one"))
    any_ = model.where("context = 0").select("prediction").scalar()
    context = F.when(F.col("by_two").isNotNull(), 2).when(F.col("by_one").isNotNull(), 1).otherwise(0)
    return steps.join(two, ["before", "token"], "left").join(one, "token", "left").select(
        "quote_id", "pos", "target", context.alias("context"), F.coalesce("by_two", "by_one", any_).alias("prediction"))


def quote_next_word_model(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Count the training quotes, write the model, and predict every next word of the test quotes.

    ``counts`` and ``model`` under ``out`` can score other quotes later;
    ``accuracy`` has the share of right predictions by context.
    """
    target = output_dir(spark, "quote_next_word_model", out)
    quotes = materialize(quote_split_of(materialize(valid_quotes(spark, base_dir).select("quote_id", "tokens"))))
    count_followers(word_steps(quotes.where("split = 'train'"))).write.parquet(f"{target}/counts")
    choose_followers(spark.read.parquet(f"{target}/counts")).write.parquet(f"{target}/model")
    predicted = predict_next(word_steps(quotes.where("split = 'test'")), spark.read.parquet(f"{target}/model"))
    predicted.write.parquet(f"{target}/predictions")
    predicted = spark.read.parquet(f"{target}/predictions")
    right = F.coalesce(F.col("prediction") == F.col("target"), F.lit(False))
    predicted.groupBy("context").agg(F.count("*").alias("n"), F.avg(right.cast("int")).alias("accuracy")).write.parquet(
        f"{target}/accuracy")
    return predicted


# --- reference SQL ---------------------------------------------------------

QUOTE_NEXT_WORD_MODEL_SQL = f"""
WITH steps AS (
  SELECT l.*, s.split, lag(token) OVER (PARTITION BY l.quote_id ORDER BY pos) AS before
  FROM ({QUOTE_TOKEN_LONG_FORM_SQL}) l JOIN ({QUOTE_SPLIT_SQL}) s ON s.quote_id = l.quote_id
),
seen AS (SELECT before, token, target FROM steps WHERE split = 'train'),
two AS (
  SELECT before, token, target FROM seen WHERE before IS NOT NULL GROUP BY before, token, target
  QUALIFY row_number() OVER (PARTITION BY before, token ORDER BY count(*) DESC, target) = 1
),
one AS (
  SELECT token, target FROM seen GROUP BY token, target
  QUALIFY row_number() OVER (PARTITION BY token ORDER BY count(*) DESC, target) = 1
),
top AS (SELECT target FROM seen GROUP BY target ORDER BY count(*) DESC, target LIMIT 1)
SELECT s.quote_id, s.pos, s.target,
       CASE WHEN two.target IS NOT NULL THEN 2 WHEN one.target IS NOT NULL THEN 1 ELSE 0 END AS context,
       coalesce(two.target, one.target, (SELECT target FROM top)) AS prediction
FROM steps s LEFT JOIN two ON two.before = s.before AND two.token = s.token LEFT JOIN one ON one.token = s.token
WHERE s.split = 'test'
"""
