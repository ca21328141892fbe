"""Ship passenger manifest: cleaning, encoding, summaries and PCA.

Cleaning fills or drops missing values, codes ``sex`` as 0/1 by exact text
and one-hot encodes ``embarked`` with its first level dropped.  The processed
table is written as a headed CSV folder.  Summaries and the PCA read the
same cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.features import impute, one_hot_dummies, pca_project
from kiln.operators.relational import column_kind, drop_nulls, map_values, select_by_type
from kiln.operators.stats import column_stats, histogram
from kiln.session import output_dir
from kiln.sources.schemas import PASSENGERS
from kiln.sources.tables import read_csv, read_table, sink_csv

NUMERIC = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
# Exact texts that code sex; anything else (other case, spaces, words) is unknown.
SEX_CODES = {"male": 0, "female": 1}
EMBARKED_LEVELS = ["C", "Q", "S"]

PROCESSED = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked_Q", T.BooleanType()),
    T.StructField("embarked_S", T.BooleanType()),
])


def encode(df: DataFrame, embarked_levels: list[str]) -> DataFrame:
    """Code sex and one-hot encode embarked (first level dropped)."""
    coded = df.withColumn("sex", map_values("sex", SEX_CODES).cast("int"))
    return one_hot_dummies(coded, "embarked", embarked_levels, drop_first=True)


def clean(raw: DataFrame, method: str) -> DataFrame:
    """Processed passengers: ``method`` is 'median', 'mean' or 'drop'.

    Filling uses whole-table statistics of the non-null values; age and fare
    become double.  'drop' removes every row with any null, cabin included.
    The embarked levels are always C, Q and S, so a table that lacks one of
    them has the same columns.
    """
    if method == "drop":
        table = drop_nulls(raw)
    elif method in ("median", "mean"):
        table = impute(raw, NUMERIC, how=method, as_double=["age", "fare"])
    else:
        raise ValueError("method must be 'median', 'mean' or 'drop'")
    out = encode(table, EMBARKED_LEVELS)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in PROCESSED.fields])


def _clean_job(spark: SparkSession, base_dir: str, method: str, out: str | None) -> DataFrame:
    target = output_dir(spark, f"passenger_clean_{method}", out)
    processed = clean(read_table(spark, base_dir, "passengers"), method)
    sink_csv(processed, target)
    return read_csv(spark, target, PROCESSED)


def passenger_clean_median(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    return _clean_job(spark, base_dir, "median", out)


def passenger_clean_mean(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    return _clean_job(spark, base_dir, "mean", out)


def passenger_clean_drop(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    return _clean_job(spark, base_dir, "drop", out)


def passenger_csv_ingest(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the manifest as CSV files and load it from them, with every value as it was."""
    target = output_dir(spark, "passenger_csv_ingest", out)
    sink_csv(read_table(spark, base_dir, "passengers"), target)
    return read_csv(spark, target, PASSENGERS)


def passenger_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "passengers")
    return column_stats(raw, [c for c in select_by_type(raw, "numeric") if c != "passenger_id"])


def passenger_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    processed = clean(read_table(spark, base_dir, "passengers"), "median")
    return histogram(processed, ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare"], 30)


def passenger_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate medians of age and fare; rank error at most n / 10,000."""
    raw = read_table(spark, base_dir, "passengers")
    cols = ["age", "fare"]
    wide = raw.agg(*[
        F.struct(F.lit(c).alias("column"), F.count(c).alias("n"),
                 F.percentile_approx(F.col(c).cast("double"), 0.5, 10000).alias("median_approx")
                 ).alias(c) for c in cols])
    return wide.select(F.explode(F.array(*cols)).alias("s")).select("s.*")


def passenger_table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns before and after median cleaning and encoding."""
    raw = read_table(spark, base_dir, "passengers")
    processed = clean(raw, "median")

    def shape(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(stage).alias("stage"), "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            F.lit(",".join(df.columns)).alias("columns"))

    return shape("raw", raw).unionByName(shape("encoded", processed))


def passenger_column_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric / text / other kind of each passenger column, from the schema only."""
    schema = read_table(spark, base_dir, "passengers").schema
    rows = [(i, f.name, f.dataType.simpleString(), column_kind(f.dataType))
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, spark_type string, kind string")


def passenger_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """pc1, pc2 of standardized features; survival attached by passenger id."""
    processed = clean(read_table(spark, base_dir, "passengers"), "median").where(
        F.col("sex").isNotNull())
    features = ["pclass", "sex", "age", "sibsp", "parch", "fare"]
    scores = pca_project(processed, features, k=2, keep=["passenger_id"], names=["pc1", "pc2"])
    labels = processed.select("passenger_id", "survived")
    return scores.join(labels, "passenger_id").select("passenger_id", "pc1", "pc2", "survived")


# --- reference SQL ---------------------------------------------------------

def _clean_sql(stat: str) -> str:
    return f"""
WITH m AS (
  SELECT {stat}(survived) AS s, {stat}(pclass) AS p, {stat}(age) AS a, {stat}(sibsp) AS b,
         {stat}(parch) AS c, {stat}(fare) AS f
  FROM passengers
)
SELECT passenger_id,
  CAST(coalesce(survived, s) AS INTEGER) AS survived,
  CAST(coalesce(pclass, p) AS INTEGER) AS pclass,
  name,
  CAST(CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS INTEGER) AS sex,
  CAST(coalesce(age, a) AS DOUBLE) AS age,
  CAST(coalesce(sibsp, b) AS INTEGER) AS sibsp,
  CAST(coalesce(parch, c) AS INTEGER) AS parch,
  ticket,
  CAST(coalesce(fare, f) AS DOUBLE) AS fare,
  cabin,
  coalesce(embarked = 'Q', false) AS "embarked_Q",
  coalesce(embarked = 'S', false) AS "embarked_S"
FROM passengers, m
"""


PASSENGER_CLEAN_MEDIAN_SQL = _clean_sql("median")
PASSENGER_CLEAN_MEAN_SQL = _clean_sql("avg")

PASSENGER_CLEAN_DROP_SQL = """
SELECT passenger_id, survived, pclass, name,
  CAST(CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS INTEGER) AS sex,
  age, sibsp, parch, ticket, fare, cabin,
  embarked = 'Q' AS "embarked_Q", embarked = 'S' AS "embarked_S"
FROM passengers
WHERE passenger_id IS NOT NULL AND survived IS NOT NULL AND pclass IS NOT NULL
  AND name IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND sibsp IS NOT NULL
  AND parch IS NOT NULL AND ticket IS NOT NULL AND fare IS NOT NULL AND cabin IS NOT NULL
  AND embarked IS NOT NULL
"""

PASSENGER_COLUMN_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS n, count(*) - count({c}) AS n_null,
  avg({c}) AS mean, median(CAST({c} AS DOUBLE)) AS median, stddev_pop({c}) AS sd_pop,
  CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM passengers"""
    for c in NUMERIC)

PASSENGER_HISTOGRAMS_SQL = f"""
WITH processed AS ({PASSENGER_CLEAN_MEDIAN_SQL}),
long AS (
  UNPIVOT (SELECT CAST(survived AS DOUBLE) AS survived, CAST(pclass AS DOUBLE) AS pclass,
                  CAST(sex AS DOUBLE) AS sex, age, CAST(sibsp AS DOUBLE) AS sibsp,
                  CAST(parch AS DOUBLE) AS parch, fare FROM processed)
  ON survived, pclass, sex, age, sibsp, parch, fare INTO NAME "column" VALUE value
),
r0 AS (SELECT "column", min(value) AS lo, max(value) AS hi FROM long GROUP BY "column"),
r AS (
  SELECT "column",
    CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
    CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
  FROM r0
),
bins AS (
  SELECT "column", CAST(b AS INTEGER) AS bin, lo + b * ((hi - lo) / 30) AS lower,
         lo + (b + 1) * ((hi - lo) / 30) AS upper, hi
  FROM r, range(30) t(b)
)
SELECT bins."column", bins.bin, bins.lower, bins.upper, count(long.value) AS count
FROM bins LEFT JOIN long
  ON long."column" = bins."column"
 AND long.value >= bins.lower
 AND (long.value < bins.upper OR (bins.bin = 29 AND long.value <= bins.hi))
GROUP BY ALL
"""

PASSENGER_TABLE_SHAPE_SQL = """
SELECT 'raw' AS stage, count(*) AS n_rows, 12 AS n_columns,
  'passenger_id,survived,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked' AS columns
FROM passengers
UNION ALL
SELECT 'encoded', count(*), 13,
  'passenger_id,survived,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked_Q,embarked_S'
FROM passengers
"""
