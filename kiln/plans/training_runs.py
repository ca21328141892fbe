"""Batch metrics sent by training runs: the current batch table, per-epoch
metrics, checkpoints worth keeping and one summary per run, in batch and as a
stream.

A batch is keyed by (run_id, epoch, stage, batch, metric).  Rows arrive in any
order, some twice, some hours late, and a run that restarts from an epoch logs
that epoch again with a later ``logged_at``.  The current row of a key is the
one with the latest ``logged_at``; the arrival time never decides.  Rows with
the same key and ``logged_at`` are copies, so the pick is deterministic and
merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.session import output_dir
from kiln.sources.schemas import TRAINING_LOG
from kiln.sources.tables import newest_version, read_table, stream_path, stream_table
from kiln.streaming.changelog import changelog_writer, fold_changes, run_until_caught_up

BATCH_KEY = ["run_id", "epoch", "stage", "batch", "metric"]
EPOCH_KEY = ["run_id", "epoch", "stage", "metric"]

CURRENT_BATCHES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])

EPOCH_METRICS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("n_batches", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("value_weighted", T.DoubleType()),
    T.StructField("value_mean", T.DoubleType()),
])


def nan_as_null(value: Column) -> Column:
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def reduce_batches(rows: DataFrame) -> DataFrame:
    """One current row per batch key, plus the earliest ``logged_at`` seen.

    A single aggregation keyed by the batch key: partial aggregates merge on
    each map task first, so copies and restarts collapse before the shuffle,
    and a key holds only the handful of rows logged for one batch.
    """
    return rows.groupBy(*BATCH_KEY).agg(
        F.max_by(F.struct("model", nan_as_null(F.col("value")).alias("value"), "n_rows",
                          "logged_at"), F.col("logged_at")).alias("_cur"),
        F.min("logged_at").alias("first_logged_at"),
    ).select(*BATCH_KEY, "_cur.*", "first_logged_at")


def current_batches(rows: DataFrame) -> DataFrame:
    return reduce_batches(rows).select(*[f.name for f in CURRENT_BATCHES.fields])


def upsert_batches(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Merge ``arriving`` rows into a current batch table.

    The merge is the same reduction over the union, so it is associative and
    idempotent: any order or grouping of the arriving rows, and any replay,
    gives the same table.
    """
    arriving = arriving.select(*[f.name for f in CURRENT_BATCHES.fields])
    both = arriving if current is None else current.unionByName(arriving)
    return current_batches(both)


def epoch_metrics(current: DataFrame) -> DataFrame:
    """Per (run, epoch, stage, metric): batch count, row count, row-weighted
    and plain mean of the non-null batch values."""
    has = F.col("value").isNotNull()
    return current.groupBy(*EPOCH_KEY).agg(
        F.max("model").alias("model"),
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("n_rows").alias("n_rows"),
        F.try_divide(F.sum(F.when(has, F.col("value") * F.col("n_rows"))),
                     F.sum(F.when(has, F.col("n_rows")))).alias("value_weighted"),
        F.avg("value").alias("value_mean"),
    ).select(*[f.name for f in EPOCH_METRICS.fields])


def best_checkpoints(epochs: DataFrame) -> DataFrame:
    """Epochs whose test loss is strictly below every earlier non-null test loss."""
    test = epochs.where((F.col("stage") == "test") & (F.col("metric") == "loss")).select(
        "run_id", "epoch", F.col("value_weighted").alias("test_loss"))
    earlier = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, -1)
    best_before = F.min("test_loss").over(earlier)
    return test.withColumn("_before", best_before).where(
        F.col("test_loss").isNotNull()
        & (F.col("_before").isNull() | (F.col("test_loss") < F.col("_before")))
    ).select("run_id", "epoch", "test_loss")


def run_summary(reduced: DataFrame, epochs: DataFrame) -> DataFrame:
    """One row per run from the reduced batch table and its epoch metrics."""
    runs = reduced.groupBy("run_id").agg(
        F.max("model").alias("model"),
        F.count_distinct("epoch").alias("n_epochs"),
        F.max(F.col("first_logged_at") < F.col("logged_at")).alias("restarted"),
        F.min("first_logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.max("epoch").alias("final_epoch"),
    )
    train = epochs.where((F.col("stage") == "train") & (F.col("metric") == "loss")).select(
        "run_id", F.col("epoch").alias("final_epoch"), F.col("value_weighted").alias("final_train_loss"))
    test = epochs.where((F.col("stage") == "test") & (F.col("metric") == "loss")
                        & F.col("value_weighted").isNotNull())
    best = test.groupBy("run_id").agg(
        F.min_by(F.struct(F.col("value_weighted").alias("best_test_loss"),
                          F.col("epoch").alias("best_epoch")),
                 F.struct("value_weighted", "epoch")).alias("_b")).select("run_id", "_b.*")
    return (runs.join(train, ["run_id", "final_epoch"], "left").join(best, "run_id", "left")
            .select("run_id", "model", "n_epochs", "restarted", "first_logged_at", "last_logged_at",
                    F.col("final_epoch").cast("int"), "final_train_loss", "best_test_loss",
                    F.col("best_epoch").cast("int")))


# --- jobs over the tables -------------------------------------------------


def training_log_upsert(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Merge the whole log into the current batch table under ``out`` and return it.

    Every call writes a new version of the table and reads the newest one
    before it, so a call that fails midway leaves the table as it was.  Earlier
    versions stay until their owner deletes them.
    """
    target = output_dir(spark, "training_log_upsert", out)
    last = newest_version(spark, target)
    current = None if last is None else spark.read.schema(CURRENT_BATCHES).parquet(f"{target}/version={last}")
    written = f"{target}/version={0 if last is None else last + 1}"
    upsert_batches(current, read_table(spark, base_dir, "training_log")).write.parquet(written)
    return spark.read.schema(CURRENT_BATCHES).parquet(written)


def training_epoch_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return epoch_metrics(current_batches(read_table(spark, base_dir, "training_log")))


def training_best_checkpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_checkpoints(training_epoch_metrics(spark, base_dir))


def training_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    reduced = reduce_batches(read_table(spark, base_dir, "training_log"))
    return run_summary(reduced, epoch_metrics(reduced))


# --- the same epoch table kept current by a stream -------------------------

def stream_epoch_metrics(spark: SparkSession, source: str, target: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every file now under ``source`` and return the
    current epoch table; a later call with the same ``target`` resumes.

    The stream keeps one row per batch key, so its state is spread over all
    tasks however long an epoch is.  Epochs are summed up from those rows.
    """
    rows = stream_table(spark, source, TRAINING_LOG, max_files_per_trigger)
    writer = (current_batches(rows).writeStream.outputMode("update")
              .foreachBatch(changelog_writer(f"{target}/changes"))
              .option("checkpointLocation", f"{target}/_checkpoint"))
    run_until_caught_up(writer)
    return epoch_metrics(fold_changes(spark, f"{target}/changes", BATCH_KEY, CURRENT_BATCHES))


def training_log_stream_epochs(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    target = output_dir(spark, "training_log_stream_epochs", out)
    return stream_epoch_metrics(spark, stream_path(base_dir, "training_log"), target)


# --- reference SQL ---------------------------------------------------------

_CURRENT_SQL = """
SELECT run_id, model, epoch, stage, batch, metric,
  CASE WHEN isnan(value) THEN NULL ELSE value END AS value, n_rows, logged_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch, stage, batch, metric
                               ORDER BY logged_at DESC) AS rn
  FROM training_log
) WHERE rn = 1
"""

TRAINING_LOG_UPSERT_SQL = _CURRENT_SQL

TRAINING_EPOCH_METRICS_SQL = f"""
SELECT run_id, max(model) AS model, epoch, stage, metric, count(*) AS n_batches,
  sum(n_rows) AS n_rows,
  sum(CASE WHEN value IS NOT NULL THEN value * n_rows END)
    / sum(CASE WHEN value IS NOT NULL THEN n_rows END) AS value_weighted,
  avg(value) AS value_mean
FROM ({_CURRENT_SQL}) c
GROUP BY run_id, epoch, stage, metric
"""

TRAINING_BEST_CHECKPOINTS_SQL = f"""
WITH t AS (
  SELECT run_id, epoch, value_weighted AS test_loss
  FROM ({TRAINING_EPOCH_METRICS_SQL}) e WHERE stage = 'test' AND metric = 'loss'
)
SELECT a.run_id, a.epoch, a.test_loss FROM t a
WHERE a.test_loss IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM t b WHERE b.run_id = a.run_id AND b.epoch < a.epoch AND b.test_loss <= a.test_loss)
"""

TRAINING_RUN_SUMMARY_SQL = f"""
WITH e AS ({TRAINING_EPOCH_METRICS_SQL}),
r AS (
  SELECT run_id, max(model) AS model, count(DISTINCT epoch) AS n_epochs,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
    CAST(max(epoch) AS INTEGER) AS final_epoch
  FROM training_log GROUP BY run_id
),
k AS (
  SELECT run_id, bool_or(n > 1) AS restarted FROM (
    SELECT run_id, count(DISTINCT logged_at) AS n FROM training_log
    GROUP BY run_id, epoch, stage, batch, metric) GROUP BY run_id
),
b AS (
  SELECT run_id, min(value_weighted) AS best_test_loss FROM e
  WHERE stage = 'test' AND metric = 'loss' AND value_weighted IS NOT NULL GROUP BY run_id
)
SELECT r.run_id, r.model, r.n_epochs, k.restarted, r.first_logged_at, r.last_logged_at,
  r.final_epoch,
  (SELECT value_weighted FROM e WHERE e.run_id = r.run_id AND e.epoch = r.final_epoch
     AND stage = 'train' AND metric = 'loss') AS final_train_loss,
  b.best_test_loss,
  CAST((SELECT min(epoch) FROM e WHERE e.run_id = r.run_id AND stage = 'test' AND metric = 'loss'
     AND value_weighted = b.best_test_loss) AS INTEGER) AS best_epoch
FROM r JOIN k USING (run_id) LEFT JOIN b USING (run_id)
"""
