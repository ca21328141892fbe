"""Daily fund prices read as a stream: incremental ingest of the clean price
table and a running per-fund volatility.

Both queries validate dates exactly as the batch ingest does and count a
(fund, date) once however late its repeat arrives: the streaming
de-duplication keeps every key seen in the state store, which the checkpoint
carries across stops and restarts.  The key state grows with the distinct
(fund, date) pairs; on a cluster it belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.plans.funds import KEY, validate_prices
from kiln.session import output_dir
from kiln.sources.schemas import FUND_PRICES, PRICE_TABLE
from kiln.sources.tables import stream_path, stream_table
from kiln.streaming.changelog import changelog_writer, fold_changes, run_until_caught_up

VOLATILITY = T.StructType([
    T.StructField("fund_symbol", T.StringType()),
    T.StructField("n_close", T.LongType()),
    T.StructField("volatility", T.DoubleType()),
])


def ingest_price_stream(spark: SparkSession, source: str, target: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append new valid keys to ``<target>/prices`` and invalid rows to
    ``<target>/quarantine``; return the clean table.

    The file sinks commit each micro-batch in their own log, so a replayed
    batch is never written twice; a later call with the same ``target``
    resumes after the last committed batch.
    """
    raw = stream_table(spark, source, FUND_PRICES, max_files_per_trigger)
    valid, quarantine = validate_prices(raw)
    clean = valid.dropDuplicates(KEY)
    run_until_caught_up(
        clean.writeStream.format("parquet").outputMode("append")
        .option("path", f"{target}/prices")
        .option("checkpointLocation", f"{target}/_checkpoints/prices"))
    run_until_caught_up(
        quarantine.writeStream.format("parquet").outputMode("append")
        .option("path", f"{target}/quarantine")
        .option("checkpointLocation", f"{target}/_checkpoints/quarantine"))
    return spark.read.schema(PRICE_TABLE).parquet(f"{target}/prices")


def volatility_stream(spark: SparkSession, source: str, target: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``n_close`` and the sample standard deviation of close per fund
    current, one upsert per micro-batch; return the current table."""
    raw = stream_table(spark, source, FUND_PRICES, max_files_per_trigger)
    valid, _ = validate_prices(raw)
    per_fund = valid.select(*KEY, "close").dropDuplicates(KEY).groupBy("fund_symbol").agg(
        F.count("close").alias("n_close"), F.stddev_samp("close").alias("volatility"))
    run_until_caught_up(
        per_fund.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(f"{target}/changes"))
        .option("checkpointLocation", f"{target}/_checkpoint"))
    return fold_changes(spark, f"{target}/changes", ["fund_symbol"], VOLATILITY)


def fund_prices_stream_ingest(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    target = output_dir(spark, "fund_prices_stream_ingest", out)
    return ingest_price_stream(spark, stream_path(base_dir, "fund_prices"), target)


def fund_volatility_stream(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    target = output_dir(spark, "fund_volatility_stream", out)
    return volatility_stream(spark, stream_path(base_dir, "fund_prices"), target)

