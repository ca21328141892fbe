"""An upsert sink for streaming results, and the reader of its current rows.

A stateful query in update mode emits, per micro-batch, the result rows whose
key changed.  ``changelog_writer`` stores each micro-batch's rows in its own
folder named by the batch id, replacing that folder when the batch is
replayed after a failure, so a replay never doubles a row.  ``fold_changes``
then merges the batches since the last call into a new version of the current
table, so the log is read once and not again from its start.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.sources.tables import newest_version

BATCH = "batch_id"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch ``n`` to ``<path>/batch_id=n``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={int(batch_id)}")
    return write


def fold_changes(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current row of every key: the one from the highest batch id.

    Call it once the stream has stopped.  It writes ``<path>_current/version=<n>``,
    the table as of batch ``n``, and starts from there the next time.
    """
    current = f"{path}_current"
    logged = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    done, last = newest_version(spark, current), newest_version(spark, path, BATCH)
    if last is not None and (done is None or last > done):
        rows = spark.read.schema(logged).parquet(path)
        if done is not None:
            rows = rows.where(F.col(BATCH) > done).unionByName(
                spark.read.schema(schema).parquet(f"{current}/version={done}").withColumn(BATCH, F.lit(done)))
        values = [f.name for f in schema.fields if f.name not in keys]
        picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
        picked.select(*keys, "_row.*").select(*schema.fieldNames()).write.mode("overwrite").parquet(
            f"{current}/version={last}")
        done = last
    if done is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{current}/version={done}")


def run_until_caught_up(writer) -> None:
    """Start a stream writer with an available-now trigger and wait for it.

    The query processes every input present at start in bounded micro-batches
    and stops; started again with the same checkpoint it resumes after the
    last committed batch.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
