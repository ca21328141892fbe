"""Running totals and gapless numbers within groups of any size.

A group may hold a third of all rows, so no window sorts a whole group: rows
fall into hash buckets, the buckets' sums are added up first, and only the rows
of one bucket are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def with_running(rows: DataFrame, by: list[str], size: str, key: str = "doc_id", seed: int = 0,
                 buckets: int = BUCKETS) -> DataFrame:
    """Add ``before`` (the sizes of earlier rows of the group) and ``nth`` (their number).

    The order within a group is a seeded shuffle of ``key``; rows that share a
    key are ordered by size.  ``size`` must not be null.  ``rows`` is evaluated
    twice, so pass a table that is cheap to read.
    """
    rows = rows.withColumn("_bucket", _bucket(key, seed, buckets))
    keys = [*by, "_bucket"]
    total = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys).agg(F.sum(size).alias("_size"), F.count("*").alias("_rows"))
        .select(*keys,
                F.coalesce(F.sum("_size").over(total), F.lit(0)).alias("_size0"),
                F.coalesce(F.sum("_rows").over(total), F.lit(0)).alias("_rows0"))
    )
    inside = Window.partitionBy(*keys).orderBy(F.xxhash64(F.lit(seed), F.col(key)), key, size)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.select(
        "*",
        F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("_inner"),
        (F.row_number().over(inside) - 1).alias("_nth"),
    )
    same = [numbered[k].eqNullSafe(starts[k]) for k in keys]
    return numbered.join(starts, same).select(
        *[numbered[c] for c in rows.columns if c != "_bucket"],
        (F.col("_size0") + F.col("_inner")).alias("before"),
        (F.col("_rows0") + F.col("_nth")).cast("long").alias("nth"),
    )


def _bucket(key: str, seed: int, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).cast("int")


def ranked(rows: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Add ``at``, the row's place in its group (from 0), and ``n``, the group's rows.

    Rows are sorted across all tasks, whatever the size of a group, and written
    under ``out``, so that places hold when a task runs again.
    """
    keys = [group, *order]
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(out))
    rows = rows.sparkSession.read.parquet(out).withColumn("_task", F.shiftright("_row", 33))
    runs = rows.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_task", F.sum("_n").over(whole).alias("n"),
                       (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(runs, [group, "_task"]).withColumn("at", F.col("_row") + F.col("_shift")).drop(
        "_row", "_task", "_shift")
