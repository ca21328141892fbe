"""Grouped and whole-table statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_volatility(df: DataFrame, key: str | Sequence[str], value: str,
                     n_col: str = "n_close", out_col: str = "volatility") -> DataFrame:
    """Per key: count of non-null ``value`` and its sample standard deviation
    (divisor n - 1; null below two values).  Partial aggregates are merged
    after the shuffle, so a hot key costs one row per partition, not its rows."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.count(value).alias(n_col),
        F.stddev_samp(value).alias(out_col),
    )


def unpivot_columns(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (),
                    name_col: str = "column", value_col: str = "value") -> DataFrame:
    """Long form ``(ids..., column, value)`` of numeric columns, values as double."""
    typed = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return typed.unpivot(list(ids), list(cols), name_col, value_col)


#: Parts that a range of values is cut into on each pass for a median.
RANGE_PARTS = 4096


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Each column's median over its non-null values, None without any.

    Each pass counts the rows in equal parts of a range of values, and the next
    one looks only at the part with the middle ranks, until it is one value.
    No task sorts the values or holds a counter for each, whatever their number.
    """
    values = unpivot_columns(df, cols).where("value IS NOT NULL")
    found = values.groupBy("column").agg(
        F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    medians: dict[str, float | None] = dict.fromkeys(cols)
    # Range and the places of the two middle values in it.
    ranges = {r["column"]: (r["lo"], r["hi"], (r["n"] - 1) // 2, r["n"] // 2) for r in found}
    while True:
        for c, (lo, hi, _, _) in list(ranges.items()):
            if lo == hi or lo != lo:
                medians[c] = lo
                del ranges[c]
        if not ranges:
            return medians
        bounds = df.sparkSession.createDataFrame(
            [(c, lo, hi) for c, (lo, hi, _, _) in ranges.items()], "column string, lo double, hi double")
        share = (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))
        # Both ends are parts of their own, so that the range gets smaller even if its width is infinite.
        part = (F.when(F.col("value") == F.col("lo"), -1).when(F.col("value") == F.col("hi"), RANGE_PARTS)
                .when(F.isnan(share), RANGE_PARTS - 1)
                .otherwise(F.least(F.floor(share * RANGE_PARTS), F.lit(RANGE_PARTS - 1))))
        parts: dict[str, list] = {}
        for r in (values.join(F.broadcast(bounds), "column").where("value BETWEEN lo AND hi")
                  .groupBy("column", part.cast("int").alias("part"))
                  .agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()):
            parts.setdefault(r["column"], []).append((r["part"], r["n"], r["lo"], r["hi"]))
        for c, (_, _, first, second) in list(ranges.items()):
            for _, n, lo, hi in sorted(parts[c], key=lambda p: p[0]):
                if first < 0:  # the lower one was the last of the part before
                    medians[c] = (lower + lo) / 2
                    del ranges[c]
                    break
                if second < n:
                    ranges[c] = (lo, hi, first, second)
                    break
                lower, first, second = hi, first - n, second - n


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: n, n_null, mean, exact median, population sd, min, max.

    One aggregation computes every statistic but the medians, which take a few passes.
    """
    medians = exact_medians(df, cols)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column"),
            F.count(x).alias("n"),
            F.count_if(x.isNull()).alias("n_null"),
            F.avg(x).alias("mean"),
            F.lit(medians[c]).cast("double").alias("median"),
            F.stddev_pop(x).alias("sd_pop"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        ).alias(c))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("s")).select("s.*")


def class_counts(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: n and weight = N / n (not divided by the number of classes)."""
    total = df.select(F.count(F.lit(1))).scalar()
    return class_counts(df, label).withColumn("weight", total.cast("double") / F.col("n"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histogram of each column over its non-null values.

    lo and hi are the column's min and max, widened by 0.5 each way when they
    are equal.  Bin i holds ``lo + i*w <= v < lo + (i+1)*w`` and the last bin
    also holds hi.  Every bin is listed, empty ones with count 0.
    """
    long = unpivot_columns(df, cols).where(F.col("value").isNotNull())
    ranges = df.agg(*[
        F.struct(F.lit(c).alias("column"), F.min(F.col(c).cast("double")).alias("lo"),
                 F.max(F.col(c).cast("double")).alias("hi")).alias(c)
        for c in cols
    ]).select(F.explode(F.array(*[F.col(c) for c in cols])).alias("r")).select("r.*")
    same = F.col("lo") == F.col("hi")
    ranges = ranges.select(
        "column",
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # One row per column: every task can hold the ranges.
    placed = long.join(F.broadcast(ranges), "column")
    guess = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int")
    placed = placed.withColumn("_g", F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1)))

    def lower_of(b):
        return F.col("lo") + b * F.col("w")

    adjusted = (F.when((F.col("_g") > 0) & (F.col("value") < lower_of(F.col("_g"))), F.col("_g") - 1)
                 .when((F.col("_g") < bins - 1) & (F.col("value") >= lower_of(F.col("_g") + 1)),
                       F.col("_g") + 1)
                 .otherwise(F.col("_g")))
    counts = placed.withColumn("bin", adjusted).groupBy("column", "bin").agg(
        F.count(F.lit(1)).alias("count"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    grid = grid.select("column", "bin", lower_of(F.col("bin")).alias("lower"),
                       lower_of(F.col("bin") + 1).alias("upper"))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
