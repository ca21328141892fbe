"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents come in batches.  The hashes of all lines seen so far stand in sorted
runs, bucketed by hash, so that a new batch meets them in merge joins that
shuffle none of them.  What no run holds becomes a run of its own; what some
run holds is only counted.  Once a level has a few runs they are merged into
one of the next level, so there are never many of them.

A line is known by its key: the line without white space at both ends and with
A-Z in lower case.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.texts import SPACES, ascii_lower
from kiln.session import output_dir
from kiln.sources.tables import read_table

#: Runs of one level that are merged into a run of the next.
FANOUT = 3
#: The most frequent lines reach every task in a table of this many rows.
#: Any other line has at most this share of all lines.
COMMON = 2048


class LineRuns:
    """``line, n_docs, last_id`` of all batches so far: in how many documents a line is, and the largest id.

    Each line is in exactly one run, with the numbers of the batch that brought
    it; later batches leave theirs in tables of repeats.  All are tables of the
    session's warehouse until :meth:`drop`.
    """

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[str]] = []
        self.repeats: list[str] = []
        self._tables: set[str] = set()

    def runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``doc_id, line``; a document must not be spread over batches."""
        counted = lines.select("line", "doc_id").distinct().groupBy("line").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
        own = self._save(counted)
        run = own
        if self.runs():
            earlier = map(self.spark.table, self.runs())
            run = self._save(reduce(lambda new, old: new.join(old, "line", "left_anti"), earlier, self.spark.table(own)))
            self.repeats.append(self._save(self.spark.table(own).join(self.spark.table(run), "line", "left_anti")))
            self._drop(own)
        self._push(run, 0)

    def frequent(self, min_docs: int) -> DataFrame:
        """Lines in at least ``min_docs`` documents of all batches."""
        empty = self.spark.createDataFrame([], "line binary, n_docs long, last_id long")
        again = reduce(DataFrame.unionByName, map(self.spark.table, self.repeats), empty).groupBy("line").agg(
            F.sum("n_docs").alias("more"), F.max("last_id").alias("later_id"))
        totals = [
            self.spark.table(run).join(again, "line", "left").select(
                "line", (F.col("n_docs") + F.coalesce("more", F.lit(0))).alias("n_docs"),
                F.greatest("last_id", "later_id").alias("last_id"))
            for run in self.runs()
        ]
        return reduce(DataFrame.unionByName, totals, empty).where(F.col("n_docs") >= min_docs)

    def drop(self) -> None:
        """Drop the tables of this object."""
        for name in list(self._tables):
            self._drop(name)

    def _push(self, run: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            merged = reduce(DataFrame.unionByName, map(self.spark.table, full)).repartition(self._buckets(), "line")
            self._push(self._save(merged), level + 1)
            for name in full:
                self._drop(name)

    def _buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _save(self, lines: DataFrame) -> str:
        name = f"kiln_lines_{uuid.uuid4().hex}"
        self._tables.add(name)
        lines.write.bucketBy(self._buckets(), "line").sortBy("line").saveAsTable(name)
        return name

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._tables.discard(name)


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, row, at, line``: hash and place of every line whose key has ``min_chars`` characters.

    ``row`` tells rows with one ``doc_id`` and different texts apart.
    """
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("row"), F.posexplode(_lines(text)).alias("at", "line"))
    key = ascii_lower(F.btrim("line", F.lit(SPACES)))
    return lines.withColumn("line", key).where(F.length("line") >= min_chars).withColumn("line", F.unhex(F.md5("line")))


def drop_repeated_lines(docs: DataFrame, out: str, min_docs: int = 3, min_chars: int = 20, batches: int = 5) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` of every row, without lines that many documents share.

    A line whose key has at least ``min_chars`` characters and is in at least
    ``min_docs`` documents stays only in the one with the largest ``doc_id``.
    A null text counts as one empty line.  Rows with one ``doc_id`` are one
    document, and so are rows without.  Other columns are not read.
    """
    spark = docs.sparkSession
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    line_hashes(docs, min_chars).select("*", batch).write.partitionBy("batch").parquet(f"{out}/lines")
    lines = spark.read.schema("doc_id long, row long, at int, line binary, batch int").parquet(f"{out}/lines")
    runs = LineRuns(spark)
    try:
        for i in range(batches):
            runs.add(lines.where(F.col("batch") == i))
        runs.frequent(min_docs).write.parquet(f"{out}/frequent")
    finally:
        runs.drop()
    frequent = spark.read.parquet(f"{out}/frequent")

    common = F.broadcast(frequent.orderBy(F.desc("n_docs"), "line").limit(COMMON))
    found = lines.join(common, "line").unionByName(
        lines.join(common, "line", "left_anti").join(frequent, "line"))
    dropped = found.where(~F.col("doc_id").eqNullSafe(F.col("last_id"))).groupBy("doc_id", "row").agg(
        F.collect_set("at").alias("dropped")).withColumnsRenamed({"doc_id": "dropped_id", "row": "dropped_row"})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("text"))
    same = texts["doc_id"].eqNullSafe(dropped["dropped_id"]) & (texts["row"] == dropped["dropped_row"])
    return texts.join(dropped, same, "left").select(
        "doc_id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("dropped"))).alias("text"))


def _without(text: Column, places: Column) -> Column:
    """The text without the lines at these places."""
    def kept(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda i: lines[i]), "\n")

    return F.transform(F.array(_lines(text)), kept)[0]  # as an element, the split text is worked out once


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of lines, how many go, and the digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, sf_dir, "documents"), output_dir(spark, "repeated-lines"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
