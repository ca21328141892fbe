"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks.

The mix is a fixed number of blocks of equally many words, and each shard holds
equally many of them.  A source with target ``t`` claims blocks with the
quotients ``t / 1, t / 3, t / 5, ...``; the highest quotients get the blocks of the
first shard, the next ones those of the second, and so on, which gives every
shard an integer quota of each source.  A seeded shuffle lays a source's
documents out along its blocks, going round again for more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.order import with_running
from kiln.session import materialize
from kiln.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: Parts that the documents of a source are joined in.
SPREAD = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """``source, source_size, target`` from one row of ``source, source_size`` per source.

    Sources in code point order, null last, get the weights in turn, and share
    ``share`` times all words by weight.  A target stops at ``repeats`` times
    the source's size, and the excess is shared again among the others until
    no target is above.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = materialize(sizes.select("source", "source_size", weight.alias("weight"),
                                    (F.col("source_size") * repeats).cast("double").alias("most")))
    total = (rows.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * level
        taken, open_ = rows.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        raised = (total - taken) / open_ if open_ else level
        if not open_ or raised <= level * (1 + 1e-12):
            break
        level = raised
    return rows.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def apportion(targets: DataFrame, shards: int, blocks: int) -> DataFrame:
    """``source, ends``: how many blocks each source has in the shards up to each one.

    Every shard has ``blocks`` blocks; equal quotients go by source, null last.
    """
    seats = shards * blocks
    total, sources = targets.agg(F.sum("target"), F.count("*")).first()
    # The sources have at least as many quotients above this as there are blocks, and few more.
    least = (total or 0.0) / (2 * seats + sources + 1)
    nth = F.sequence(F.lit(0).cast("long"), F.floor(F.col("target") / (2 * least) + 0.5)) if least else F.array()
    claims = targets.where("target > 0").select("source", "target", F.explode(nth).alias("nth"))
    order = [F.desc(F.col("target") / (2 * F.col("nth") + 1)), F.col("source").asc_nulls_last(), F.asc("nth")]
    won = claims.orderBy(*order).limit(seats).withColumn(
        "shard", F.floor((F.row_number().over(Window.orderBy(*order)) - 1) / blocks))
    ends = F.array(*[F.count_if(F.col("shard") <= shard) for shard in range(shards)])
    return won.groupBy("source").agg(ends.alias("ends"))


def mix(rows: DataFrame, blocks: int = 1024, shards: int = 16, seed: int = 17, repeats: int = 2) -> DataFrame:
    """Add ``source_size, target, copies, shards`` to rows of ``doc_id, source, size``.

    ``copies`` is how often the mix takes the document, from 0 to ``repeats``;
    ``shards`` says where each copy goes, in order.  A shard has ``blocks`` equal
    blocks of words.  Documents stay whole, so a source's words differ from its
    target by about half a block and one document.
    """
    rows = materialize(rows)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, repeats=repeats))
    words = (targets.agg(F.sum("target")).first()[0] or 1.0) / (shards * blocks)
    plan = targets.join(apportion(targets, shards, blocks).withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    placed = with_running(rows, ["source"], "size", seed=seed).withColumnRenamed("source", "_source")

    # Blocks before the middle of each copy, and the shard that has the copy's block.
    middles = [F.floor((F.col("before") + F.col("size") / 2 + F.col("source_size") * turn) / words) for turn in range(repeats)]
    places = F.transform(F.array(*middles), lambda at: F.size(F.filter("ends", lambda end: end <= at)))
    taken = F.filter(places, lambda shard: shard < shards)
    # A source's row stands in several copies, so that no task gets all documents of a large source.
    plan = plan.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    placed = placed.withColumn("_part", F.pmod(F.xxhash64("doc_id", "before"), F.lit(SPREAD)).cast("int"))
    return (
        placed.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_copy"))).drop("_source")
        .withColumn("shards", F.when(F.col("ends").isNull(), F.array().cast("array<int>")).otherwise(taken))
        .withColumn("copies", F.size("shards"))
        .select(*rows.columns, "source_size", "target", "copies", "shards")
    )


def sized(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id, source, size`` and ``others``: the number of words of each text, 0 for null."""
    words = F.array_remove(F.split(F.coalesce(F.col("text"), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return docs.select("doc_id", "source", F.size(words).cast("long").alias("size"), *others)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    return mix(sized(read_table(spark, sf_dir, "documents"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")
