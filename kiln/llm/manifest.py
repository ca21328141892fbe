"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Every row has a digest.  In each group, digests in order form runs of eight
whose digests form runs again, until one is left; the groups' digests give the
root in the same way.  The manifest stores what each digest was made of, under
that digest.  A proof is found from the root down: the digits of a row's rank
pick a child at every level, and the children passed by are kept.  Read from
the bottom up, they lead from the row's digest back to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.order import ranked

#: Children of a node.
FANOUT = 8


def digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length before it, so that no two lists of values look alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _height(n: Column) -> Column:
    """Levels above ``n`` digests until one is left."""
    return sum(((n > FANOUT ** k).cast("int") for k in range(21)), F.lit(0))


def build_tree(leaves: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Digest the runs of ``tree, at, n, digest``, level by level.

    Returns the records ``node, children`` and each tree's top, ``tree, n, digest``.
    """
    spark = leaves.sparkSession
    nodes = leaves.select("tree", "n", "at", "digest", F.lit(None).cast("array<string>").alias("children"))
    largest = leaves.agg(F.max("n")).first()[0] or 0
    levels, size = [nodes], 1
    while size < largest:
        run = F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"]
        nodes = nodes.where(F.col("n") > size).groupBy("tree", "n", F.floor(F.col("at") / FANOUT).alias("at")).agg(
            run.alias("children"))
        nodes.select("tree", "n", "at", F.sha2(F.concat_ws("", "children"), 256).alias("digest"), "children").write.parquet(
            f"{out}/{len(levels)}")
        nodes = spark.read.parquet(f"{out}/{len(levels)}")
        levels.append(nodes)
        size *= FANOUT
    tops, records = levels[0].where("n = 1"), levels[0].where("false")
    for height, level in enumerate(levels[1:], 1):
        tops = tops.unionByName(level.where(F.col("n") <= FANOUT ** height))
        records = records.unionByName(level)
    # Runs of equal digests have one record.
    return (records.groupBy(F.col("digest").alias("node")).agg(F.first("children").alias("children")),
            tops.select("tree", "n", "digest"))


def _passed(children: Column, taken: Column) -> Column:
    """The children before and after the one taken."""
    return F.struct(F.concat_ws("", F.slice(children, 1, taken)).alias("before"),
                    F.concat_ws("", F.slice(children, taken + 2, FANOUT)).alias("after"))


def descend(nodes: DataFrame, records: DataFrame, levels: int, stop: int = 0) -> DataFrame:
    """Replace nodes by their children until all are ``stop`` levels above the leaves.

    ``nodes`` have ``digest, height, at, path`` and any other columns.  Rows asked
    for below one node go down together.  ``path`` grows by the children passed.
    """
    others = [c for c in nodes.columns if c not in ("digest", "height", "at", "path")]
    for _ in range(levels):
        open_ = (F.col("digest") == F.col("node")) & (F.col("height") > stop)
        inner = F.col("children").isNotNull()
        nodes = nodes.join(records, open_, "left").select(
            "*", F.posexplode(F.coalesce("children", F.array("digest"))).alias("taken", "child")
        ).select(
            *others, F.col("child").alias("digest"),
            (F.col("height") - inner.cast("int")).alias("height"),
            F.when(inner, F.col("at") * FANOUT + F.col("taken")).otherwise(F.col("at")).alias("at"),
            F.when(inner, F.array_append("path", _passed(F.col("children"), F.col("taken")))).otherwise(F.col("path")).alias("path"),
        )
    return nodes


def audit(rows: DataFrame, out: str) -> DataFrame:
    """Prove each row's place in the manifest of all rows and check what was received for it.

    ``rows`` have ``doc_id, lang, leaf, received``: the digest that the manifest
    holds, and that of the row as it is now.  Returns ``doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified``.  Languages are the groups, a null
    one first; in a language, rows stand by ``doc_id``, then ``leaf``, nulls first.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    rows.select("doc_id", tree.alias("tree"), "leaf", "received").write.parquet(f"{out}/rows")
    leaves = ranked(spark.read.parquet(f"{out}/rows"), "tree", ["doc_id", "leaf"], f"{out}/leaves")
    records, subroots = build_tree(leaves.withColumnRenamed("leaf", "digest"), f"{out}/languages")
    subroots = ranked(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("lang"), F.col("n").alias("lang_n"), "digest"),
                      "all", ["lang"], f"{out}/subroots").withColumnRenamed("all", "tree")
    upper, root = build_tree(subroots, f"{out}/dataset")

    n_langs, most = subroots.agg(F.count("*"), F.max("lang_n")).select("*").first()
    top = root.select(F.col("digest").alias("root"), "digest", _height(F.col("n")).alias("height"),
                      F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    found = descend(top, upper, _levels(n_langs)).select("root", "at", "path")
    langs = found.join(subroots, "at").select(
        "root", F.col("digest").alias("subroot"), F.col("lang").alias("tree"), "digest", _height(F.col("lang_n")).alias("height"),
        F.lit(0).cast("long").alias("at"), "path")
    runs = descend(langs, records, max(0, _levels(most or 0) - 1), stop=1)
    runs = runs.join(records, (F.col("digest") == F.col("node")) & (F.col("height") == 1), "left").select(
        "tree", F.col("at").alias("run"), "root", "subroot", "path", "children")

    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(
        F.array_append("path", _passed(F.col("children"), (F.col("at") % FANOUT).cast("int"))))
    proven = leaves.withColumn("run", F.floor(F.col("at") / FANOUT)).join(runs, ["tree", "run"]).select(
        "doc_id", "leaf", "received", "subroot", "root", F.reverse(path).alias("path"))
    folded = F.aggregate("path", F.col("received"), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
    siblings = F.concat_ws("", F.transform("path", lambda s: F.concat(s["before"], s["after"])))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def _levels(n: int) -> int:
    levels = 0
    while FANOUT ** levels < n:
        levels += 1
    return levels
