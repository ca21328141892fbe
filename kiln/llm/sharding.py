"""Resharding that moves the fewest bytes, by minimum-cost flow.

Old shards supply bytes, new ones take them up to their capacity, and a byte
costs something only when it changes its shard.  The flow of least cost says
how many bytes go from where to where; a seeded shuffle lays each old shard's
rows out and cuts it into blocks of those sizes.  Only shards that give or take
rows are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.order import with_running
from kiln.session import materialize, output_dir
from kiln.sources.tables import read_table


def cheapest_flow(supply: list[int], demand: list[int], cost: list[list[int]]) -> dict[tuple[int, int], int]:
    """Bytes from each supplier to each taker at the least total cost; both sides must add up to the same.

    Successive cheapest paths: each round sends what it can along the cheapest
    path from a supplier with bytes left to a taker with room, which may take
    back earlier choices.  The work depends on the number of shards only.
    """
    flow: dict[tuple[int, int], int] = {}
    left, room = list(supply), list(demand)
    while any(left):
        reached = {("s", i): (0, None) for i, n in enumerate(left) if n}
        changed = True
        while changed:
            changed = False
            for i in range(len(supply)):
                for j in range(len(demand)):
                    ends = [(("s", i), ("t", j), cost[i][j])]
                    if flow.get((i, j)):
                        ends.append((("t", j), ("s", i), -cost[i][j]))
                    for a, b, price in ends:
                        if a in reached and (b not in reached or reached[a][0] + price < reached[b][0]):
                            reached[b] = (reached[a][0] + price, a)
                            changed = True
        last = min((("t", j) for j, n in enumerate(room) if n), key=lambda t: reached[t][0])
        path = [last]
        while reached[path[-1]][1]:
            path.append(reached[path[-1]][1])
        steps = list(zip(path[1:], path))
        amount = min([left[path[-1][1]], room[last[1]], *(flow[b[1], a[1]] for a, b in steps if a[0] == "t")])
        for a, b in steps:
            edge, sign = ((a[1], b[1]), 1) if a[0] == "s" else ((b[1], a[1]), -1)
            flow[edge] = flow.get(edge, 0) + sign * amount
        left[path[-1][1]] -= amount
        room[last[1]] -= amount
    return {edge: n for edge, n in flow.items() if n}


def reshard(docs: DataFrame, old: Column, n_old: int, n_new: int, out: str, seed: int = 5) -> DataFrame:
    """The documents with ``old_shard``, ``shard``, ``size`` and ``slot``, in ``n_new`` shards of nearly equal bytes.

    ``old`` gives each row's shard from 0 to ``n_old - 1``; null counts as 0.
    A row's size is the UTF-8 bytes of ``text`` (null: none) plus 1; rows stay
    whole, so shards differ by a few documents at most.  ``slot`` numbers a shard's rows
    from 0.  Changed shards are written to ``out``, one folder each.  ``doc_id``
    must be unique and not null.
    """
    size = F.octet_length(F.coalesce(F.col("text"), F.lit(""))).cast("long") + 1
    rows = materialize(docs.select("doc_id", F.coalesce(old.cast("int"), F.lit(0)).alias("old_shard"), size.alias("size")))
    held = dict(rows.groupBy("old_shard").agg(F.sum("size")).collect())
    supply = [held.get(i, 0) for i in range(n_old)]
    total = sum(supply)
    capacity = [total * (j + 1) // n_new - total * j // n_new for j in range(n_new)]
    flow = cheapest_flow(supply, capacity, [[int(i != j) for j in range(n_new)] for i in range(n_old)])
    blocks, start = [], dict.fromkeys(range(n_old), 0)
    for (i, j), n in sorted(flow.items(), key=lambda e: (e[0][0] != e[0][1], e[0])):
        blocks.append((i, start[i], start[i] + n, j))
        start[i] += n
    moves = docs.sparkSession.createDataFrame(blocks, "from_shard int, low long, high long, shard int")
    middle = F.col("before") + F.floor(F.col("size") / 2)
    inside = (F.col("old_shard") == F.col("from_shard")) & (middle >= F.col("low")) & (middle < F.col("high"))
    assigned = with_running(rows, ["old_shard"], "size", seed=seed).join(F.broadcast(moves), inside).select(
        "doc_id", "old_shard", "size", "shard")
    placed = with_running(materialize(assigned), ["shard"], "size", seed=seed).select(
        "doc_id", "old_shard", "size", "shard", F.col("nth").alias("slot"))
    changed = sorted({k for edge in flow if edge[0] != edge[1] for k in edge if k < n_new})
    return _rewritten(docs, materialize(placed), changed, out)


def _rewritten(docs: DataFrame, placed: DataFrame, changed: list[int], out: str) -> DataFrame:
    """Write the rows of changed shards; read those and, from where they are, all others."""
    names = [c for c in docs.columns if c == "doc_id" or c not in placed.columns]
    moved = docs.select(names).join(placed.where(F.col("shard").isin(changed)), "doc_id")
    moved.write.partitionBy("shard").parquet(out)
    written = docs.sparkSession.read.schema(moved.schema).parquet(out)
    rest = docs.select(names).join(placed.where(~F.col("shard").isin(changed)), "doc_id")
    return written if len(changed) == placed.agg(F.count_distinct("shard")).first()[0] else written.unionByName(rest)


def resharded_documents(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """Documents sharded by source, with its hot shard, moved into ``shards`` shards of equal bytes."""
    docs = read_table(spark, sf_dir, "documents")
    by_source = F.pmod(F.xxhash64("source"), F.lit(shards))
    return reshard(docs, by_source, shards, shards, output_dir(spark, "resharded_documents")).select(
        "doc_id", "size", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
