"""Documents whose word shingles overlap, by rare-first prefix filtering.

Two sets can only reach the wanted Jaccard similarity if they share an element
among the first few of each in any order that is the same for all sets.  The
order here puts rare shingles first.  To count only what prefixes reach, the
shingles with small hashes come before all others, rare ones first among them.

Documents that share a prefix shingle are compared with one of them, the same
one wherever it can be, a hub.  For documents that this leaves in different
components, all shingles are put in rare-first order, so that a passage in many
documents brings few of them together.  They are compared with more hubs, and
what is still apart then meets each other.  Documents close to their hub carry
what sets them apart from it, which tells how far two of them are from each other.  Lengths, positions and slot counts rule pairs out
before their sets are read, and each pair is verified once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.components import add_links, few_tasks
from kiln.session import materialize, output_dir, store
from kiln.sources.tables import read_table

#: Bytes of text hashed at a time.
WINDOW = 1 << 20
#: Ranges of hash values in which a set's elements are counted.
SLOTS = 32
#: How many other documents each document meets for a shingle they share, by round.
HUBS = (1, 12)
#: Shingles by which a document may differ from its hub and still carry them into the join.
CARRIED = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15


@lru_cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of a text, with A to Z in lower case.

    A word's hash is the polynomial of its bytes, taken from a running sum over
    the window, so the work is a few array operations whatever the words are.
    """
    found, start = [], 0
    while start < len(text):
        end = min(len(text), start + WINDOW)
        data = np.frombuffer(text, np.uint8, end - start, start)
        while end < len(text) and _IN_WORD[data[-1]]:  # end between words
            cut = np.flatnonzero(~_IN_WORD[data])
            end = start + int(cut[-1]) + 1 if len(cut) else min(len(text), start + 2 * len(data))
            data = np.frombuffer(text, np.uint8, end - start, start)
        up, down = _powers(1 << (len(data) - 1).bit_length())
        edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:len(data)])])
        found.append(_mixed((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]]))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words; fewer words make one shingle."""
    words = word_hashes((text or "").encode())
    n = max(min(len(words), 1), len(words) - width + 1)
    total = np.full(n, min(len(words), width), np.uint64)
    for k in range(min(width, len(words))):
        total = _mixed(total + words[k:k + n] * np.uint64(2 * k + 3))
    return np.unique(total)


def prefix_length(n: int, percent: int) -> int:
    """Elements of a set of ``n`` of which a similar set must have one."""
    return n - (n * percent + 99) // 100 + 1


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n, same, counted, slots, low``: what finding candidates needs of each document's set.

    ``low`` holds the shingles with the smallest hashes: those below a fixed
    value, and more where these don't fill the prefix.  ``same`` is a digest of
    the set, null when it is empty.
    """
    limit = np.uint64(min(2**64 - 1, int(2**64 * 1.35 * (1 - percent / 100))))
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("same", pa.binary()), ("counted", pa.bool_()),
                        ("slots", pa.list_(pa.int32())), ("low", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(text.as_py(), width) for text in part["text"]]
                below = [int(np.searchsorted(s, limit)) for s in sets]
                need = [prefix_length(len(s), percent) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                             pa.binary()),
                    pa.array([b >= p for b, p in zip(below, need)], pa.bool_()),
                    pa.array([np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=SLOTS) for s in sets],
                             schema.field("slots").type),
                    pa.array([s[:max(b, p)].view(np.int64) for s, b, p in zip(sets, below, need)],
                             schema.field("low").type),
                ], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n long, same binary, counted boolean, slots array<int>, low array<long>")


def _shared_prefixes(sketches: DataFrame, percent: int) -> DataFrame:
    """``h, doc_id, n, at``: prefix shingles that other documents have too, and their place in the set's order."""
    low = sketches.select("doc_id", F.explode("low").alias("h"))
    shared = low.groupBy("h").agg(F.count("*").alias("df")).where("df > 1")
    order = Window.partitionBy("doc_id").orderBy("df", "h")
    ranked = low.join(shared, "h").select(
        "doc_id", "h", F.row_number().over(order).alias("r"),
        F.count("*").over(Window.partitionBy("doc_id")).alias("n_shared"))
    sizes = sketches.select("doc_id", "n", "counted", F.size("low").alias("n_low"))
    # Shingles that no other document has come first.  Where the counted ones don't fill the prefix, all of it is here.
    at = F.when(F.col("counted"), F.col("n_low") - F.col("n_shared") + F.col("r")).otherwise(1)
    return (
        ranked.join(sizes, "doc_id").withColumn("at", at)
        .where(f"at <= n - floor((n * {percent} + 99) / 100) + 1")
        .select("h", "doc_id", "n", "at")
    )


def _verified(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Linked pairs ``a, b`` among candidates ``a, b, n_a, n_b``, of which each is verified once."""
    def with_both(rows: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            rows = rows.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return rows

    close = with_both(pairs.distinct(), sketches, "slots").where(_alike("slots_a", "slots_b", "n_a", "n_b", percent))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return with_both(close.select("a", "b", "n_a", "n_b"), sets, "set").where(
        common * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _alike(slots_x: str, slots_y: str, n_x: str, n_y: str, percent: int) -> Column:
    """Whether slot counts differ by no more than similar sets do; sets differ by at least as much as their counts."""
    sizes = F.col(n_x) + F.col(n_y)
    return _slots_apart(slots_x, slots_y) <= _allowed(sizes, percent)


def _slots_apart(slots_x: str, slots_y: str) -> Column:
    return F.aggregate(F.zip_with(slots_x, slots_y, lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)


def _allowed(sizes: Column, percent: int) -> Column:
    """Elements that only one of two similar sets has, at most, by the sum of their sizes."""
    return sizes - 2 * F.ceil(percent * sizes / (100 + percent))


def _pair(x: str, y: str, percent: int) -> tuple[list[Column], Column]:
    """Columns of a candidate pair from two sides, smaller id first, and the filters on lengths and positions.

    What follows the first shingle that two similar sets share is enough to
    reach the similarity, so such a pair passes there, if nowhere else.
    """
    rising = F.col(f"{x}.doc_id") < F.col(f"{y}.doc_id")
    columns = [F.when(rising, F.col(f"{first}.{c}")).otherwise(F.col(f"{second}.{c}")).alias(name)
               for c, names in (("doc_id", ("a", "b")), ("n", ("n_a", "n_b")))
               for name, first, second in ((names[0], x, y), (names[1], y, x))]
    sizes = F.col(f"{x}.n"), F.col(f"{y}.n")
    rest = F.least(*[F.col(f"{side}.n") - F.col(f"{side}.at") for side in (x, y)])
    enough = (1 + rest) * (100 + percent) >= percent * (sizes[0] + sizes[1])
    return columns, (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & enough


def similar_components(docs: DataFrame, out: str, width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` in a hundred; a component is
    named by its smallest ``doc_id``.  Texts without words, empty and null ones
    have no shingles and no links.  ``doc_id`` must be unique and not null.
    """
    every = store(_sketches(docs, width, percent), f"{out}/sketches")
    same = materialize(every.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("doc_id")))
    sketches = every.join(same.select("doc_id"), "doc_id", "left_semi")
    prefixes = store(_shared_prefixes(sketches, percent), f"{out}/prefixes")
    met = prefixes.groupBy("h").agg(F.count("*").alias("k")).where("k > 1").select("h")
    prefixes = materialize(prefixes.join(met, "h"))
    sets = store(_sets(docs.join(prefixes.select("doc_id").distinct(), "doc_id", "left_semi"), width), f"{out}/sets")

    components = None
    for turn, hubs in enumerate([*HUBS, 1]):
        open_ = _open_groups(_in_components(prefixes, components), turn, hubs)
        if turn == 1:
            prefixes = materialize(_rare_first(sets.join(open_.select("doc_id").distinct(), "doc_id"), percent))
            open_ = _open_groups(_in_components(prefixes, components), turn, hubs)
        open_ = materialize(open_)
        if turn < len(HUBS):
            pairs = _with_hubs(open_, percent)
        else:
            pairs = _across(_with_differences(open_, sketches, sets), percent)
        found = materialize(_verified(pairs, sketches, sets, percent))
        n = found.count()
        if not n:
            continue
        components = materialize(add_links(components, few_tasks(found, n)))
        components = few_tasks(components, components.count())
    named = same.withColumnRenamed("doc_id", "first_id")
    if components is None:
        named = named.withColumn("component_id", F.col("first_id"))
    else:
        named = named.join(components, F.col("first_id") == F.col("node"), "left").select(
            "same", F.coalesce("component", "first_id").alias("component_id"))
    return every.select("doc_id", "n", "same").join(named.select("same", "component_id"), "same", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(text.as_py(), width).view(np.int64) for text in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "set"])

    return docs.select("doc_id", "text").mapInArrow(whole, "doc_id long, set array<long>")


def _in_components(prefixes: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return prefixes.withColumn("component", F.col("doc_id"))
    return prefixes.join(components, F.col("doc_id") == F.col("node"), "left").select(
        *prefixes.columns, F.coalesce("component", "doc_id").alias("component"))


def _open_groups(rows: DataFrame, turn: int, hubs: int) -> DataFrame:
    """Prefix rows of shingles whose documents lie in several components, with some of these documents, the hubs.

    Each hub is the first of a shingle's documents in a shuffle of its own.
    """
    first = [F.min(F.struct(F.xxhash64(F.lit(turn), F.lit(k), "doc_id").alias("o"), "doc_id", "n", "at", "component"))
             for k in range(hubs)]
    groups = rows.groupBy("h").agg(F.array(*first).alias("hubs"), F.min("component").alias("low"),
                                   F.max("component").alias("high"))
    return rows.join(groups.where("low < high").select("h", "hubs"), "h")


def _rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """``h, doc_id, n, at``: the prefixes when all shingles of these documents are in rare-first order."""
    rows = sets.select("doc_id", F.size("set").cast("long").alias("n"), F.explode("set").alias("h"))
    shared = rows.groupBy("h").agg(F.count("*").alias("df")).where("df > 1")
    document = Window.partitionBy("doc_id")
    at = F.col("n") - F.count("*").over(document) + F.row_number().over(document.orderBy("df", "h"))
    return rows.join(shared, "h").withColumn("at", at).where(
        f"at <= n - floor((n * {percent} + 99) / 100) + 1").select("h", "doc_id", "n", "at")


def _with_differences(rows: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``hub`` and ``own``: shingles that only one of a document and its hub has; null if there are more than ``CARRIED``."""
    rows = rows.withColumn("hub", F.col("hubs")[0]).withColumn("hub_id", F.col("hub.doc_id"))
    pairs = rows.select("doc_id", "hub_id").distinct()
    hubs = {c: t.select(F.col("doc_id").alias("hub_id"), F.col(c).alias(f"hub_{c}"))
            for c, t in (("slots", sketches), ("set", sets))}
    near = pairs.join(sketches.select("doc_id", "slots"), "doc_id").join(hubs["slots"], "hub_id").where(
        _slots_apart("slots", "hub_slots") <= CARRIED).select("doc_id", "hub_id")
    own = F.concat(F.array_except("set", "hub_set"), F.array_except("hub_set", "set"))
    known = near.join(sets, "doc_id").join(hubs["set"], "hub_id").select(
        "doc_id", "hub_id", own.alias("own")).where(F.size("own") <= CARRIED)
    return rows.join(known, ["doc_id", "hub_id"], "left")


def _with_hubs(rows: DataFrame, percent: int) -> DataFrame:
    columns, fitting = _pair("x", "hub", percent)
    return rows.select(F.struct("doc_id", "n", "at").alias("x"), F.explode("hubs").alias("hub"), "component").where(
        (F.col("component") != F.col("hub.component")) & fitting).select(*columns)


def _across(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components; one side always lies outside the hub's, which may be very large.

    Both sides of a pair have the same hub, so what sets them apart is what
    only one of them has among its differences from the hub.
    """
    columns, fitting = _pair("x", "y", percent)
    own = F.array_size("x.own") + F.array_size("y.own") - 2 * F.array_size(F.array_intersect("x.own", "y.own"))
    near = F.coalesce(own <= _allowed(F.col("x.n") + F.col("y.n"), percent), F.lit(True))
    x = rows.where(F.col("component") != F.col("hub.component")).alias("x")
    y = rows.alias("y")
    once = (F.col("y.component") == F.col("y.hub.component")) | (F.col("x.component") < F.col("y.component"))
    apart = F.col("x.component") != F.col("y.component")
    return x.join(y, (F.col("x.h") == F.col("y.h")) & apart & once & fitting & near).select(*columns)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of near copies among all documents of the folder."""
    return similar_components(read_table(spark, sf_dir, "documents"), output_dir(spark, "near_copies"))
