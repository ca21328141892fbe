"""Packing of token pieces into sequences of one length, by linear grouping and best fit.

Only lengths matter to the packing, and there are no more of them than a
sequence has tokens.  So the whole plan is made from a histogram, whatever the
number of documents:

1. Large lengths are split into groups of equal cardinality and rounded up to
   the longest of their group, which leaves few sizes.
2. Configurations of these sizes that fill a sequence best are taken as often
   as the groups last.
3. Actual lengths take the places of the rounded ones, which frees some room.
4. Small pieces go into the fullest sequence that still holds them.

The plan says how many sequences have the same lengths inside.  Pieces of a
length are numbered by Spark and take their places by number.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.tokens import encoder, read_tokenizer, tokenizer_file
from kiln.session import materialize, output_dir
from kiln.sources.tables import read_table

#: Numbers of groups of large lengths that are tried.
GROUPS = (50, 100, 200, 400, 800, 1600)
#: Up to so many rows of counts, 24 MB, go to every task; more are joined by key.
HELD_COUNTS = 1_000_000

#: ``count`` sequences that hold pieces of these lengths, in order.
Run = tuple[int, tuple[int, ...]]


def plan_sequences(histogram: dict[int, int], capacity: int, groups: int = 400, large: float = 1 / 8) -> list[Run]:
    """Runs of equal sequences that together hold every piece of the histogram.

    Lengths over ``large`` of the capacity are grouped and packed by
    configurations, the others by best fit.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError("lengths must lie between 1 and the capacity")
    big = {k: n for k, n in histogram.items() if n and k > capacity * large}
    small = {k: n for k, n in histogram.items() if n and k <= capacity * large}
    runs = []
    members = _equal_groups(big, groups)
    for count, sizes in _configurations({k: sum(n for _, n in v) for k, v in members.items()}, capacity):
        runs += _substitute(count, sizes, members)
    return _best_fit(runs, small, capacity)


def _equal_groups(lengths: dict[int, int], groups: int) -> dict[int, list[list[int]]]:
    """Rounded size to ``[length, count]`` of its members; a length is never split, so groups are as equal as it allows."""
    share = max(1, sum(lengths.values()) // groups)
    members: dict[int, list[list[int]]] = {}
    held, size = share, 0
    for length in sorted(lengths, reverse=True):
        if held >= share:
            held, size = 0, length
            members[size] = []
        members[size].append([length, lengths[length]])
        held += lengths[length]
    return members


def _configurations(counts: dict[int, int], capacity: int) -> Iterator[Run]:
    """The largest size left with the sizes that fill its sequence best, as often as they last."""
    left = dict(sorted(counts.items(), reverse=True))
    while left:
        first = next(iter(left))
        chosen = [first, *_fill(left, first, capacity - first)]
        times = min(left[size] // n for size, n in Counter(chosen).items())
        for size in chosen:
            left[size] -= times
            if not left[size]:
                del left[size]
        yield times, tuple(chosen)


def _fill(left: dict[int, int], used: int, room: int) -> list[int]:
    """Sizes whose sum is the largest within ``room``, larger sizes first, each no more often than it is left."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for size, count in left.items():
        for _ in range(min(count - (size == used), room // size)):
            grown = (reach | reach << size) & mask
            if grown == reach:
                break
            steps.append((size, reach))
            reach = grown
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for size, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(size)
            total -= size
    return chosen


def _substitute(count: int, sizes: tuple[int, ...], members: dict[int, list[list[int]]]) -> Iterator[Run]:
    """Put actual lengths into ``count`` sequences of rounded sizes, longest first."""
    need = Counter(sizes)
    while count:
        heads = {size: members[size][0] for size in need}
        times = min(count, *(max(1, head[1] // need[size]) for size, head in heads.items()))
        if all(head[1] >= need[size] * times for size, head in heads.items()):
            lengths = [head[0] for size, head in heads.items() for _ in range(need[size])]
            for size, head in heads.items():
                head[1] -= need[size] * times
        else:  # a length runs out within one sequence
            times, lengths = 1, []
            for size, n in need.items():
                for _ in range(n):
                    lengths.append(members[size][0][0])
                    members[size][0][1] -= 1
                    if not members[size][0][1]:
                        members[size].pop(0)
        for size in need:
            if members[size] and not members[size][0][1]:
                members[size].pop(0)
        count -= times
        yield times, tuple(lengths)


def _best_fit(runs: list[Run], small: dict[int, int], capacity: int) -> list[Run]:
    """Add the small lengths, longest first, each to the fullest sequences with room for it."""
    by_room: dict[int, list[Run]] = defaultdict(list)
    for count, lengths in runs:
        by_room[capacity - sum(lengths)].append((count, lengths))
    rooms = sorted(by_room)
    for length in sorted(small, reverse=True):
        left = small[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, each = capacity, capacity // length
                count, lengths = max(1, left // each), ()
            else:
                room = rooms[at]
                count, lengths = by_room[room].pop()
                each = min(room // length, max(1, left // count))
            used = min(count, left // each) if left >= each else 1
            each = min(each, left)
            if at < len(rooms):
                if count > used:
                    by_room[room].append((count - used, lengths))
                if not by_room[room]:
                    rooms.pop(at)
            rest = room - each * length
            if not by_room[rest]:
                insort(rooms, rest)
            by_room[rest].append((used, lengths + (length,) * each))
            left -= used * each
    return [run for kept in by_room.values() for run in kept]


def pack(pieces: DataFrame, capacity: int, out: str) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`token_pieces`, without ``nth``.

    The rows are written under ``out`` first, so that their numbers hold when a
    task runs again.  They are not shuffled: a row's number among all of its
    length is ``nth``, its number in its task, and what earlier tasks have of it.
    """
    pieces.withColumn("_task", F.spark_partition_id()).write.parquet(out)
    rows = pieces.sparkSession.read.parquet(out)
    keys = ["length", "_task"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(counts.select(*keys, "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")))
    histogram = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    starts, bases, offsets = _places(best_plan(histogram, capacity))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        key = length.to_numpy(np.int64) << 40 | nth.to_numpy(np.int64)
        at = np.searchsorted(starts, key, side="right") - 1
        return pd.DataFrame({"sequence_id": bases[at] + key - starts[at], "offset": offsets[at]})

    # A row for each length of each task: small enough to hold in every task, unless there are very many of these.
    held = before.count() <= HELD_COUNTS
    before = before.drop("n")
    return (
        rows.join(F.broadcast(before) if held else before, keys)
        .withColumn("_place", place("length", F.col("_before") + F.col("nth")))
        .select(*[c for c in pieces.columns if c != "nth"], "_place.*")
    )


def best_plan(histogram: dict[int, int], capacity: int) -> list[Run]:
    """The plan with the fewest sequences over several numbers of groups; each takes milliseconds."""
    plans = [plan_sequences(histogram, capacity, groups) for groups in GROUPS]
    return min(plans, key=lambda runs: sum(count for count, _ in runs))


def _places(runs: list[Run]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From which number on the pieces of a length go to which sequences, and to which offset there."""
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for count, lengths in runs:
        offset = 0
        for length in lengths:
            rows.append((length << 40 | taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    table = np.asarray(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids, nth`` of each text (null: empty), which ends with ``end_id``.

    Only texts over ``capacity`` ids are cut; the first piece takes the odd
    length.  ``ids`` are little-endian unsigned 32-bit numbers.  ``nth`` numbers
    a task's pieces of each length from 0.
    """
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_json).encode
        seen = [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.iloc[at:at + 500], []
                for doc_id, ids in zip(part["doc_id"], encode(part["text"])):
                    ids += end
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append((doc_id, k, a, b - a, ids[4 * a:4 * b], seen[b - a]))
                        seen[b - a] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "nth"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary, nth long")


def checksummed(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, capacity: int = 1024,
                     end_id: int = 2) -> DataFrame:
    """Places of all documents' pieces in sequences of at most ``capacity`` tokens."""
    tokenizer_json = read_tokenizer(tokenizer or tokenizer_file())
    pieces = token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_json, end_id, capacity)
    return pack(checksummed(pieces), capacity, output_dir(spark, "packed_documents"))
