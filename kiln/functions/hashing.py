"""Seeded, partition-independent orderings of rows.

A row's place in a pseudo-random order is the MD5 of ``seed:part:...:id`` as
lower-case hex, ties broken by the id.  The value depends on the seed and the
id only, so it is the same whatever the row order, file layout or number of
partitions, and the same text hash is available in other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex digits of the hash that name a bucket: 16**4 = 65,536 buckets of even size.
BUCKET_HEX_DIGITS = 4


def order_hash(seed: int | str, *parts: Column | str) -> Column:
    """MD5 hex of ``seed:part1:part2...``; each part is cast to text."""
    cols = [F.lit(str(seed))]
    for p in parts:
        c = F.col(p) if isinstance(p, str) else p
        cols.append(c.cast("string"))
    return F.md5(F.concat_ws(":", *cols))


def hash_bucket(hash_col: Column | str, digits: int = BUCKET_HEX_DIGITS) -> Column:
    """Integer bucket from the leading hex digits; buckets follow hash order."""
    c = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.conv(F.substring(c, 1, digits), 16, 10).cast("int")
