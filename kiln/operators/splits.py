"""Exact-size, seeded train/test splits and per-epoch mini-batches.

Rows are ranked by a seeded hash of their id (see ``kiln.functions.hashing``).
A global ``row_number`` would pull every row through one task, so the rank is
built in two levels instead: rows fall into 65,536 hash buckets of even size,
a small table of bucket counts gives each bucket's offset, and only rows
that need an exact rank are sorted, each bucket in its own task.

For a split only the bucket that holds the cut is ranked, to find the last row
of the first part; every row is then compared with that one.  Mini-batches need every row's rank,
which is a window partitioned by bucket, still spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.hashing import BUCKET_HEX_DIGITS, hash_bucket, order_hash

_H, _B, _N, _BEFORE, _RANK, _CUT, _LAST = "_h", "_bucket", "_n", "_before", "_rank", "_cut", "_last"


def _keyed(df: DataFrame, id_col: str, seed: int | str, parts: Sequence[str] = (),
           digits: int = BUCKET_HEX_DIGITS) -> DataFrame:
    h = order_hash(seed, *parts, id_col)
    return df.withColumn(_H, h).withColumn(_B, hash_bucket(F.col(_H), digits))


def _bucket_offsets(keyed: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows per (group, bucket) and the number of rows in earlier buckets."""
    counts = keyed.groupBy(*group_cols, _B).agg(F.count(F.lit(1)).alias(_N))
    w = Window.partitionBy(*group_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(w), F.lit(0)))


def _rank_within(df: DataFrame, group_cols: Sequence[str], id_col: str) -> Column:
    w = Window.partitionBy(*group_cols, _B).orderBy(_H, id_col)
    return F.col(_BEFORE) + F.row_number().over(w) - 1


def ranked_cut(df: DataFrame, id_col: str, seed: int | str, cuts: DataFrame,
               group_cols: Sequence[str] = (), first: str = "test", rest: str = "train",
               out_col: str = "split") -> DataFrame:
    """Label the first ``_cut`` rows of each group's seeded order ``first``.

    ``cuts`` holds ``group_cols`` and ``_cut``, the size of the first part
    (one row when there are no group columns).  Returns ``df`` with
    ``out_col`` added.  The cut is exact for unique ids; rows that share an id
    stay on one side.
    """
    group_cols = list(group_cols)
    # Grouped cuts use 4,096 buckets per group so the offset table stays small.
    keyed = _keyed(df.select(*group_cols, id_col), id_col, seed, digits=3 if group_cols else BUCKET_HEX_DIGITS)
    offsets = _bucket_offsets(keyed, group_cols)
    offsets = offsets.join(cuts, group_cols) if group_cols else offsets.withColumn(_CUT, cuts.select(_CUT).scalar())
    at_cut = offsets.where((F.col(_BEFORE) < F.col(_CUT)) & (F.col(_CUT) <= F.col(_BEFORE) + F.col(_N)))
    near = keyed.join(at_cut, [*group_cols, _B])
    place = F.struct(F.col(_H).alias("h"), F.col(id_col).alias("id"))
    last = near.withColumn(_RANK, _rank_within(near, group_cols, id_col)).where(
        F.col(_RANK) == F.col(_CUT) - 1).select(*group_cols, place.alias(_LAST))
    own = F.struct(order_hash(seed, id_col).alias("h"), F.col(id_col).alias("id"))
    if group_cols:  # one row per group
        placed = df.join(last, group_cols, "left").select(*df.columns, _LAST)
    else:
        placed = df.withColumn(_LAST, last.scalar())
    return placed.withColumn(out_col, F.when(own <= F.col(_LAST), first).otherwise(rest)).drop(_LAST)


def split_random(df: DataFrame, id_col: str, seed: int | str, test_size: float | None = None,
                 train_size: float | None = None, out_col: str = "split") -> DataFrame:
    """Seeded exact-size split: test gets ``ceil(n * test_size)`` rows, or
    train gets ``floor(n * train_size)`` rows; both sizes are computed in double."""
    if (test_size is None) == (train_size is None):
        raise ValueError("give exactly one of test_size and train_size")
    n = F.count(F.lit(1)).cast("double")
    if test_size is not None:
        cuts = df.agg(F.ceil(n * F.lit(float(test_size))).cast("long").alias(_CUT))
        return ranked_cut(df, id_col, seed, cuts, first="test", rest="train", out_col=out_col)
    cuts = df.agg(F.floor(n * F.lit(float(train_size))).cast("long").alias(_CUT))
    return ranked_cut(df, id_col, seed, cuts, first="train", rest="test", out_col=out_col)


def stratified_quotas(df: DataFrame, label_col: str, train_size: float) -> DataFrame:
    """Train rows per class: ``floor(T * n_c / n)`` with ``T = floor(n * train_size)``,
    then one more seat for each of the largest remainders, ties to the
    smaller label.  One row per class, so the table is as small as the label set."""
    per_class = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_c"))
    every = Window.partitionBy()
    total = F.sum("n_c").over(every)
    train_total = F.floor(total.cast("double") * F.lit(float(train_size))).cast("long")
    # Whole numbers, wide enough for the product, so that equal remainders tie exactly.
    wide = "CAST(_T AS DECIMAL(18, 0)) * CAST(n_c AS DECIMAL(18, 0))"
    q = (per_class
         .withColumns({"_n": total, "_T": train_total})
         .withColumns({"_base": F.expr(f"{wide} DIV _n"), "_rest": F.expr(f"{wide} % _n")}))
    left = F.col("_T") - F.sum("_base").over(every)
    by_rest = Window.orderBy(F.col("_rest").desc(), F.col(label_col).asc())
    q = q.withColumn("_left", left).withColumn("_place", F.row_number().over(by_rest))
    seat = F.when(F.col("_place") <= F.col("_left"), 1).otherwise(0)
    return q.select(label_col, "n_c", (F.col("_base") + seat).alias(_CUT))


def split_stratified(df: DataFrame, id_col: str, label_col: str, train_size: float,
                     seed: int | str, out_col: str = "split") -> DataFrame:
    """Exact stratified split: each class sends its quota of rows, chosen by the
    seeded order within the class, to train and the rest to test."""
    quotas = stratified_quotas(df, label_col, train_size).select(label_col, _CUT)
    return ranked_cut(df, id_col, seed, quotas, group_cols=[label_col],
                      first="train", rest="test", out_col=out_col)


def assign_folds(df: DataFrame, id_col: str, folds: int, seed: int | str, out_col: str = "fold") -> DataFrame:
    """Deal the rows, in their seeded order, to ``folds`` parts whose sizes differ by one row at most."""
    keyed = _keyed(df, id_col, seed)
    offsets = _bucket_offsets(keyed, []).select(_B, _BEFORE)
    placed = keyed.join(offsets, _B)
    return placed.withColumn(out_col, (_rank_within(placed, [], id_col) % folds).cast("int")).select(*df.columns, out_col)


def assign_batches(df: DataFrame, id_col: str, size: int, epochs: Sequence[int], seed: int | str,
                   drop_singleton: bool = False) -> DataFrame:
    """Per epoch, order the rows by a hash of (seed, epoch, id) and give the row
    at 0-based place r the batch ``floor(r / size)``.

    With ``drop_singleton`` a last batch holding exactly one row is left out,
    as loaders that refuse one-row batches do.  Returns ``epoch``, ``id_col``
    and ``batch_id``.
    """
    per_epoch = df.select(id_col).withColumn(
        "epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    keyed = _keyed(per_epoch, id_col, seed, parts=["epoch"])
    offsets = _bucket_offsets(keyed, ["epoch"])
    placed = keyed.join(offsets, ["epoch", _B])
    ranked = placed.withColumn(_RANK, _rank_within(placed, ["epoch"], id_col))
    out = ranked.select(
        F.col("epoch").cast("int").alias("epoch"), id_col,
        F.floor(F.col(_RANK) / F.lit(size)).cast("int").alias("batch_id"), _RANK)
    if drop_singleton:
        m = df.select(F.count(F.lit(1))).scalar()
        out = out.where(~((m % F.lit(size) == 1) & (F.col(_RANK) == m - 1)))
    return out.drop(_RANK)
