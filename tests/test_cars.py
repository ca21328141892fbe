"""Car metrics on small hand-made tables with known answers."""

from pyspark.sql import functions as F

from kiln.functions.arrays import argmax, softmax
from kiln.operators.splits import assign_batches, split_stratified
from kiln.plans import cars


def test_softmax_is_shift_free_and_argmax_takes_first(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([1001.0, 1003.0, 1003.0],)], "l array<double>")
    rows = df.select(softmax("l").alias("p"), argmax("l").alias("k")).collect()
    assert rows[0].k == rows[1].k == 1
    assert all(abs(a - b) < 1e-12 for a, b in zip(rows[0].p, rows[1].p))
    assert abs(sum(rows[0].p) - 1.0) < 1e-12


def test_stratified_quota_and_seed(spark):
    rows = [(i, 0) for i in range(7)] + [(100 + i, 1) for i in range(3)] + [(200, 2)]
    df = spark.createDataFrame(rows, "id bigint, c int")
    out = split_stratified(df, "id", "c", 0.7, seed=0)
    train = {r.c: r.n for r in out.where("split = 'train'").groupBy("c").count()
             .withColumnRenamed("count", "n").collect()}
    # T = 7; shares 4.45, 1.91, 0.64: floors 4, 1, 0 and two seats to the largest fractions.
    assert train == {0: 4, 1: 2, 2: 1}
    again = split_stratified(df.repartition(3), "id", "c", 0.7, seed=0)
    assert sorted(out.collect()) == sorted(again.collect())


def test_batches_drop_a_lone_last_row(spark):
    df = spark.range(33).withColumnRenamed("id", "offer_id")
    b = assign_batches(df, "offer_id", 16, [0, 1], seed=0, drop_singleton=True)
    sizes = sorted((r.epoch, r.batch_id, r["count"]) for r in b.groupBy("epoch", "batch_id").count().collect())
    assert sizes == [(0, 0, 16), (0, 1, 16), (1, 0, 16), (1, 1, 16)]
    first = {e: {r.offer_id for r in b.where((F.col("epoch") == e) & (F.col("batch_id") == 0)).collect()}
             for e in (0, 1)}
    assert first[0] != first[1]


def test_owner_class_needs_exact_text(spark):
    df = spark.createDataFrame([(1, "First Owner"), (2, "first owner"), (3, "Fourth & Above Owner")],
                               "offer_id bigint, owner string")
    got = sorted((r.offer_id, r.owner_class) for r in cars.with_owner_class(df).collect())
    assert got == [(1, 0), (3, 3)]
