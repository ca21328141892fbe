"""Sizes and quotas of splits."""

from pyspark.sql import functions as F

from kiln.operators.splits import split_random, split_stratified, stratified_quotas


def test_equal_remainders_go_to_the_smaller_class(spark):
    rows = [(i, label) for i, label in enumerate("ab" + "c" * 7)]
    quotas = stratified_quotas(spark.createDataFrame(rows, "id long, label string"), "label", 0.7)
    assert {r["label"]: r["_cut"] for r in quotas.collect()} == {"a": 1, "b": 1, "c": 4}


def test_split_takes_the_first_rows_by_hash_whatever_the_partitions(spark):
    ids = spark.range(1003).select("id", (F.col("id") % 3).alias("label"))
    by_hash = [r["id"] for r in ids.orderBy(F.md5(F.concat_ws(":", F.lit("7"), F.col("id").cast("string")))).collect()]
    for rows in (ids, ids.repartition(5, "label")):
        split = split_random(rows, "id", seed=7, test_size=0.2)
        assert {r["id"] for r in split.where("split = 'test'").collect()} == set(by_hash[:201])
        assert split.count() == 1003


def test_split_of_empty_and_unsplit_tables(spark):
    assert split_random(spark.range(0), "id", seed=7, test_size=0.2).count() == 0
    assert {r["split"] for r in split_random(spark.range(9), "id", seed=7, train_size=0.0).collect()} == {"test"}


def test_stratified_split_meets_its_quotas(spark):
    rows = spark.createDataFrame([(i, label) for i, label in enumerate("ab" + "c" * 7)], "id long, label string")
    train = split_stratified(rows, "id", "label", 0.7, seed=1).where("split = 'train'")
    assert dict(train.groupBy("label").count().collect()) == {"a": 1, "b": 1, "c": 4}
