import os
import time

from pyspark.sql import functions as F

from kiln.session import materialize, shuffles_dropped, store


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for folder in disk.localDirsString() for _, _, names in os.walk(folder) for name in names
            if name.startswith("shuffle_")}


def test_written_tables_leave_no_shuffle_files(spark, scratch_dir):
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    for written in (materialize(counts), store(counts, f"{scratch_dir}/counts")):
        assert sorted(map(tuple, written.collect())) == [(k, 143 if k < 6 else 142) for k in range(7)]
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left


def test_settings_come_back_after_writes_that_overlap(spark):
    before = dict(spark.conf.getAll)
    first, second = shuffles_dropped(spark), shuffles_dropped(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert dict(spark.conf.getAll) != before
    second.__exit__(None, None, None)
    assert dict(spark.conf.getAll) == before
