"""Streams stopped and restarted part-way give the batch result exactly."""

import os

from pyspark.sql import functions as F

from kiln.plans import fund_streams, funds, training_runs
from kiln.sources.tables import read_table
from tests.oracle import normalized


def _land_in_parts(df, folder, parts=3):
    """Append ``df`` to ``folder`` in ``parts`` groups of rows; yields after each."""
    bucket = F.abs(F.hash(*df.columns)) % parts
    for i in range(parts):
        df.where(bucket == i).write.mode("append").parquet(folder)
        yield i


def test_price_stream_restarts_without_loss_or_doubles(spark, sf_odd, scratch_dir):
    raw = read_table(spark, sf_odd, "fund_prices")
    # Repeats of every row in the last part, so keys seen in earlier runs come again.
    raw = raw.unionByName(raw.limit(50))
    source, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for _ in _land_in_parts(raw, source):
        out = fund_streams.ingest_price_stream(spark, source, target, max_files_per_trigger=2)
    expected = funds.clean_prices(raw)
    assert out.count() == expected.count()
    assert normalized(out.collect()) == normalized(expected.collect())
    quarantined = spark.read.parquet(os.path.join(target, "quarantine"))
    assert quarantined.count() == funds.validate_prices(raw)[1].count()


def test_volatility_stream_matches_batch(spark, sf_odd, scratch_dir):
    raw = read_table(spark, sf_odd, "fund_prices")
    source, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for _ in _land_in_parts(raw.unionByName(raw.limit(40)), source):
        out = fund_streams.volatility_stream(spark, source, target, max_files_per_trigger=1)
    expected = funds.group_volatility(funds.clean_prices(raw), "fund_symbol", "close")
    assert normalized(out.collect()) == normalized(expected.collect())


def test_epoch_stream_restarts_and_matches_batch(spark, sf_odd, scratch_dir):
    log = read_table(spark, sf_odd, "training_log")
    source, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for _ in _land_in_parts(log, source):
        out = training_runs.stream_epoch_metrics(spark, source, target, max_files_per_trigger=1)
    expected = training_runs.epoch_metrics(training_runs.current_batches(log))
    g, e = normalized(out.collect()), normalized(expected.collect())
    assert len(g) == len(e)
    for a, b in zip(g, e):
        assert a[:7] == b[:7]
        for x, y in zip(a[7:], b[7:]):
            assert (x is None and y is None) or abs(x - y) < 1e-9


def test_upsert_is_order_free_and_idempotent(spark, sf_odd):
    log = read_table(spark, sf_odd, "training_log")
    once = training_runs.upsert_batches(None, log)
    first, second = log.randomSplit([0.5, 0.5], seed=3)
    stepwise = training_runs.upsert_batches(training_runs.upsert_batches(None, second), first)
    again = training_runs.upsert_batches(once, log)
    assert normalized(once.collect()) == normalized(stepwise.collect())
    assert normalized(once.collect()) == normalized(again.collect())


def test_merging_the_log_again_keeps_the_batch_table(spark, sf_odd, scratch_dir):
    once = training_runs.training_log_upsert(spark, sf_odd, f"{scratch_dir}/batches")
    again = training_runs.training_log_upsert(spark, sf_odd, f"{scratch_dir}/batches")
    assert normalized(once.collect()) == normalized(again.collect())


def test_latest_logged_at_wins_over_arrival(spark):
    rows = [
        ("r", "m", 0, "train", 0, "loss", 1.0, 8, "2026-01-01 10:00:00", "2026-01-01 10:00:01"),
        ("r", "m", 0, "train", 0, "loss", 2.0, 8, "2026-01-01 09:00:00", "2026-01-01 12:00:00"),
        ("r", "m", 0, "train", 1, "loss", float("nan"), 4, "2026-01-01 10:00:00",
         "2026-01-01 10:00:02"),
    ]
    df = spark.createDataFrame(rows, "run_id string, model string, epoch int, stage string, batch int, "
                                     "metric string, value double, n_rows int, logged_at string, "
                                     "received_at string").withColumns(
        {"logged_at": F.to_timestamp("logged_at"), "received_at": F.to_timestamp("received_at")})
    cur = {r.batch: r for r in training_runs.current_batches(df).collect()}
    assert cur[0].value == 1.0 and cur[1].value is None
    (ep,) = training_runs.epoch_metrics(training_runs.current_batches(df)).collect()
    assert (ep.n_batches, ep.n_rows, ep.value_weighted, ep.value_mean) == (2, 12, 1.0, 1.0)
