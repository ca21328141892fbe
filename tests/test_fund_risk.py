"""Falls and market risk of funds on small made-up prices, and against SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kiln.plans import fund_risk
from tests.oracle import assert_matches_sql


@pytest.fixture(scope="module")
def prices(spark):
    series = {"FALL": [5, 8, 8, 6, 4, 7, 8, 9, 4.5], "RISE": [1, 2, 3], "NONE": [None, float("nan"), -1, float("inf"), 0],
              "GAP": [None, 10, None, 5], "FLAT": [3, 3, 3]}
    rows = [(f, dt.date(2021, 1, 1 + i), None if c is None else float(c)) for f, closes in series.items() for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "fund_symbol string, price_date date, close double").repartition(4)


def test_deepest_fall_with_its_dates(prices):
    got = {r[0]: tuple(r)[1:] for r in fund_risk.drawdowns(prices).collect()}

    def day(n):
        return dt.date(2021, 1, n)

    # Two falls by a half: the first one counts, from the last day at the high.
    assert got == {"FALL": (9, 0.5, day(3), day(5), day(7)), "RISE": (3, 0.0, None, None, None), "NONE": (0, None, None, None, None),
                   "GAP": (2, 0.5, day(2), day(4), None), "FLAT": (3, 0.0, None, None, None)}


def test_risk_of_funds_without_enough_moves(prices):
    got = {r["fund_symbol"]: r for r in fund_risk.market_risk(prices).collect()}
    assert [got[f]["n_returns"] for f in ("FALL", "RISE", "NONE", "GAP", "FLAT")] == [8, 2, 0, 1, 2]
    assert got["GAP"]["volatility"] is None and got["NONE"]["beta"] is None
    assert got["FLAT"]["volatility"] == got["FLAT"]["beta"] == 0 and got["FLAT"]["correlation"] is None


def test_volatility_ignores_the_price_level(prices):
    dearer = prices.withColumn("close", F.col("close") * 4)
    a, b = ({r[0]: r["volatility"] for r in fund_risk.market_risk(p).collect()} for p in (prices, dearer))
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, folder):
    for job, sql in ((fund_risk.fund_drawdown, fund_risk.FUND_DRAWDOWN_SQL), (fund_risk.fund_market_risk, fund_risk.FUND_MARKET_RISK_SQL)):
        assert_matches_sql(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}", ["fund_prices"])


def test_no_prices(spark, prices):
    assert fund_risk.drawdowns(prices.where("false")).count() == fund_risk.market_risk(prices.where("false")).count() == 0
