import datetime as dt

from pyspark.sql import functions as F

from kiln.plans import funds
from kiln.sources.schemas import FUND_PRICES
from tests.oracle import assert_matches_sql


def test_date_validation_rules(spark):
    rows = [("2021-02-29",), ("2020-02-29",), ("2021/01/01",), ("",), (None,),
            ("2021-13-01",), (" 2021-01-01",), ("2021-01-01 ",), ("2021-1-01",)]
    df = spark.createDataFrame(rows, "d string")
    got = {r.d: r.reason for r in df.select("d", funds.date_problem(F.col("d")).alias("reason")).collect()}
    assert got["2020-02-29"] is None
    assert got["2021-02-29"] == "not_a_date"
    assert got["2021/01/01"] == "bad_format"
    assert got[""] == "bad_length"
    assert got[None] == "missing_date"
    assert got["2021-13-01"] == "not_a_date"
    assert got[" 2021-01-01"] == "bad_length"
    assert got["2021-1-01"] == "bad_length"


def _prices(spark, rows):
    return spark.createDataFrame(rows, FUND_PRICES)


def test_clean_prices_keeps_each_key_once(spark):
    raw = _prices(spark, [
        ("AAA", "2021-10-01", 1.0, 2.0, 0.5, 1.5, 1.5, 10),
        ("AAA", "2021-10-01", 1.0, 2.0, 0.5, 1.5, 1.5, 10),
        ("AAA", "2021/10/02", 1.0, 2.0, 0.5, 1.5, 1.5, 10),
        ("aaa", "2021-10-01", None, None, None, None, None, None),
    ])
    got = funds.clean_prices(raw).orderBy("fund_symbol").collect()
    assert [(r.fund_symbol, r.price_date) for r in got] == [
        ("AAA", dt.date(2021, 10, 1)), ("aaa", dt.date(2021, 10, 1))]


def test_volatility_worked_case(spark):
    raw = _prices(spark, [
        ("A", "2021-10-01", None, None, None, 1.0, None, 1),
        ("A", "2021-10-02", None, None, None, 2.0, None, 1),
        ("A", "2021-10-03", None, None, None, 6.0, None, 1),
        ("B", "2021-10-01", None, None, None, 3.0, None, 1),
    ])
    got = {r.fund_symbol: r for r in
           funds.group_volatility(funds.clean_prices(raw), "fund_symbol", "close").collect()}
    assert abs(got["A"].volatility - 2.645751) < 1e-6
    assert got["B"].volatility is None and got["B"].n_close == 1


def test_screen_scales_columns_together(spark):
    raw = _prices(spark, [
        ("A", "2021-10-01", 1.0, 5.0, 1.0, 1.0, 1.0, 7),
        ("A", "2021-10-02", 2.0, 5.0, None, 2.0, 1.0, 7),
        ("A", "2021-10-03", 6.0, 5.0, 3.0, 6.0, 1.0, 7),
        ("B", "2021-10-01", 3.0, 5.0, 2.0, 3.0, 1.0, 7),
        ("B", "2021-10-04", 3.0, 5.0, 2.0, 3.5, 1.0, 7),
        ("A", "2021-12-01", 99.0, 5.0, 2.0, 99.0, 1.0, 7),
    ])
    got = funds.volatility_screen(funds.clean_prices(raw)).collect()
    assert len(got) == 5
    opens = sorted(r.open for r in got)
    assert opens == [0.0, 0.2, 0.4, 0.4, 1.0]
    assert all(r.high == 0.0 for r in got)
    assert sum(r.low is None for r in got) == 1
    assert all(r.volume == 7 for r in got)


def test_volatility_matches_sql(spark, sf_small):
    df = funds.fund_volatility(spark, sf_small)
    assert_matches_sql(df, funds.FUND_VOLATILITY_SQL, sf_small, ["fund_prices"])


def test_top_volatile_matches_sql(spark, sf_small):
    df = funds.fund_top_volatile(spark, sf_small)
    assert_matches_sql(df, funds.FUND_TOP_VOLATILE_SQL, sf_small, ["fund_prices"])


def test_top_series_matches_sql(spark, sf_small):
    df = funds.fund_top_series(spark, sf_small)
    assert_matches_sql(df, funds.FUND_TOP_SERIES_SQL, sf_small, ["fund_prices"])


def test_monthly_matches_sql(spark, sf_small):
    df = funds.fund_monthly_volatility(spark, sf_small)
    assert_matches_sql(df, funds.FUND_MONTHLY_VOLATILITY_SQL, sf_small, ["fund_prices"])


def test_screen_csv_round_trip_matches_sql(spark, sf_small, scratch_dir):
    df = funds.fund_volatility_screen(spark, sf_small, out=f"{scratch_dir}/screen")
    assert_matches_sql(df, funds.FUND_VOLATILITY_SCREEN_SQL, sf_small, ["fund_prices"])


def test_ingest_law_every_distinct_valid_row_once(spark, sf_odd, scratch_dir):
    clean = funds.fund_prices_ingest(spark, sf_odd, out=f"{scratch_dir}/ingest")
    assert clean.count() == clean.select(*funds.KEY).distinct().count()
    con_sql = funds.CLEAN_PRICES_SQL
    from tests.oracle import assert_matches_sql as check
    check(clean, con_sql, sf_odd, ["fund_prices"])
    quarantine = spark.read.parquet(f"{scratch_dir}/ingest/quarantine")
    raw = spark.read.parquet(f"{sf_odd}/fund_prices.parquet")
    valid_raw = raw.where(funds.date_problem(F.col("price_date")).isNull()).count()
    assert quarantine.count() + valid_raw == raw.count()
