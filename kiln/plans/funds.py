"""Daily fund prices: ingest, volatility screens and the scaled top-10 export.

Raw rows carry the date as text.  A row is valid when the text is exactly
``yyyy-MM-dd`` and names a real calendar date; other rows are quarantined
with a reason.  Rows that repeat a (fund, date) are copies and are kept once.
Volatility is the sample standard deviation of close price levels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.relational import top_k
from kiln.operators.stats import group_volatility
from kiln.session import output_dir
from kiln.sources.schemas import PRICE_TABLE
from kiln.sources.tables import read_csv, read_table, sink_csv

KEY = ["fund_symbol", "price_date"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
# The screening window of the export, both ends included.
WINDOW_START = dt.date(2021, 10, 1)
WINDOW_END = dt.date(2021, 11, 1)
TOP_N = 10

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def date_problem(text: Column) -> Column:
    """Why a date text is invalid, or null when it is a valid ``yyyy-MM-dd`` date."""
    return (F.when(text.isNull(), F.lit("missing_date"))
            .when(F.length(text) != 10, F.lit("bad_length"))
            .when(~text.rlike(_DATE_TEXT), F.lit("bad_format"))
            .when(F.try_to_date(text, "yyyy-MM-dd").isNull(), F.lit("not_a_date")))


def validate_prices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into typed valid rows and quarantined rows with a reason.

    Valid rows are not yet de-duplicated; quarantined rows keep their text
    once per occurrence.
    """
    checked = raw.withColumn("reason", date_problem(F.col("price_date")))
    valid = checked.where(F.col("reason").isNull()).select(
        "fund_symbol", F.to_date("price_date", "yyyy-MM-dd").alias("price_date"), *PRICE_COLUMNS,
        "volume")
    quarantine = checked.where(F.col("reason").isNotNull())
    return valid, quarantine


def clean_prices(raw: DataFrame) -> DataFrame:
    """Valid rows, one per (fund_symbol, price_date).

    Rows with the same key are copies, so keeping any one of them keeps the
    row; the de-duplication runs partly before the shuffle.
    """
    valid, _ = validate_prices(raw)
    return valid.dropDuplicates(KEY)


def load_clean_prices(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Clean prices, optionally only those dated within [start, end].

    A valid date text is exactly ``yyyy-MM-dd``, whose text order is date
    order, so the window is also applied to the raw text: that comparison
    reaches the Parquet scan, which skips row groups outside the window.
    """
    raw = read_table(spark, base_dir, "fund_prices")
    if start is not None and end is not None:
        raw = raw.where(F.col("price_date").between(start.isoformat(), end.isoformat()))
        return in_window(clean_prices(raw), start, end)
    return clean_prices(raw)


def in_window(df: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Rows dated within [start, end]; the range reaches the scan as a filter."""
    return df.where(F.col("price_date").between(F.lit(start), F.lit(end)))


def top_volatile(prices: DataFrame, k: int = TOP_N) -> DataFrame:
    """``rank, fund_symbol, volatility, n_close`` of the k most volatile funds
    with at least two closes; equal volatility is ordered by symbol."""
    vol = group_volatility(prices, "fund_symbol", "close").where(F.col("n_close") >= 2)
    ranked = top_k(vol, "volatility", k, tiebreak=["fund_symbol"], rank_col="rank")
    return ranked.select(F.col("rank").cast("int"), "fund_symbol", "volatility", "n_close")


def volatility_screen(prices: DataFrame, k: int = TOP_N) -> DataFrame:
    """Window rows of the k most volatile funds, price columns min-max scaled
    together over all returned rows (not per fund); volume unscaled.

    One aggregate per fund gives its volatility and the range of each column;
    the ranges of the chosen funds then make up the common range.
    """
    window = in_window(prices)
    ends = [f(F.col(c)).alias(f"_{c}_{name}") for c in PRICE_COLUMNS
            for name, f in (("lo", F.min), ("hi", F.max))]
    funds = window.groupBy("fund_symbol").agg(
        F.stddev_samp("close").alias("volatility"), F.count("close").alias("n_close"), *ends)
    chosen = top_k(funds.where(F.col("n_close") >= 2), "volatility", k, tiebreak=["fund_symbol"])
    every = Window.partitionBy()  # k rows
    ranges = chosen.select("fund_symbol", *[
        f(F.col(f"_{c}_{name}")).over(every).alias(f"_{c}_{name}") for c in PRICE_COLUMNS
        for name, f in (("lo", F.min), ("hi", F.max))])

    def scaled(c: str) -> Column:
        lo, hi = F.col(f"_{c}_lo"), F.col(f"_{c}_hi")
        return F.when(F.col(c).isNotNull(), F.when(lo == hi, 0.0).otherwise((F.col(c) - lo) / (hi - lo))).alias(c)

    return window.join(F.broadcast(ranges), "fund_symbol").select(
        *[scaled(c) if c in PRICE_COLUMNS else c for c in prices.columns])


# --- jobs over the tables -------------------------------------------------


def fund_prices_ingest(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the clean price table and the quarantine; return the clean table."""
    target = output_dir(spark, "fund_prices_ingest", out)
    raw = read_table(spark, base_dir, "fund_prices")
    valid, quarantine = validate_prices(raw)
    quarantine.write.mode("errorifexists").parquet(f"{target}/quarantine")
    valid.dropDuplicates(KEY).write.mode("errorifexists").parquet(f"{target}/prices")
    return spark.read.schema(PRICE_TABLE).parquet(f"{target}/prices")


def fund_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    prices = load_clean_prices(spark, base_dir)
    return group_volatility(prices, "fund_symbol", "close")


def fund_top_volatile(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_volatile(load_clean_prices(spark, base_dir, WINDOW_START, WINDOW_END))


def fund_top_series(spark: SparkSession, base_dir: str) -> DataFrame:
    window = load_clean_prices(spark, base_dir, WINDOW_START, WINDOW_END)
    ranks = top_volatile(window).select("rank", "fund_symbol")
    # At most ten rows: every task holds a copy.
    return window.join(F.broadcast(ranks), "fund_symbol").select(
        "rank", "fund_symbol", "price_date", "close")


def fund_volatility_screen(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the scaled screen as a headed CSV folder and return what was written."""
    target = output_dir(spark, "fund_volatility_screen", out)
    screen = volatility_screen(load_clean_prices(spark, base_dir, WINDOW_START, WINDOW_END))
    sink_csv(screen.select(*[f.name for f in PRICE_TABLE.fields]), target)
    return read_csv(spark, target, PRICE_TABLE)


def fund_monthly_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    prices = load_clean_prices(spark, base_dir)
    monthly = prices.withColumn("month", F.trunc("price_date", "month"))
    return monthly.groupBy("fund_symbol", "month").agg(
        F.count("close").alias("n_close"),
        F.avg("close").alias("mean_close"),
        F.stddev_samp("close").alias("volatility"),
    )


# --- reference SQL over the raw table, for tests ---------------------------

CLEAN_PRICES_SQL = """
WITH valid AS (
  SELECT fund_symbol, CAST(price_date AS DATE) AS price_date,
         open, high, low, close, adj_close, volume
  FROM fund_prices
  WHERE length(price_date) = 10
    AND regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(price_date, '%Y-%m-%d') IS NOT NULL
)
SELECT DISTINCT * FROM valid
"""

FUND_VOLATILITY_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL})
SELECT fund_symbol, count(close) AS n_close, stddev_samp(close) AS volatility
FROM clean GROUP BY fund_symbol
"""

FUND_TOP_VOLATILE_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
vol AS (
  SELECT fund_symbol, stddev_samp(close) AS volatility, count(close) AS n_close
  FROM clean WHERE price_date BETWEEN DATE '2021-10-01' AND DATE '2021-11-01'
  GROUP BY fund_symbol HAVING count(close) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY volatility DESC, fund_symbol) AS INTEGER) AS rank,
       fund_symbol, volatility, n_close
FROM vol ORDER BY volatility DESC, fund_symbol LIMIT 10
"""

FUND_TOP_SERIES_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
top AS ({FUND_TOP_VOLATILE_SQL})
SELECT top.rank, c.fund_symbol, c.price_date, c.close
FROM clean c JOIN top USING (fund_symbol)
WHERE c.price_date BETWEEN DATE '2021-10-01' AND DATE '2021-11-01'
"""

FUND_VOLATILITY_SCREEN_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
top AS ({FUND_TOP_VOLATILE_SQL}),
rows AS (
  SELECT c.* FROM clean c
  WHERE c.price_date BETWEEN DATE '2021-10-01' AND DATE '2021-11-01'
    AND c.fund_symbol IN (SELECT fund_symbol FROM top)
),
r AS (
  SELECT min(open) AS o0, max(open) AS o1, min(high) AS h0, max(high) AS h1,
         min(low) AS l0, max(low) AS l1, min(close) AS c0, max(close) AS c1,
         min(adj_close) AS a0, max(adj_close) AS a1
  FROM rows
)
SELECT fund_symbol, price_date,
  CASE WHEN open IS NULL THEN NULL WHEN o1 = o0 THEN 0.0 ELSE (open - o0) / (o1 - o0) END AS open,
  CASE WHEN high IS NULL THEN NULL WHEN h1 = h0 THEN 0.0 ELSE (high - h0) / (h1 - h0) END AS high,
  CASE WHEN low IS NULL THEN NULL WHEN l1 = l0 THEN 0.0 ELSE (low - l0) / (l1 - l0) END AS low,
  CASE WHEN close IS NULL THEN NULL WHEN c1 = c0 THEN 0.0 ELSE (close - c0) / (c1 - c0) END AS close,
  CASE WHEN adj_close IS NULL THEN NULL WHEN a1 = a0 THEN 0.0
       ELSE (adj_close - a0) / (a1 - a0) END AS adj_close,
  volume
FROM rows, r
"""

FUND_MONTHLY_VOLATILITY_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL})
SELECT fund_symbol, CAST(date_trunc('month', price_date) AS DATE) AS month,
       count(close) AS n_close, avg(close) AS mean_close, stddev_samp(close) AS volatility
FROM clean GROUP BY fund_symbol, month
"""
