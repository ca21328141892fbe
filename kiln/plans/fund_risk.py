"""How risky funds are: their deepest falls, and how far they move with the market.

Both jobs work on returns or shares of a price, so funds of any price level
compare.  Only closes that are finite and above 0 count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from kiln.plans.funds import CLEAN_PRICES_SQL, load_clean_prices


def in_time(order: str = "price_date") -> WindowSpec:
    """A fund's rows in order."""
    return Window.partitionBy("fund_symbol").orderBy(order)


def counted_close() -> Column:
    """The close where it counts, else null."""
    infinite = F.col("close").isin(float("inf"), float("nan"))
    return F.when((F.col("close") > 0) & ~infinite, F.col("close"))


def drawdowns(prices: DataFrame) -> DataFrame:
    """Each fund's largest fall from an earlier high, with the dates of high, low and recovery.

    A close that reaches the highest one so far starts a spell, which lasts until
    the next such close.  So a spell's first date is the last one at its high, and
    the next spell's first date is the recovery.
    """
    closes = prices.select("fund_symbol", "price_date", counted_close().alias("close"))
    high = F.max("close").over(in_time())
    at_high = F.coalesce((F.col("close") == F.col("high")).cast("int"), F.lit(0))
    spells = (
        closes.withColumn("high", high).withColumn("spell", F.sum(at_high).over(in_time()))
        .withColumn("fall", 1 - F.col("close") / F.col("high"))
        .groupBy("fund_symbol", "spell").agg(
            F.count("close").alias("n_close"),
            F.min("price_date").alias("peak_date"),
            F.max("fall").alias("fall"),
            F.min_by("price_date", F.when(F.col("fall").isNotNull(), F.struct(-F.col("fall"), "price_date"))).alias("trough_date"))
        .withColumn("recovery_date", F.lead("peak_date").over(in_time("spell")))
    )
    # The spell before the first counted close has no fall and never comes first.
    deepest = F.min_by(F.struct("peak_date", "trough_date", "recovery_date"),
                       F.when(F.col("fall") > 0, F.struct(-F.col("fall"), "trough_date")))
    funds = spells.groupBy("fund_symbol").agg(
        F.sum("n_close").alias("n_close"), F.max("fall").alias("max_drawdown"), deepest.alias("at"))
    return funds.select("fund_symbol", "n_close", "max_drawdown", "at.trough_date", "at.peak_date", "at.recovery_date").select(
        "fund_symbol", "n_close", "max_drawdown", "peak_date", "trough_date", "recovery_date")


def daily_returns(prices: DataFrame) -> DataFrame:
    """``fund_symbol, price_date, own``: the return since the fund's last counted close, null on its first date."""
    closes = prices.withColumn("close", counted_close()).where("close is not null")
    return closes.select("fund_symbol", "price_date", (F.col("close") / F.lag("close").over(in_time()) - 1).alias("own"))


def market_risk(prices: DataFrame) -> DataFrame:
    """Volatility of each fund's returns, and their beta and correlation with the mean return of all funds."""
    returns = daily_returns(prices).where("own is not null")
    market = returns.groupBy("price_date").agg(F.avg("own").alias("market"))
    enough = F.count("own") >= 2
    market_moves = F.min("market") < F.max("market")
    fund_moves = F.min("own") < F.max("own")
    together = F.covar_samp("own", "market")
    risk = returns.join(market, "price_date").groupBy("fund_symbol").agg(
        F.count("own").alias("n_returns"),
        F.when(enough, F.stddev_samp("own")).alias("volatility"),
        F.when(enough & market_moves, F.try_divide(together, F.var_samp("market"))).alias("beta"),
        F.when(enough & market_moves & fund_moves, F.try_divide(together, F.stddev_samp("own") * F.stddev_samp("market"))).alias("correlation"))
    return prices.select("fund_symbol").distinct().join(risk, "fund_symbol", "left").withColumn(
        "n_returns", F.coalesce("n_returns", F.lit(0)))


def fund_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return drawdowns(load_clean_prices(spark, base_dir))


def fund_market_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_risk(load_clean_prices(spark, base_dir))


# --- reference SQL over the raw table, for tests ---------------------------

_COUNTED = f"""
clean AS ({CLEAN_PRICES_SQL}),
counted AS (SELECT fund_symbol, price_date AS d, close FROM clean WHERE isfinite(close) AND close > 0)
"""

FUND_DRAWDOWN_SQL = f"""
WITH {_COUNTED},
highs AS (SELECT *, max(close) OVER (PARTITION BY fund_symbol ORDER BY d) AS high FROM counted),
falls AS (SELECT *, 1 - close / high AS fall FROM highs),
worst AS (SELECT fund_symbol, count(*) AS n, max(fall) AS fall FROM falls GROUP BY fund_symbol),
low AS (
  SELECT f.fund_symbol, min(f.d) AS trough, arg_min(f.high, f.d) AS high
  FROM falls f JOIN worst w ON f.fund_symbol = w.fund_symbol AND f.fall = w.fall
  WHERE w.fall > 0 GROUP BY f.fund_symbol
),
around AS (
  SELECT l.fund_symbol, max(CASE WHEN c.d < l.trough AND c.close = l.high THEN c.d END) AS peak,
         min(CASE WHEN c.d > l.trough AND c.close >= l.high THEN c.d END) AS recovery
  FROM low l JOIN counted c USING (fund_symbol) GROUP BY l.fund_symbol
)
SELECT s.fund_symbol, coalesce(w.n, 0) AS n_close, w.fall AS max_drawdown,
       a.peak AS peak_date, l.trough AS trough_date, a.recovery AS recovery_date
FROM (SELECT DISTINCT fund_symbol FROM clean) s LEFT JOIN worst w USING (fund_symbol)
LEFT JOIN low l USING (fund_symbol) LEFT JOIN around a USING (fund_symbol)
"""

FUND_MARKET_RISK_SQL = f"""
WITH {_COUNTED},
steps AS (SELECT *, close / lag(close) OVER (PARTITION BY fund_symbol ORDER BY d) - 1 AS own FROM counted),
both_returns AS (SELECT *, avg(own) OVER (PARTITION BY d) AS market FROM steps WHERE own IS NOT NULL),
risk AS (
  SELECT fund_symbol, count(*) AS n, stddev_samp(own) AS volatility,
         CASE WHEN min(market) < max(market) THEN covar_samp(own, market) / var_samp(market) END AS beta,
         CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
  FROM both_returns GROUP BY fund_symbol
)
SELECT s.fund_symbol, coalesce(n, 0) AS n_returns, volatility, beta, correlation
FROM (SELECT DISTINCT fund_symbol FROM clean) s LEFT JOIN risk USING (fund_symbol)
"""
