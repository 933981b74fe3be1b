"""Market-wide reports from daily bars and ticks: breadth, risk, and spreads between venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import utc_date
from marketframe.operators.indicators import series_window, sma, with_position
from marketframe.plans.bar_jobs import combined_bar_history
from marketframe.plans.history_jobs import MULTI_DAY_RETURNS_SQL, SERIES, bar_return
from marketframe.sources.tables import read_table

_SAME = 1e-9  # values that are less apart count as equal
_SECOND = 1_000_000


def breadth(bars: DataFrame, high_low_days: int = 365) -> DataFrame:
    """State of each asset class on each day with a bar.

    A new high is a close above all closes of its series in the ``high_low_days`` before it;
    a bar without such closes is neither a high nor a low. The index starts at 100 and moves
    by the mean return of each day.
    """
    at = F.unix_micros("time")
    year = Window.partitionBy(*SERIES).orderBy(at).rangeBetween(-high_low_days * 86400 * _SECOND, -1)
    each = sma(with_position(bars, SERIES), SERIES, [200]).select(
        "asset_class", utc_date(F.col("time")).alias("trade_date"), "close", "sma200", bar_return(1).alias("change"),
        F.max("close").over(year).alias("top"), F.min("close").over(year).alias("bottom"),
    )
    daily = each.groupBy("asset_class", "trade_date").agg(
        F.count_if(F.col("change") > 0).alias("advancers"), F.count_if(F.col("change") < 0).alias("decliners"),
        F.count_if(F.col("change") == 0).alias("unchanged"),
        F.count_if(F.col("close") > F.col("top")).alias("new_highs"), F.count_if(F.col("close") < F.col("bottom")).alias("new_lows"),
        F.avg((F.col("close") - F.col("sma200") >= _SAME).cast("double")).alias("above_sma200"),
        F.avg("change").alias("mean_return_pct"),
    )
    so_far = Window.partitionBy("asset_class").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(1 + F.col("mean_return_pct") / 100).over(so_far)
    return daily.withColumn("index_level", 100 * F.coalesce(growth, F.lit(1.0)))


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Daily breadth of each asset class over the combined history."""
    return breadth(combined_bar_history(spark, root))


def risk(bars: DataFrame) -> DataFrame:
    """Risk figures of each series, from its daily returns and closes.

    * ``volatility_pct``: sample standard deviation of the returns;
    * ``var95_pct``: the smallest return that at least 5 % of the returns do not exceed;
    * ``max_drawdown_pct``: deepest fall from the highest close so far, and its first day;
    * ``beta``: how the returns follow the mean return of the asset class on the same days,
      null if that never varies.
    """
    peak = F.max("close").over(series_window(SERIES).rowsBetween(Window.unboundedPreceding, 0))
    own, market = Window.partitionBy(*SERIES), Window.partitionBy("asset_class", "day")
    each = bars.select(
        *SERIES, utc_date(F.col("time")).alias("day"), bar_return(1).alias("change"),
        F.when(peak > 0, (peak - F.col("close")) / F.nullif(peak, F.lit(0.0)) * 100).alias("fall"),
    ).withColumn("deepest", F.max("fall").over(own)).withColumn(
        # A day's mean is of no use to a bar without a return.
        "market", F.when(F.col("change").isNotNull(), F.avg("change").over(market)))
    return each.groupBy(*SERIES).agg(
        F.count("change").alias("return_count"), F.stddev_samp("change").alias("volatility_pct"),
        F.expr("percentile_disc(0.05) WITHIN GROUP (ORDER BY change)").alias("var95_pct"),
        F.max("deepest").alias("max_drawdown_pct"),
        F.min(F.when(F.col("deepest") - F.col("fall") <= _SAME, F.col("day"))).alias("trough_date"),
        F.when(F.stddev_samp("market") >= _SAME, F.covar_samp("change", "market") / F.nullif(F.var_samp("market"), F.lit(0.0))).alias("beta"),
    )


def risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Risk sheet of every symbol and exchange in the combined history."""
    return risk(combined_bar_history(spark, root))


def spreads(ticks: DataFrame, max_age_s: int = 300, slot_s: int = 3600) -> DataFrame:
    """Daily gaps between the prices of a symbol on each two exchanges.

    Prices are compared at every time at which either exchange ticked. Each has the price of
    its latest tick, if that is at most ``max_age_s`` old.

    Time is cut into slots that are worked on apart, so a busy symbol is spread over many
    tasks. A tick that is still valid when the next slot begins is handed on to it.
    """
    slot, age = max(slot_s, max_age_s) * _SECOND, max_age_s * _SECOND
    at = F.unix_micros("time")
    start = at - F.pmod(at, F.lit(slot))
    priced = ticks.where((F.col("price") > 0) & ~F.isnan("price")).select(
        "symbol", "exchange", "price", at.alias("t"),
        F.explode(F.when(at + age >= start + slot, F.array(start, start + slot)).otherwise(F.array(start))).alias("slot"),
    )
    # Everything up to the daily sums is per symbol and slot: the ticks are moved once.
    slots = priced.repartition("symbol", "slot").withColumn(
        "venues", F.collect_set("exchange").over(Window.partitionBy("symbol", "slot")))
    sides = slots.select("*", F.explode(F.array_remove("venues", F.col("exchange"))).alias("other")).select(
        "symbol", "slot", "t", F.least("exchange", "other").alias("exchange_a"), F.greatest("exchange", "other").alias("exchange_b"),
        F.when(F.col("exchange") < F.col("other"), F.col("price")).alias("a"), F.when(F.col("exchange") > F.col("other"), F.col("price")).alias("b"),
    )
    pair = ["symbol", "exchange_a", "exchange_b"]
    moments = sides.groupBy(*pair, "slot", "t").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    so_far = Window.partitionBy(*pair, "slot").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)

    def latest(side: str):
        return F.last(F.when(F.col(side).isNotNull(), F.struct("t", F.col(side).alias("price"))), ignorenulls=True).over(so_far)

    fresh = moments.select(*pair, "slot", "t", latest("a").alias("a"), latest("b").alias("b")).where(
        (F.col("t") >= F.col("slot")) & (F.col("t") - F.col("a.t") <= age) & (F.col("t") - F.col("b.t") <= age))
    gap = (F.col("b.price") - F.col("a.price")) / F.col("a.price") * 100
    return fresh.select(*pair, utc_date(F.timestamp_micros("t")).alias("trade_date"), gap.alias("gap")).groupBy(*pair, "trade_date").agg(
        F.count("*").alias("moments"), F.avg("gap").alias("mean_gap_pct"), F.min("gap").alias("min_gap_pct"), F.max("gap").alias("max_gap_pct"))


def venue_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Daily price gaps between the exchanges of every symbol in the tick archive."""
    return spreads(read_table(spark, root, "ticks").select("symbol", "exchange", "time", "price"))


_SERIES_SQL = "PARTITION BY symbol, exchange, asset_class ORDER BY"

MARKET_BREADTH_SQL = f"""
WITH r AS ({MULTI_DAY_RETURNS_SQL}), b AS (
  SELECT asset_class, (time AT TIME ZONE 'UTC')::DATE AS trade_date, close, return_1,
         CASE WHEN row_number() OVER ({_SERIES_SQL} time) >= 200 THEN avg(close) OVER ({_SERIES_SQL} time ROWS 199 PRECEDING) END AS sma200,
         max(close) OVER y AS top, min(close) OVER y AS bottom
  FROM r WINDOW y AS ({_SERIES_SQL} epoch_us(time) RANGE BETWEEN 31536000000000 PRECEDING AND 1 PRECEDING)
), d AS (
  SELECT asset_class, trade_date, count(*) FILTER (WHERE return_1 > 0) AS advancers, count(*) FILTER (WHERE return_1 < 0) AS decliners,
         count(*) FILTER (WHERE return_1 = 0) AS unchanged, count(*) FILTER (WHERE close > top) AS new_highs,
         count(*) FILTER (WHERE close < bottom) AS new_lows, avg((close - sma200 >= 1e-9)::INT) AS above_sma200, avg(return_1) AS mean_return_pct
  FROM b GROUP BY ALL
)
SELECT *, 100 * COALESCE(product(1 + mean_return_pct / 100) OVER (PARTITION BY asset_class ORDER BY trade_date), 1) AS index_level FROM d
"""

RISK_REPORT_SQL = f"""
WITH r AS (
  SELECT *, (time AT TIME ZONE 'UTC')::DATE AS d, max(close) OVER ({_SERIES_SQL} time) AS peak FROM ({MULTI_DAY_RETURNS_SQL})
), m AS (SELECT asset_class, d, avg(return_1) AS market FROM r GROUP BY ALL), f AS (
  SELECT r.*, market, CASE WHEN peak > 0 THEN (peak - close) / peak * 100 END AS fall FROM r JOIN m USING (asset_class, d)
), s AS (SELECT symbol, exchange, asset_class, max(fall) AS deepest FROM f GROUP BY ALL)
SELECT symbol, exchange, asset_class, count(return_1) AS return_count, stddev_samp(return_1) AS volatility_pct,
       quantile_disc(return_1, 0.05) AS var95_pct, any_value(deepest) AS max_drawdown_pct,
       min(d) FILTER (WHERE fall >= deepest - 1e-9) AS trough_date,
       CASE WHEN stddev_samp(market) FILTER (WHERE return_1 IS NOT NULL) >= 1e-9
            THEN covar_samp(return_1, market) / var_samp(market) FILTER (WHERE return_1 IS NOT NULL) END AS beta
FROM f JOIN s USING (symbol, exchange, asset_class) GROUP BY symbol, exchange, asset_class
"""

VENUE_SPREADS_SQL = """
WITH t AS (SELECT symbol, exchange, epoch_us(time) AS t, max(price) AS price FROM ticks WHERE price > 0 AND NOT isnan(price) GROUP BY ALL),
e AS (SELECT DISTINCT symbol, exchange FROM t),
m AS (SELECT DISTINCT t.symbol, x.exchange AS a, y.exchange AS b, t.t FROM e x JOIN e y ON x.symbol = y.symbol AND x.exchange < y.exchange
      JOIN t ON t.symbol = x.symbol AND t.exchange IN (x.exchange, y.exchange)),
p AS (SELECT m.*, t.price AS price_a, t.t AS t_a FROM m ASOF JOIN t ON m.symbol = t.symbol AND m.a = t.exchange AND m.t >= t.t),
q AS (SELECT p.*, t.price AS price_b, t.t AS t_b FROM p ASOF JOIN t ON p.symbol = t.symbol AND p.b = t.exchange AND p.t >= t.t),
g AS (SELECT *, (price_b - price_a) / price_a * 100 AS gap FROM q WHERE t - t_a <= 300000000 AND t - t_b <= 300000000)
SELECT symbol, a AS exchange_a, b AS exchange_b, (make_timestamptz(t) AT TIME ZONE 'UTC')::DATE AS trade_date,
       count(*) AS moments, avg(gap) AS mean_gap_pct, min(gap) AS min_gap_pct, max(gap) AS max_gap_pct
FROM g GROUP BY ALL
"""
