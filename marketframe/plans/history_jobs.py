"""Views of the combined bar history: missing trading days and returns over several bars.

A series is one symbol on one exchange in one asset class, so venues never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.plans.bar_jobs import COMBINED_BAR_HISTORY_SQL, combined_bar_history

SERIES = ["symbol", "exchange", "asset_class"]
RETURN_BARS = (1, 5, 20)


def _weekdays_until(day: Column) -> Column:
    """Weekdays from a fixed Monday to a day, given as days since 1970-01-01 (a Thursday)."""
    days = day + 4
    return 5 * F.floor(days / 7) + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def find_gaps(bars: DataFrame) -> DataFrame:
    """One row for each run of missing trading days between two bars of a series.

    Stocks trade from Monday to Friday, anything else every day; holidays are not known.
    """
    day = F.floor(F.unix_seconds("time") / 86400).cast("int")
    order = Window.partitionBy(*SERIES).orderBy("day")
    pairs = bars.select(*SERIES, day.alias("day")).withColumn("before", F.lag("day").over(order)).where("day - before > 1")
    stock = F.col("asset_class") == "stock"
    first, last = F.date_from_unix_date(F.col("before") + 1), F.date_from_unix_date(F.col("day") - 1)
    # On a weekend, the gap starts on the Monday after it or ends on the Friday before it.
    start = F.when(stock & (F.weekday(first) > 4), F.date_add(first, 7 - F.weekday(first))).otherwise(first)
    end = F.when(stock & (F.weekday(last) > 4), F.date_sub(last, F.weekday(last) - 4)).otherwise(last)
    missing = F.when(stock, _weekdays_until(F.col("day") - 1) - _weekdays_until(F.col("before"))).otherwise(F.col("day") - F.col("before") - 1)
    return pairs.select(*SERIES, start.alias("gap_start"), end.alias("gap_end"), missing.cast("long").alias("missing_days")).where("missing_days > 0")


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing trading days of every series in the combined history."""
    return find_gaps(combined_bar_history(spark, root))


def bar_return(bars: int) -> Column:
    """Percent change of close against ``bars`` bars earlier in the series.

    Null where there is no such bar, a close is null or the earlier close is 0.
    """
    earlier = F.lag("close", bars).over(Window.partitionBy(*SERIES).orderBy("time"))
    return F.when(earlier != 0, (F.col("close") - earlier) / F.nullif(earlier, F.lit(0.0)) * 100)


def multi_day_returns(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of close against 1, 5 and 20 bars earlier, for every bar."""
    return combined_bar_history(spark, root).select(
        *SERIES, "time", "close", *(bar_return(k).alias(f"return_{k}") for k in RETURN_BARS),
    )


BAR_GAPS_SQL = f"""
WITH b AS (
  SELECT DISTINCT symbol, exchange, asset_class, (time AT TIME ZONE 'UTC')::DATE AS d FROM ({COMBINED_BAR_HISTORY_SQL})
), n AS (
  SELECT *, lead(d) OVER (PARTITION BY symbol, exchange, asset_class ORDER BY d) AS later FROM b
), m AS (
  SELECT symbol, exchange, asset_class, d, unnest(generate_series(d + 1, later - 1, INTERVAL 1 DAY))::DATE AS missing
  FROM n WHERE later > d + 1
)
SELECT symbol, exchange, asset_class, min(missing) AS gap_start, max(missing) AS gap_end, count(*) AS missing_days
FROM m WHERE asset_class <> 'stock' OR isodow(missing) < 6 GROUP BY symbol, exchange, asset_class, d
"""

MULTI_DAY_RETURNS_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, exchange, asset_class ORDER BY time) AS i FROM ({COMBINED_BAR_HISTORY_SQL})
)
SELECT b.symbol, b.exchange, b.asset_class, b.time, b.close,
       (b.close - p1.close) / nullif(p1.close, 0) * 100 AS return_1,
       (b.close - p5.close) / nullif(p5.close, 0) * 100 AS return_5,
       (b.close - p20.close) / nullif(p20.close, 0) * 100 AS return_20
FROM b
LEFT JOIN b p1 ON (p1.symbol, p1.exchange, p1.asset_class, p1.i) = (b.symbol, b.exchange, b.asset_class, b.i - 1)
LEFT JOIN b p5 ON (p5.symbol, p5.exchange, p5.asset_class, p5.i) = (b.symbol, b.exchange, b.asset_class, b.i - 5)
LEFT JOIN b p20 ON (p20.symbol, p20.exchange, p20.asset_class, p20.i) = (b.symbol, b.exchange, b.asset_class, b.i - 20)
"""
