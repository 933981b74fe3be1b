"""Reports that bring prices and fundamental ratios together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import utc_date
from marketframe.operators import indicators as ind
from marketframe.operators import screen as sc
from marketframe.plans.bar_jobs import COMBINED_BAR_HISTORY_SQL, combined_bar_history
from marketframe.plans.history_jobs import RETURN_BARS, SERIES, bar_return
from marketframe.plans.screen_jobs import SHEET_CELLS_SQL, criteria_of, records, sheets
from marketframe.plans.signal_jobs import with_signals
from marketframe.plans.technical_jobs import BAR_FIELDS
from marketframe.sources.tables import read_table

ANY_SHEET = "any_sheet"


def watchlist_report(spark: SparkSession, root: str, list_name: str = "weekly") -> DataFrame:
    """One row per symbol of a watchlist: its newest bar, signals, ratios and screens.

    Symbols match exactly. One without bars or without a sheet stays, with nulls and empty
    lists. Only bars of listed symbols are worked on.
    """
    listed = read_table(spark, root, "watchlist").where(F.col("list_name") == list_name).select("symbol").distinct()
    bars = combined_bar_history(spark, root).select(*BAR_FIELDS).join(listed, "symbol", "left_semi")
    returns = {f"return_{k}": bar_return(k) for k in RETURN_BARS}
    shown = ["exchange", utc_date(F.col("time")).alias("bar_date"), "close", *returns, "sma200", "rsi14", F.sort_array("signals").alias("signals")]
    newest = with_signals(ind.indicators(bars, SERIES)).withColumns(returns).groupBy("symbol").agg(
        F.max_by(F.struct(*shown), F.struct("time", "exchange", "asset_class")).alias("bar"))
    rated = records(spark, root).withColumn("screens", F.sort_array(sc.kept_by(criteria_of(spark, root))))
    nothing = F.array().cast("array<string>")
    return listed.join(newest, "symbol", "left").join(rated, "symbol", "left").select(
        "symbol", "bar.exchange", "bar.bar_date", "bar.close", *(f"bar.{r}" for r in returns), "bar.sma200", "bar.rsi14",
        F.coalesce("bar.signals", nothing).alias("signals"), *sc.METRIC_COLUMNS, F.coalesce("screens", nothing).alias("screens"),
    )


def year_returns(bars: DataFrame, month: int = 3) -> DataFrame:
    """Returns from one year's ``month`` to the next year's, per symbol and ``bought`` year.

    Each series of the symbol has one, between its last closes in these months. Gives how
    many there are (``measured``), their sum (``total``) and how many are above 0 (``up``).
    """
    day = utc_date(F.col("time"))
    closes = bars.where((F.month(day) == month) & F.col("close").isNotNull()).groupBy(*SERIES, F.year(day).alias("bought")).agg(
        F.max_by("close", "time").alias("buy"))
    later = Window.partitionBy(*SERIES).orderBy("bought")
    sell = F.when(F.lead("bought").over(later) == F.col("bought") + 1, F.lead("close").over(later))
    change = (F.col("sell") - F.col("close")) / F.nullif("close", F.lit(0.0)) * 100
    return closes.withColumnRenamed("buy", "close").withColumn("sell", sell).withColumn("change", change).where("change is not null").groupBy(
        "symbol", "bought").agg(F.count("*").alias("measured"), F.sum("change").alias("total"), F.count_if(F.col("change") > 0).alias("up"))


def screen_track_record(spark: SparkSession, root: str, month: int = 3) -> DataFrame:
    """How the symbols that each screen keeps on a fiscal year's ratios did in the year after.

    The ratios of a year count as known from ``month`` of the next one. The screen
    "any_sheet" keeps every sheet, as a yardstick.
    """
    screens = criteria_of(spark, root)
    kept = sc.yearly_records(sheets(spark, root)).withColumn("screen", F.explode(F.array_append(sc.kept_by(screens), F.lit(ANY_SHEET))))
    returns = year_returns(combined_bar_history(spark, root), month).withColumn("fiscal_year", F.col("bought") - 1)
    measured = F.coalesce(F.sum("measured"), F.lit(0))
    return kept.join(returns, ["symbol", "fiscal_year"], "left").groupBy("screen", "fiscal_year").agg(
        F.count("*").alias("kept"), measured.alias("measured"),
        (F.sum("total") / F.sum("measured")).alias("mean_return_pct"), (F.sum("up") / F.sum("measured")).alias("share_up"),
    )


SCREEN_TRACK_RECORD_SQL = f"""
WITH c AS ({SHEET_CELLS_SQL}),
yr AS (SELECT symbol, min(row_idx) AS row_idx FROM ratio_sheets WHERE item_en = 'Ratio Year Id' GROUP BY symbol),
y AS (SELECT symbol, TRY_CAST(trunc(value_num) AS INT) AS fiscal_year, min(period_idx) AS period_idx
      FROM c JOIN yr USING (symbol, row_idx) WHERE TRY_CAST(trunc(value_num) AS INT) > 0 GROUP BY ALL),
lab AS (SELECT symbol, item_en, max(row_idx) AS row_idx FROM ratio_sheets GROUP BY ALL),
r AS (SELECT y.symbol, fiscal_year, CASE lab.item_en WHEN 'P/E' THEN 'pe_ratio' WHEN 'P/B' THEN 'pb_ratio' WHEN 'ROE (%)' THEN 'roe'
             WHEN 'Debt/Equity' THEN 'de_ratio' WHEN 'Current Ratio' THEN 'current_ratio' END AS field, value_num AS x
      FROM y JOIN c USING (symbol, period_idx) JOIN lab ON lab.symbol = c.symbol AND lab.row_idx = c.row_idx AND lab.item_en = c.item_en),
k AS (SELECT threshold_id, screen, field, COALESCE(op, '<=') AS op, value FROM screen_thresholds
      WHERE field IN ('pe_ratio', 'pb_ratio', 'roe', 'de_ratio', 'current_ratio')
        AND COALESCE(op, '<=') IN ('<', '<=', '>', '>=', '==') AND value IS NOT NULL),
ok AS (SELECT r.symbol, r.fiscal_year, k.screen, count(*) AS met FROM r JOIN k USING (field)
       WHERE CASE k.op WHEN '<' THEN x < value WHEN '<=' THEN x <= value WHEN '>' THEN x > value WHEN '>=' THEN x >= value ELSE x = value END
       GROUP BY ALL),
need AS (SELECT s.screen, count(k.screen) AS n FROM (SELECT DISTINCT screen FROM screen_thresholds) s LEFT JOIN k USING (screen) GROUP BY ALL),
kept AS (SELECT y.symbol, y.fiscal_year, need.screen FROM y, need LEFT JOIN ok
           ON ok.symbol = y.symbol AND ok.fiscal_year = y.fiscal_year AND ok.screen = need.screen WHERE COALESCE(met, 0) = n
         UNION ALL SELECT symbol, fiscal_year, 'any_sheet' FROM y),
m AS (SELECT symbol, exchange, asset_class, year(time AT TIME ZONE 'UTC') AS y, arg_max(close, time) AS close
      FROM ({COMBINED_BAR_HISTORY_SQL}) WHERE month(time AT TIME ZONE 'UTC') = 3 AND close IS NOT NULL GROUP BY ALL),
g AS (SELECT a.symbol, a.y - 1 AS fiscal_year, (b.close - a.close) / a.close * 100 AS change
      FROM m a JOIN m b ON (a.symbol, a.exchange, a.asset_class, a.y + 1) = (b.symbol, b.exchange, b.asset_class, b.y) WHERE a.close <> 0)
SELECT screen, fiscal_year, count(DISTINCT symbol) AS kept, count(change) AS measured, avg(change) AS mean_return_pct,
       avg((change > 0)::INT) AS share_up
FROM kept LEFT JOIN g USING (symbol, fiscal_year) GROUP BY screen, fiscal_year
"""
