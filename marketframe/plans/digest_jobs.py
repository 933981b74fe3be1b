"""Digest jobs: daily top gainers, losers and volume leaders, one day or every day."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.dates import date_labels, iso_week_keys as week_keys, resolve_date
from marketframe.operators import digest as dg
from marketframe.operators.series import latest_per_key
from marketframe.plans.bar_jobs import DAILY_BARS_SQL, _ticks, daily_bars_frame
from marketframe.sources.sinks import new_run_folder, write_partitioned
from marketframe.sources.ticks import archive_days, between_days

log = logging.getLogger(__name__)

_RANK_SQL = """
SELECT '{cat}' AS category, rank::INT AS rank, symbol, exchange, asset_class, open, close, volume,
       pct_change, year, month, day
FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, day
                               ORDER BY {order}, symbol, exchange, asset_class) AS rank
  FROM (SELECT *, CASE WHEN open = 0 THEN NULL ELSE (close - open) / open * 100 END AS pct_change
        FROM ({bars})) WHERE {cond})
WHERE rank <= 10
"""

TOP_GAINERS_SQL = _RANK_SQL.format(cat="gainer", order="pct_change DESC", bars=DAILY_BARS_SQL, cond="pct_change > 0")
TOP_LOSERS_SQL = _RANK_SQL.format(cat="loser", order="pct_change ASC", bars=DAILY_BARS_SQL, cond="pct_change < 0")
TOP_VOLUME_SQL = _RANK_SQL.format(cat="volume", order="volume DESC NULLS LAST", bars=DAILY_BARS_SQL, cond="true")
DIGEST_ALL_DAYS_SQL = f"{TOP_GAINERS_SQL} UNION ALL {TOP_LOSERS_SQL} UNION ALL {TOP_VOLUME_SQL}"

BAR_PCT_CHANGE_SQL = f"""
SELECT symbol, exchange, asset_class, time, open, close,
       CASE WHEN open = 0 THEN NULL ELSE (close - open) / open * 100 END AS pct_change
FROM ({DAILY_BARS_SQL})
"""

LATEST_BAR_PER_SYMBOL_SQL = f"""
SELECT symbol, exchange, asset_class, time, open, high, low, close, volume FROM ({DAILY_BARS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, exchange DESC) = 1
"""

ISO_WEEK_KEYS_SQL = """
SELECT DISTINCT make_date(year::INT, month::INT, day::INT) AS trade_date,
       lpad(CAST(isoyear(make_date(year::INT, month::INT, day::INT)) AS VARCHAR), 4, '0') AS week_year,
       lpad(CAST(week(make_date(year::INT, month::INT, day::INT)) AS VARCHAR), 2, '0') AS week
FROM ticks
"""


def bar_pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Open-to-close percent change of every valid daily bar."""
    return dg.with_pct_change(daily_bars_frame(_ticks(spark, root))).select(
        "symbol", "exchange", "asset_class", "time", "open", "close", "pct_change")


def top_gainers(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Top gainers of every archive day."""
    return dg.top_gainers(daily_bars_frame(_ticks(spark, root)), top_n)


def top_losers(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Top losers of every archive day."""
    return dg.top_losers(daily_bars_frame(_ticks(spark, root)), top_n)


def top_volume(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Volume leaders of every archive day."""
    return dg.top_volume(daily_bars_frame(_ticks(spark, root)), top_n)


def run_digest(spark: SparkSession, ticks: DataFrame, out_root: str, top_n: int = 10) -> int:
    """Rank the archive days of ``ticks`` and write the digest partitioned by day.

    Each day's partition is replaced; days absent from the input keep their files.
    Returns the number of rows written.
    """
    return write_digest(daily_bars_frame(ticks), out_root, top_n)


def write_digest(bars: DataFrame, out_root: str, top_n: int = 10) -> int:
    """The same from valid daily bars, such as a written bar table."""
    written = Observation()
    rows = dg.digest(bars, top_n).observe(written, F.count(F.lit(1)).alias("rows"))
    write_partitioned(rows, out_root, ["year", "month", "day"], ["category", "rank"])
    return written.get["rows"]


def read_digest(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(schemas.DIGEST).parquet(out_root).select(*dg.DIGEST_COLUMNS)


def daily_digest(spark: SparkSession, root: str, target_date=None, top_n: int = 10) -> DataFrame:
    """Publish the digest of one archive day (default today, UTC); no bar means no write."""
    day = resolve_date(target_date)
    ticks = between_days(_ticks(spark, root), day, day)
    if ticks.limit(1).isEmpty():
        log.info("digest: no bars on %s, nothing written", day)
        return spark.createDataFrame([], schemas.DIGEST)
    out_root = new_run_folder(spark, "daily_digest")
    run_digest(spark, ticks, out_root, top_n)
    y, m, d = date_labels(day)
    return read_digest(spark, out_root).where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))


def digest_all_days(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Backfill the digests of every archive day in one run."""
    out_root = new_run_folder(spark, "digest_all_days")
    run_digest(spark, _ticks(spark, root), out_root, top_n)
    return read_digest(spark, out_root)


def latest_bar_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid daily bar of every symbol, ties to the greatest exchange."""
    bars = daily_bars_frame(_ticks(spark, root))
    return latest_per_key(bars, ["symbol"], [F.col("time").desc(), F.col("exchange").desc()]).select(
        *[f.name for f in schemas.SERIES_BAR.fields])


def iso_week_keys(spark: SparkSession, root: str) -> DataFrame:
    """ISO week-based year and week of every archive day."""
    days = archive_days(_ticks(spark, root))
    week_year, week = week_keys(F.col("trade_date"))
    return days.select("trade_date", week_year.alias("week_year"), week.alias("week"))


DAILY_DIGEST_SQL = f"""
SELECT * FROM ({DIGEST_ALL_DAYS_SQL})
WHERE make_date(year::INT, month::INT, day::INT) = CAST(now() AT TIME ZONE 'UTC' AS DATE)
"""
