"""Daily bar jobs: ticks to validated OHLCV bars, quality counts, day completion.

Each public function taking ``(spark, root, ...)`` reads the tables of the data folder
``root`` and returns a DataFrame; the ``run_*`` functions are the jobs that also write.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.dates import label_date, resolve_date
from marketframe.operators.bars import (
    BAR_COLUMNS, bar_is_valid, bar_quality as bar_quality_counts, clean_bar_prices, day_completion, ohlcv_bars,
    valid_bars, with_validity,
)
from marketframe.sources import ticks as tick_source
from marketframe.sources.sinks import append_records, clear_partition, new_run_folder, stamp_now, write_partitioned
from marketframe.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

BAR_PARTITIONS = ["asset_class", "year", "month", "day"]

# The same bars in DuckDB SQL over the ``ticks`` table, as an independent statement of the
# rules: NaN prices are null, open/close by (time, price) with nulls lowest, validity with
# null-skipping greatest/least.
BARS_WITH_VALIDITY_SQL = """
WITH t AS (
  SELECT symbol, exchange, asset_class, year, month, day, time, volume,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM ticks
), g AS (
  SELECT symbol, exchange, asset_class, year, month, day,
         arg_min_null(price, (epoch_us(time), COALESCE(price, -'Infinity'::DOUBLE), price IS NOT NULL)) AS open_,
         arg_max_null(price, (epoch_us(time), COALESCE(price, -'Infinity'::DOUBLE), price IS NOT NULL)) AS close_,
         max(price) AS high, min(price) AS low, sum(volume)::BIGINT AS volume
  FROM t GROUP BY ALL
)
SELECT symbol, exchange, asset_class, year, month, day,
       (make_date(year::INT, month::INT, day::INT)::TIMESTAMP AT TIME ZONE 'UTC') AS time,
       open_ AS open, high, low, close_ AS close, volume,
       COALESCE(high >= low AND high >= greatest(open_, close_) AND low <= least(open_, close_)
                AND volume >= 0, false) AS valid
FROM g
"""

DAILY_BARS_SQL = f"""
SELECT * EXCLUDE (valid) FROM ({BARS_WITH_VALIDITY_SQL}) WHERE valid
"""

BAR_QUALITY_SQL = f"""
SELECT asset_class, make_date(year::INT, month::INT, day::INT) AS trade_date,
       count(*) AS bars, count(*) FILTER (WHERE NOT valid) AS dropped,
       count(*) FILTER (WHERE valid) AS kept
FROM ({BARS_WITH_VALIDITY_SQL}) GROUP BY ALL
"""

DAY_PRESENCE_SQL = """
SELECT d::DATE AS trade_date,
       d::DATE IN (SELECT make_date(year::INT, month::INT, day::INT) FROM ticks) AS has_ticks
FROM range(DATE '2025-01-01', DATE '2025-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
"""

SCAN_TICKS_SQL = """
SELECT time, symbol, exchange, asset_class,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, volume,
       make_date(year::INT, month::INT, day::INT) AS trade_date
FROM ticks
"""


def _ticks(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    return tick_source.scan_ticks(spark, table_path(root, "ticks"), first, last)


def flagged_bars(ticks: DataFrame) -> DataFrame:
    """Every daily bar of the ticks with its ``valid`` flag."""
    return with_validity(ohlcv_bars(ticks))


def daily_bars_frame(ticks: DataFrame) -> DataFrame:
    """Valid daily bars of the ticks, in the bar column order."""
    return valid_bars(ohlcv_bars(ticks)).select(*BAR_COLUMNS)


def read_bars(spark: SparkSession, bars_root: str) -> DataFrame:
    """Read a written bar table back with its declared schema."""
    return spark.read.schema(schemas.BARS).parquet(bars_root).select(*BAR_COLUMNS)


def run_daily_bars(
    spark: SparkSession,
    ticks_path: str,
    out_root: str,
    first: _dt.date | None = None,
    last: _dt.date | None = None,
    fmt: str = "parquet",
) -> dict:
    """Build, validate and write daily bars for the archive days in [first, last].

    Writes ``<out_root>/bars`` partitioned by asset class and day, replacing only the
    partitions produced, then ``<out_root>/completed`` with one record per processed
    day (days whose bars were all rejected included) once the bars are committed.
    Returns the invalid-bar count and the table locations.
    """
    return write_daily_bars(spark, tick_source.scan_ticks(spark, ticks_path, first, last, fmt), out_root)


def write_daily_bars(spark: SparkSession, ticks: DataFrame, out_root: str, complete: bool = True) -> dict:
    """The writing part of ``run_daily_bars``, for whole archive days of ``ticks``.

    Without ``complete``, no completion records are written.
    """
    flagged = flagged_bars(ticks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bars_root, done_root = f"{out_root}/bars", f"{out_root}/completed"
        write_partitioned(flagged.where("valid").select(*BAR_COLUMNS), bars_root, BAR_PARTITIONS,
                          ["symbol", "exchange"])
        # A rerun may reject every bar of a partition that an earlier run wrote.
        rejected = flagged.groupBy(*BAR_PARTITIONS).agg(F.count_if("valid").alias("kept")).where("kept = 0")
        for r in rejected.toLocalIterator():
            clear_partition(spark, bars_root, schemas.BARS, {c: r[c] for c in BAR_PARTITIONS})
        dropped = flagged.agg(F.count_if(~F.col("valid")).alias("d")).first()["d"]
        if dropped:
            log.warning("daily bars: %d invalid bars dropped", dropped)
        # Completion records form an append-only log (one small file per run); readers
        # take the newest record of each day, so a rerun supersedes the earlier record.
        if complete:
            append_records(stamp_now(day_completion(flagged)), done_root)
    finally:
        flagged.unpersist()
    return {"bars": bars_root, "completed": done_root, "dropped": int(dropped or 0)}


def read_completion(spark: SparkSession, done_root: str) -> DataFrame:
    """The newest completion record of every archive day."""
    log_rows = spark.read.schema(schemas.COMPLETION).parquet(done_root)
    latest = log_rows.groupBy("trade_date").agg(F.max_by(F.struct(*[c for c in log_rows.columns]),
                                                         F.col("completed_at")).alias("r"))
    return latest.select("r.*")


# ---------------------------------------------------------------- queries over a data folder


def scan_ticks(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """The tick archive with its declared schema and archive date."""
    first = resolve_date(first) if first else None
    last = resolve_date(last) if last else None
    return _ticks(spark, root, first, last).select(
        "time", "symbol", "exchange", "asset_class", "price", "volume", "trade_date"
    )


def bars_with_validity(spark: SparkSession, root: str) -> DataFrame:
    """Every daily bar of the archive, valid or not, with its ``valid`` flag."""
    return flagged_bars(_ticks(spark, root)).select(*BAR_COLUMNS, "valid")


def bar_quality(spark: SparkSession, root: str) -> DataFrame:
    """Bars built, dropped and kept per asset class and archive day."""
    return bar_quality_counts(flagged_bars(_ticks(spark, root)))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily bar job over the whole archive and return the bars it wrote."""
    out = run_daily_bars(spark, table_path(root, "ticks"), new_run_folder(spark, "daily_bars"))
    return read_bars(spark, out["bars"])


def daily_bars_for_date(spark: SparkSession, root: str, target_date=None, lookback_days: int = 0) -> DataFrame:
    """Run the daily bar job for one archive day; a day without ticks writes nothing."""
    day = resolve_date(target_date, lookback_days)
    ticks_path = table_path(root, "ticks")
    if not tick_source.has_ticks_on(_ticks(spark, root), day):
        log.info("daily bars: no ticks filed under %s, nothing to do", day)
        return spark.createDataFrame([], schemas.BARS)
    out = run_daily_bars(spark, ticks_path, new_run_folder(spark, "daily_bars_for_date"), day, day)
    return read_bars(spark, out["bars"])


def publish_days(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily bar job and return its per-day completion records."""
    out = run_daily_bars(spark, table_path(root, "ticks"), new_run_folder(spark, "publish_days"))
    return read_completion(spark, out["completed"])


def day_presence(spark: SparkSession, root: str, first="2025-01-01", last="2025-12-31") -> DataFrame:
    """For each date in [first, last], whether the archive holds a tick filed under it."""
    return tick_source.day_presence(_ticks(spark, root), resolve_date(first), resolve_date(last))


def write_partitioned_bars(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Write the whole archive's bars, rerun the job for ``days`` only, return the target.

    ``days`` defaults to the first and last archive day. Partitions of other days keep
    their files; the rerun replaces the given days' partitions with identical rows.
    """
    ticks_path = table_path(root, "ticks")
    out_root = new_run_folder(spark, "write_partitioned_bars")
    run_daily_bars(spark, ticks_path, out_root)
    if days is None:
        span = tick_source.archive_days(_ticks(spark, root)).agg(
            F.min("trade_date").alias("a"), F.max("trade_date").alias("b")).first()
        days = [d for d in (span["a"], span["b"]) if d is not None]
    for day in sorted({resolve_date(d) for d in days}):
        run_daily_bars(spark, ticks_path, out_root, day, day)
    return read_bars(spark, f"{out_root}/bars")


# ---------------------------------------------------------------- vendor history


def vendor_bars_frame(spark: SparkSession, root: str) -> DataFrame:
    """The vendor's daily bars with NaN prices as null, in bar column order."""
    vb = read_table(spark, root, "vendor_bars").select(
        *[F.col(c).cast(f.dataType).alias(c) for c, f in zip(BAR_COLUMNS, schemas.BARS.fields)]
    )
    return clean_bar_prices(vb)


def valid_vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    """Vendor bars that pass the validity checks, exact repeats kept once.

    Rows equal in (symbol, exchange, time) are copies, so deduplicating on that key is
    exact; the aggregation combines copies map-side before the shuffle.
    """
    return valid_bars(vendor_bars_frame(spark, root)).dropDuplicates(["symbol", "exchange", "time"])


def combined_history_frame(vendor: DataFrame, derived: DataFrame) -> DataFrame:
    """Vendor bars extended with tick-derived bars; on a shared (symbol, exchange, time)
    only the tick-derived bar is kept."""
    keys = ["symbol", "exchange", "time"]
    derived = derived.withColumn("source", F.lit("ticks"))
    older = vendor.join(derived.select(*keys), keys, "left_anti").withColumn("source", F.lit("vendor"))
    return older.unionByName(derived).select(*BAR_COLUMNS, "source")


def combined_bar_history(spark: SparkSession, root: str) -> DataFrame:
    """One daily series per symbol and exchange: vendor history plus tick-derived bars."""
    return combined_history_frame(valid_vendor_bars(spark, root), daily_bars_frame(_ticks(spark, root)))


VALID_VENDOR_BARS_SQL = """
SELECT DISTINCT symbol, exchange, asset_class, year, month, day, time, open, high, low, close, volume FROM (
  SELECT symbol, exchange, asset_class, year, month, day, time,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
  FROM vendor_bars)
WHERE COALESCE(high >= low AND high >= greatest(open, close) AND low <= least(open, close) AND volume >= 0, false)
"""

COMBINED_BAR_HISTORY_SQL = f"""
WITH v AS ({VALID_VENDOR_BARS_SQL}), d AS ({DAILY_BARS_SQL})
SELECT *, 'vendor' AS source FROM v
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = v.symbol AND d.exchange = v.exchange AND d.time = v.time)
UNION ALL
SELECT *, 'ticks' AS source FROM d
"""


def vendor_bar_quality(spark: SparkSession, root: str) -> DataFrame:
    """Audit of bought history: per asset class and year, distinct vendor bars, the bars
    each validity check rejects (a bar can fail several), and the bars kept."""
    vb = vendor_bars_frame(spark, root).dropDuplicates(["symbol", "exchange", "time"])
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    fails = {
        "high_below_low": ~F.coalesce(h >= lo, F.lit(False)),
        "high_below_open_close": ~F.coalesce(h >= F.greatest(o, c), F.lit(False)),
        "low_above_open_close": ~F.coalesce(lo <= F.least(o, c), F.lit(False)),
        "bad_volume": ~F.coalesce(v >= 0, F.lit(False)),
    }
    valid = bar_is_valid(o, h, lo, c, v)
    return vb.groupBy("asset_class", "year").agg(
        F.count(F.lit(1)).alias("bars"),
        *[F.count_if(cond).alias(name) for name, cond in fails.items()],
        F.count_if(valid).alias("kept"),
    )


VENDOR_BAR_QUALITY_SQL = """
WITH v AS (
  SELECT DISTINCT symbol, exchange, asset_class, year, time,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS o, CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS l, CASE WHEN isnan(close) THEN NULL ELSE close END AS c,
         volume AS vol
  FROM vendor_bars)
SELECT asset_class, year, count(*) AS bars,
  count(*) FILTER (WHERE NOT COALESCE(h >= l, false)) AS high_below_low,
  count(*) FILTER (WHERE NOT COALESCE(h >= greatest(o, c), false)) AS high_below_open_close,
  count(*) FILTER (WHERE NOT COALESCE(l <= least(o, c), false)) AS low_above_open_close,
  count(*) FILTER (WHERE NOT COALESCE(vol >= 0, false)) AS bad_volume,
  count(*) FILTER (WHERE COALESCE(h >= l AND h >= greatest(o, c) AND l <= least(o, c) AND vol >= 0, false)) AS kept
FROM v GROUP BY ALL
"""

DAILY_BARS_FOR_DATE_SQL = f"""
SELECT * FROM ({DAILY_BARS_SQL})
WHERE make_date(year::INT, month::INT, day::INT) = CAST(now() AT TIME ZONE 'UTC' AS DATE)
"""
