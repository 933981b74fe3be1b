"""Technical indicator jobs: indicator series, snapshots, history and incremental runs.

A snapshot is the newest indicator row of every symbol as of a run date. Each snapshot
run also stores the newest 200 bars per symbol and the resumable indicator state (row
count, EMA values) as a new committed history version; an incremental run reads that
version, adds only the bars after each symbol's own mark, and resumes the EMAs and the
warm-up counts, so it reproduces a full recompute exactly.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.dates import date_labels, resolve_date
from marketframe.operators import indicators as ind
from marketframe.operators.series import after_marks, high_water_marks, latest_per_key, trailing_rows
from marketframe.plans.bar_jobs import (
    COMBINED_BAR_HISTORY_SQL, DAILY_BARS_SQL, _ticks, combined_history_frame, daily_bars_frame, valid_vendor_bars,
)
from marketframe.sources.history import HistoryStore
from marketframe.sources.sinks import new_run_folder, write_partitioned
from marketframe.sources.ticks import archive_days

log = logging.getLogger(__name__)

HISTORY_ROWS = 200
DEFAULT_CUT = "2025-06-30"
BAR_FIELDS = [f.name for f in schemas.SERIES_BAR.fields]
INDICATOR_FIELDS = [f.name for f in schemas.INDICATORS.fields]
SNAPSHOT_FIELDS = [f.name for f in schemas.SNAPSHOT.fields]


def _next_midnight(day: _dt.date) -> _dt.datetime:
    nxt = day + _dt.timedelta(days=1)
    return _dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=_dt.timezone.utc)


def until(bars: DataFrame, day: _dt.date) -> DataFrame:
    """Bars with time on or before ``day``."""
    return bars.where(F.col("time") < F.lit(_next_midnight(day)))


def last_archive_day(spark: SparkSession, root: str) -> _dt.date:
    """Latest archive day of the tick archive (from the day labels only)."""
    return archive_days(_ticks(spark, root)).agg(F.max("trade_date").alias("d")).first()["d"]


def _run_date(spark, root, value) -> _dt.date:
    return resolve_date(value) if value is not None else last_archive_day(spark, root)


def series_bars(spark: SparkSession, root: str, cut=None) -> DataFrame:
    """Valid daily bars (series columns), optionally cut at a date."""
    bars = daily_bars_frame(_ticks(spark, root)).select(*BAR_FIELDS)
    return until(bars, resolve_date(cut)) if cut is not None else bars


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    return latest_per_key(df, keys, [F.col("time").desc(), F.col("exchange").desc()])


# ------------------------------------------------------------------ indicator series


def sma_series(spark: SparkSession, root: str) -> DataFrame:
    """SMA 20, 50 and 200 of close for every valid daily bar."""
    df = ind.sma(ind.with_position(series_bars(spark, root), ["symbol"]), ["symbol"])
    return df.select("symbol", "exchange", "time", "close", "sma20", "sma50", "sma200")


def bollinger_series(spark: SparkSession, root: str) -> DataFrame:
    """Bollinger bands (20 bars, 2 population standard deviations) for every bar."""
    df = ind.bollinger(ind.with_position(series_bars(spark, root), ["symbol"]), ["symbol"])
    return df.select("symbol", "exchange", "time", "close", "bb_mid", "bb_upper", "bb_lower")


def rsi_series(spark: SparkSession, root: str) -> DataFrame:
    """RSI(14) with simple means, with each bar's gain and loss."""
    keys = ["symbol"]
    df = ind.rsi(ind.gain_loss(ind.with_position(series_bars(spark, root), keys), keys), keys)
    return df.select("symbol", "exchange", "time", "close", "gain", "loss", "rsi14")


def ema_series(spark: SparkSession, root: str, span: int = 12) -> DataFrame:
    """EMA(span) of close for every bar, seeded by the first non-null close."""
    df = series_bars(spark, root).select("symbol", "exchange", "time", "close")
    return ind.ema(df, ["symbol"], span).select("symbol", "exchange", "time", "close", "ema")


def macd_series(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal and histogram for every bar, masked until 26 bars exist."""
    df = ind.with_position(series_bars(spark, root).select("symbol", "exchange", "time", "close"), ["symbol"])
    return ind.macd(df, ["symbol"]).select("symbol", "exchange", "time", "close", "macd", "macd_signal", "macd_hist")


def bar_indicators_frame(spark: SparkSession, root: str) -> DataFrame:
    """All ten indicator columns for every valid daily bar, computed without writing."""
    return ind.indicators(series_bars(spark, root)).select(*INDICATOR_FIELDS)


def bar_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Write the indicator table of every valid daily bar (partitioned by the bar's day)
    and return it."""
    return run_bar_indicators(spark, root, new_run_folder(spark, "bar_indicators"))


def bar_indicators_by_exchange(spark: SparkSession, root: str) -> DataFrame:
    """All ten indicators with one series per symbol and exchange."""
    out = ind.indicators(series_bars(spark, root), ["symbol", "exchange"])
    return out.select("symbol", "exchange", "asset_class", "time", "close", *schemas.INDICATOR_COLUMNS)


def run_bar_indicators(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the indicator table partitioned by the bar's day and return it."""
    bars = daily_bars_frame(_ticks(spark, root))
    rows = ind.indicators(bars.select(*BAR_FIELDS, "year", "month", "day"))
    write_partitioned(rows, out_root, ["year", "month", "day"], ["symbol", "exchange"])
    return spark.read.schema(schemas.SNAPSHOT).parquet(out_root).select(*INDICATOR_FIELDS)


# ------------------------------------------------------------------ snapshots and history


def _state_of(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: last row's time and exchange, n and the unmasked EMA values after it."""
    last = _latest(frame, keys)
    return last.select(
        "symbol", F.col("time").alias("last_time"), F.col("exchange").alias("last_exchange"),
        F.col("n").cast("long").alias("n"), F.col("ema_fast").alias("ema12"),
        F.col("ema_slow").alias("ema26"), F.col("signal").alias("signal9"))


def _trailing_of(frame: DataFrame, keys: list[str], rows: int = HISTORY_ROWS) -> DataFrame:
    order = [F.col("time").desc(), F.col("exchange").desc()]
    return trailing_rows(frame.select(*BAR_FIELDS), keys, order, rows).select(
        *BAR_FIELDS, F.col("n_from_end").cast("int"))


def _publish(spark: SparkSession, frame: DataFrame, run_day: _dt.date, snapshot_root: str,
             store: HistoryStore | None) -> DataFrame:
    """Write the snapshot partition of ``run_day``, then (if a store is given) the history."""
    y, m, d = date_labels(run_day)
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        snap = _latest(frame, ["symbol"]).select(
            *INDICATOR_FIELDS, F.lit(y).alias("year"), F.lit(m).alias("month"), F.lit(d).alias("day"))
        write_partitioned(snap, snapshot_root, ["year", "month", "day"], ["symbol"])
        if store is not None:
            store.save(_trailing_of(frame, ["symbol"]), _state_of(frame, ["symbol"]))
    finally:
        frame.unpersist()
    return read_snapshot(spark, snapshot_root, run_day)


def read_snapshot(spark: SparkSession, snapshot_root: str, run_day: _dt.date) -> DataFrame:
    y, m, d = date_labels(run_day)
    snap = spark.read.schema(schemas.SNAPSHOT).parquet(snapshot_root)
    return snap.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)).select(*SNAPSHOT_FIELDS)


def run_technical_snapshot(spark: SparkSession, bars: DataFrame, run_day: _dt.date, snapshot_root: str,
                           store: HistoryStore | None = None) -> DataFrame:
    """Full recompute over ``bars`` up to ``run_day``: snapshot first, history version last."""
    frame = ind.indicators(until(bars.select(*BAR_FIELDS), run_day), keep_state=True)
    return _publish(spark, frame, run_day, snapshot_root, store)


def resume_frame(history, new_bars: DataFrame) -> DataFrame:
    """Stored trailing bars plus new bars, seeded with the stored state, as indicator input."""
    seeds = history.state.select(
        "symbol", F.col("n").alias(ind.SEED_N), F.col("ema12").alias(ind.SEED_FAST),
        F.col("ema26").alias(ind.SEED_SLOW), F.col("signal9").alias(ind.SEED_SIGNAL))
    stored = history.bars.select(*BAR_FIELDS).withColumn(ind.FOLDED, F.lit(True))
    fresh = new_bars.select(*BAR_FIELDS).withColumn(ind.FOLDED, F.lit(False))
    return stored.unionByName(fresh).join(seeds, "symbol", "left")


def run_technical_incremental(spark: SparkSession, bars: DataFrame, run_day: _dt.date, snapshot_root: str,
                              store: HistoryStore, full_recompute: bool = False) -> DataFrame:
    """Snapshot for ``run_day`` from stored history plus the bars after each symbol's mark.

    Absent or empty history, or ``full_recompute``, falls back to a full run. So does a run
    dated before the stored history ends, which leaves that newer history in place.
    """
    history = None if full_recompute else store.load()
    if history is None or history.bars.limit(1).isEmpty():
        log.info("technical: no stored history, full recompute")
        return run_technical_snapshot(spark, bars, run_day, snapshot_root, store)
    if not history.state.where(F.col("last_time") >= F.lit(_next_midnight(run_day))).limit(1).isEmpty():
        log.info("technical: stored history goes beyond %s, full recompute", run_day)
        return run_technical_snapshot(spark, bars, run_day, snapshot_root)
    marks = high_water_marks(history.bars)
    new_bars = after_marks(until(bars.select(*BAR_FIELDS), run_day), marks)
    frame = ind.indicators(resume_frame(history, new_bars), keep_state=True)
    return _publish(spark, frame.drop(ind.SEED_N, ind.SEED_FAST, ind.SEED_SLOW, ind.SEED_SIGNAL, ind.FOLDED),
                    run_day, snapshot_root, store)


def technical_snapshot(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Full indicator recompute; newest row per symbol labelled with the run date."""
    day = _run_date(spark, root, run_date)
    folder = new_run_folder(spark, "technical_snapshot")
    return run_technical_snapshot(spark, series_bars(spark, root), day, f"{folder}/snapshot",
                                  HistoryStore(spark, f"{folder}/history"))


def technical_incremental(spark: SparkSession, root: str, cut=DEFAULT_CUT, run_date=None) -> DataFrame:
    """Snapshot for the run date from the history stored at ``cut`` plus newer bars only."""
    cut_day, day = resolve_date(cut), _run_date(spark, root, run_date)
    folder = new_run_folder(spark, "technical_incremental")
    store = HistoryStore(spark, f"{folder}/history")
    # Both runs read the same bars; derive them from the ticks once.
    bars = series_bars(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_technical_snapshot(spark, bars, cut_day, f"{folder}/snapshot", store)
        return run_technical_incremental(spark, bars, day, f"{folder}/snapshot", store)
    finally:
        bars.unpersist()


def technical_incremental_trailing(spark: SparkSession, root: str, cut=DEFAULT_CUT, run_date=None) -> DataFrame:
    """Recompute over each symbol's newest 200 bars up to ``cut`` plus its bars after it,
    restarting the EMAs and the row count at the first of them."""
    cut_day, day = resolve_date(cut), _run_date(spark, root, run_date)
    bars = series_bars(spark, root)
    stored = _trailing_of(until(bars, cut_day), ["symbol"]).select(*BAR_FIELDS)
    later = until(bars, day).where(F.col("time") >= F.lit(_next_midnight(cut_day)))
    frame = ind.indicators(stored.unionByName(later), keep_state=True)
    folder = new_run_folder(spark, "technical_incremental_trailing")
    return _publish(spark, frame, day, f"{folder}/snapshot", None)


def trailing_history(spark: SparkSession, root: str, cut=None) -> DataFrame:
    """Newest 200 valid bars per symbol up to ``cut``, stored as a new history version."""
    day = _run_date(spark, root, cut)
    frame = ind.indicators(until(series_bars(spark, root), day), keep_state=True).persist()
    store = HistoryStore(spark, f"{new_run_folder(spark, 'trailing_history')}/history")
    store.save(_trailing_of(frame, ["symbol"]), _state_of(frame, ["symbol"]))
    frame.unpersist()
    return store.load().bars


def indicator_state(spark: SparkSession, root: str, cut=None) -> DataFrame:
    """Resumable per-symbol indicator state after the last bar up to ``cut``."""
    day = _run_date(spark, root, cut)
    frame = ind.indicators(until(series_bars(spark, root), day), keep_state=True).persist()
    store = HistoryStore(spark, f"{new_run_folder(spark, 'indicator_state')}/history")
    store.save(_trailing_of(frame, ["symbol"]), _state_of(frame, ["symbol"]))
    frame.unpersist()
    return store.load().state


def high_water_mark(spark: SparkSession, root: str, cut=DEFAULT_CUT) -> DataFrame:
    """Latest stored bar time and bar count of every symbol as of ``cut``."""
    return high_water_marks(series_bars(spark, root, cut))


def new_bars_after_mark(spark: SparkSession, root: str, cut=DEFAULT_CUT, run_date=None) -> DataFrame:
    """Bars up to the run date that are later than their symbol's mark at ``cut``."""
    day = _run_date(spark, root, run_date)
    bars = series_bars(spark, root)
    return after_marks(until(bars, day), high_water_marks(until(bars, resolve_date(cut))))


def load_history(spark: SparkSession, root: str, cut=DEFAULT_CUT, full_recompute: bool = False) -> DataFrame:
    """Stored history bars, or every valid bar when history is absent, empty or not wanted.

    The history is first saved by a snapshot run at ``cut``; ``from_history`` tells
    which path produced the rows.
    """
    folder = new_run_folder(spark, "load_history")
    store = HistoryStore(spark, f"{folder}/history")
    bars = series_bars(spark, root)
    run_technical_snapshot(spark, bars, resolve_date(cut), f"{folder}/snapshot", store)
    history = None if full_recompute else store.load()
    if history is None or history.bars.limit(1).isEmpty():
        return bars.withColumn("from_history", F.lit(False))
    return history.bars.select(*BAR_FIELDS).withColumn("from_history", F.lit(True))


def vendor_indicators_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest indicators per symbol over vendor history extended with tick-derived bars."""
    combined = combined_history_frame(valid_vendor_bars(spark, root), daily_bars_frame(_ticks(spark, root)))
    frame = ind.indicators(combined.select(*BAR_FIELDS, "source"))
    return _latest(frame, ["symbol"]).select(*INDICATOR_FIELDS, "source")


# ------------------------------------------------------------------ the same series in DuckDB SQL

_SERIES_SQL = """
SELECT symbol, exchange, asset_class, time, open, high, low, close, volume,
       row_number() OVER (PARTITION BY symbol ORDER BY time, exchange) AS n
FROM ({bars})
"""

SMA_SERIES_SQL = """
WITH s AS ({series})
SELECT symbol, exchange, time, close,
  CASE WHEN n >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY time, exchange ROWS 19 PRECEDING) END AS sma20,
  CASE WHEN n >= 50 THEN avg(close) OVER (PARTITION BY symbol ORDER BY time, exchange ROWS 49 PRECEDING) END AS sma50,
  CASE WHEN n >= 200 THEN avg(close) OVER (PARTITION BY symbol ORDER BY time, exchange ROWS 199 PRECEDING) END AS sma200
FROM s
"""

BOLLINGER_SERIES_SQL = """
WITH s AS ({series}), w AS (
  SELECT *, avg(close) OVER f AS m, stddev_pop(close) OVER f AS sd
  FROM s WINDOW f AS (PARTITION BY symbol ORDER BY time, exchange ROWS 19 PRECEDING))
SELECT symbol, exchange, time, close,
  CASE WHEN n >= 20 THEN m END AS bb_mid,
  CASE WHEN n >= 20 THEN m + 2 * sd END AS bb_upper,
  CASE WHEN n >= 20 THEN m - 2 * sd END AS bb_lower
FROM w
"""

RSI_SERIES_SQL = """
WITH s AS ({series}), g AS (
  SELECT *, COALESCE(greatest(close - lag(close) OVER p, 0), 0) AS gain,
            COALESCE(greatest(lag(close) OVER p - close, 0), 0) AS loss
  FROM s WINDOW p AS (PARTITION BY symbol ORDER BY time, exchange)),
a AS (SELECT *, avg(gain) OVER f AS ag, avg(loss) OVER f AS al
      FROM g WINDOW f AS (PARTITION BY symbol ORDER BY time, exchange ROWS 13 PRECEDING))
SELECT symbol, exchange, time, close, gain, loss,
  CASE WHEN n >= 14 THEN CASE WHEN al = 0 THEN 100.0 ELSE 100 - 100 / (1 + ag / al) END END AS rsi14
FROM a
"""

# The EMA recurrence as a recursive CTE walking each series row by row.
_EMA_SQL = """
WITH RECURSIVE s AS ({series}),
r AS (
  SELECT symbol, n, close AS e12, close AS e26, close AS sg FROM s WHERE n = 1
  UNION ALL
  SELECT s.symbol, s.n,
    CASE WHEN s.close IS NULL THEN r.e12 WHEN r.e12 IS NULL THEN s.close ELSE r.e12 + (2.0 / 13) * (s.close - r.e12) END,
    CASE WHEN s.close IS NULL THEN r.e26 WHEN r.e26 IS NULL THEN s.close ELSE r.e26 + (2.0 / 27) * (s.close - r.e26) END,
    NULL
  FROM r JOIN s ON s.symbol = r.symbol AND s.n = r.n + 1
),
m AS (SELECT r.symbol, r.n, r.e12, r.e26, r.e12 - r.e26 AS line FROM r),
q AS (
  SELECT symbol, n, line AS sg FROM m WHERE n = 1
  UNION ALL
  SELECT m.symbol, m.n,
    CASE WHEN m.line IS NULL THEN q.sg WHEN q.sg IS NULL THEN m.line ELSE q.sg + (2.0 / 10) * (m.line - q.sg) END
  FROM q JOIN m ON m.symbol = q.symbol AND m.n = q.n + 1
)
SELECT s.*, m.e12, m.e26, m.line, q.sg FROM s JOIN m USING (symbol, n) JOIN q USING (symbol, n)
"""

EMA_SERIES_SQL = """
WITH e AS ({ema}) SELECT symbol, exchange, time, close, e12 AS ema FROM e
"""

MACD_SERIES_SQL = """
WITH e AS ({ema})
SELECT symbol, exchange, time, close,
  CASE WHEN n >= 26 THEN line END AS macd, CASE WHEN n >= 26 THEN sg END AS macd_signal,
  CASE WHEN n >= 26 THEN line - sg END AS macd_hist
FROM e
"""


def _bind(template: str, bars_sql: str) -> str:
    series = _SERIES_SQL.format(bars=bars_sql)
    return template.format(series=series, ema=_EMA_SQL.format(series=series))


SMA_SERIES_SQL = _bind(SMA_SERIES_SQL, DAILY_BARS_SQL)
BOLLINGER_SERIES_SQL = _bind(BOLLINGER_SERIES_SQL, DAILY_BARS_SQL)
RSI_SERIES_SQL = _bind(RSI_SERIES_SQL, DAILY_BARS_SQL)
EMA_SERIES_SQL = _bind(EMA_SERIES_SQL, DAILY_BARS_SQL)
MACD_SERIES_SQL = _bind(MACD_SERIES_SQL, DAILY_BARS_SQL)


def _indicator_sql(bars_sql: str, keys: str = "symbol", order: str = "time, exchange") -> str:
    """All ten indicators in DuckDB SQL over ``bars_sql``, one series per ``keys``."""
    names = [k.strip() for k in keys.split(",")]
    on = " AND ".join(f"s.{k} = r.{k}" for k in names)
    on_q = " AND ".join(f"m.{k} = q.{k}" for k in names)
    return f"""
WITH RECURSIVE s AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS n FROM ({bars_sql})),
w AS (
  SELECT *,
    avg(close) OVER (PARTITION BY {keys} ORDER BY {order} ROWS 19 PRECEDING) AS a20,
    avg(close) OVER (PARTITION BY {keys} ORDER BY {order} ROWS 49 PRECEDING) AS a50,
    avg(close) OVER (PARTITION BY {keys} ORDER BY {order} ROWS 199 PRECEDING) AS a200,
    stddev_pop(close) OVER (PARTITION BY {keys} ORDER BY {order} ROWS 19 PRECEDING) AS sd20,
    COALESCE(greatest(close - lag(close) OVER (PARTITION BY {keys} ORDER BY {order}), 0), 0) AS gain,
    COALESCE(greatest(lag(close) OVER (PARTITION BY {keys} ORDER BY {order}) - close, 0), 0) AS loss
  FROM s),
g AS (
  SELECT *, avg(gain) OVER (PARTITION BY {keys} ORDER BY {order} ROWS 13 PRECEDING) AS ag,
            avg(loss) OVER (PARTITION BY {keys} ORDER BY {order} ROWS 13 PRECEDING) AS al
  FROM w),
r AS (
  SELECT {keys}, n, close AS e12, close AS e26 FROM s WHERE n = 1
  UNION ALL
  SELECT {', '.join('s.' + k.strip() for k in keys.split(','))}, s.n,
    CASE WHEN s.close IS NULL THEN r.e12 WHEN r.e12 IS NULL THEN s.close ELSE r.e12 + (2.0 / 13) * (s.close - r.e12) END,
    CASE WHEN s.close IS NULL THEN r.e26 WHEN r.e26 IS NULL THEN s.close ELSE r.e26 + (2.0 / 27) * (s.close - r.e26) END
  FROM r JOIN s ON {on} AND s.n = r.n + 1),
m AS (SELECT *, e12 - e26 AS line FROM r),
q AS (
  SELECT {keys}, n, line AS sg FROM m WHERE n = 1
  UNION ALL
  SELECT {', '.join('m.' + k.strip() for k in keys.split(','))}, m.n,
    CASE WHEN m.line IS NULL THEN q.sg WHEN q.sg IS NULL THEN m.line ELSE q.sg + (2.0 / 10) * (m.line - q.sg) END
  FROM q JOIN m ON {on_q} AND m.n = q.n + 1)
SELECT g.*, m.e12, m.e26, m.line, q.sg,
  CASE WHEN g.n >= 20 THEN a20 END AS sma20, CASE WHEN g.n >= 50 THEN a50 END AS sma50,
  CASE WHEN g.n >= 200 THEN a200 END AS sma200,
  CASE WHEN g.n >= 20 THEN a20 END AS bb_mid, CASE WHEN g.n >= 20 THEN a20 + 2 * sd20 END AS bb_upper,
  CASE WHEN g.n >= 20 THEN a20 - 2 * sd20 END AS bb_lower,
  CASE WHEN g.n >= 14 THEN CASE WHEN al = 0 THEN 100.0 ELSE 100 - 100 / (1 + ag / al) END END AS rsi14,
  CASE WHEN g.n >= 26 THEN line END AS macd, CASE WHEN g.n >= 26 THEN sg END AS macd_signal,
  CASE WHEN g.n >= 26 THEN line - sg END AS macd_hist
FROM g JOIN m USING ({keys}, n) JOIN q USING ({keys}, n)
"""


_IND_COLS = ("symbol, exchange, asset_class, time, open, high, low, close, volume, sma20, sma50, sma200, "
             "bb_mid, bb_upper, bb_lower, rsi14, macd, macd_signal, macd_hist")
_LAST_DAY_SQL = "(SELECT max(make_date(year::INT, month::INT, day::INT)) FROM ticks)"
_CUT = "DATE '2025-06-30'"


def _until_sql(day_sql: str) -> str:
    return f"SELECT * FROM ({DAILY_BARS_SQL}) WHERE time < ({day_sql} + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC'"


BAR_INDICATORS_SQL = f"SELECT {_IND_COLS} FROM ({_indicator_sql(DAILY_BARS_SQL)})"

BAR_INDICATORS_BY_EXCHANGE_SQL = (
    "SELECT symbol, exchange, asset_class, time, close, sma20, sma50, sma200, bb_mid, bb_upper, bb_lower, rsi14, "
    f"macd, macd_signal, macd_hist FROM ({_indicator_sql(DAILY_BARS_SQL, 'symbol, exchange', 'time')})"
)

TECHNICAL_SNAPSHOT_SQL = f"""
SELECT {_IND_COLS},
  strftime({_LAST_DAY_SQL}, '%Y') AS year, strftime({_LAST_DAY_SQL}, '%m') AS month, strftime({_LAST_DAY_SQL}, '%d') AS day
FROM ({_indicator_sql(_until_sql(_LAST_DAY_SQL))})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, exchange DESC) = 1
"""

INDICATOR_STATE_SQL = f"""
SELECT symbol, time AS last_time, exchange AS last_exchange, n::BIGINT AS n, e12 AS ema12, e26 AS ema26, sg AS signal9
FROM ({_indicator_sql(_until_sql(_LAST_DAY_SQL))})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, exchange DESC) = 1
"""

TRAILING_HISTORY_SQL = f"""
SELECT symbol, exchange, asset_class, time, open, high, low, close, volume, n_from_end::INT AS n_from_end FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC, exchange DESC) AS n_from_end
  FROM ({_until_sql(_LAST_DAY_SQL)})) WHERE n_from_end <= 200
"""

HIGH_WATER_MARK_SQL = f"""
SELECT symbol, max(time) AS mark, count(*) AS bars FROM ({_until_sql(_CUT)}) GROUP BY symbol
"""

NEW_BARS_AFTER_MARK_SQL = f"""
WITH m AS ({HIGH_WATER_MARK_SQL})
SELECT b.symbol, b.exchange, b.asset_class, b.time, b.open, b.high, b.low, b.close, b.volume
FROM ({_until_sql(_LAST_DAY_SQL)}) b LEFT JOIN m USING (symbol)
WHERE m.mark IS NULL OR b.time > m.mark
"""


VENDOR_INDICATORS_SNAPSHOT_SQL = f"""
SELECT {_IND_COLS}, source FROM ({_indicator_sql(COMBINED_BAR_HISTORY_SQL)})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, exchange DESC) = 1
"""

TECHNICAL_INCREMENTAL_TRAILING_SQL = f"""
WITH hist AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC, exchange DESC) AS k FROM ({_until_sql(_CUT)}))
  WHERE k <= 200),
later AS (SELECT * FROM ({_until_sql(_LAST_DAY_SQL)}) WHERE time >= ({_CUT} + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC')
SELECT {_IND_COLS},
  strftime({_LAST_DAY_SQL}, '%Y') AS year, strftime({_LAST_DAY_SQL}, '%m') AS month, strftime({_LAST_DAY_SQL}, '%d') AS day
FROM ({_indicator_sql("SELECT * FROM hist UNION ALL SELECT * FROM later")})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, exchange DESC) = 1
"""
