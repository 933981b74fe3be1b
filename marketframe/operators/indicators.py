"""Technical indicators over daily bar series: SMA, Bollinger Bands, RSI, EMA and MACD.

A series is the rows of one key (default ``symbol``; ``symbol, exchange`` keeps venues
apart) ordered by ``time`` then ``exchange``; ``n`` is the 1-based position. Frame
indicators are SQL window functions over one shared window spec, so Spark sorts each
series once. EMAs are a recurrence, not a frame aggregate, so they run in one grouped
pandas pass placed after the windows: it reuses the windows' partitioning (no second
shuffle). A daily series holds one row per trading day and venue, so its size is bounded
by the calendar span of the history, not by the tick volume.

Resumable runs pass per-key seeds (row count and the three EMA values after the last
stored row) so that an incremental run reproduces a full recompute bit for bit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

SMA_PERIODS = (20, 50, 200)
BB_PERIOD, BB_WIDTH = 20, 2.0
RSI_PERIOD = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9

# Row count, EMA values and the stored-row flag a resumed series carries.
SEED_N, SEED_FAST, SEED_SLOW, SEED_SIGNAL, FOLDED = "_seed_n", "_seed_fast", "_seed_slow", "_seed_signal", "_folded"


def series_order(keys: list[str]) -> list[str]:
    """Order of a series: time, then exchange unless the exchange is part of the key."""
    return ["time"] if "exchange" in keys else ["time", "exchange"]


def series_window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*series_order(keys))


def _position(df: DataFrame, keys: list[str]) -> Column:
    n = F.row_number().over(series_window(keys)).cast("long")
    if SEED_N in df.columns:
        # A resumed series starts after its stored rows: shift by rows folded before them.
        stored = F.count_if(F.col(FOLDED)).over(Window.partitionBy(*keys))
        n = n + F.coalesce(F.col(SEED_N) - stored, F.lit(0))
    return n


def with_position(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.withColumn("n", _position(df, keys))


def _frame(keys: list[str], period: int) -> Window:
    return series_window(keys).rowsBetween(1 - period, 0)


def sma(df: DataFrame, keys: list[str], periods=SMA_PERIODS) -> DataFrame:
    """smaK: mean of non-null closes over the last K rows, null while n < K."""
    for k in periods:
        df = df.withColumn(f"sma{k}", F.when(F.col("n") >= k, F.avg("close").over(_frame(keys, k))))
    return df


def bollinger(df: DataFrame, keys: list[str], period: int = BB_PERIOD, width: float = BB_WIDTH) -> DataFrame:
    """Mean of the last ``period`` closes plus/minus ``width`` population standard deviations."""
    w = _frame(keys, period)
    ready = F.col("n") >= period
    mid, sd = F.avg("close").over(w), F.stddev_pop("close").over(w)
    return (
        df.withColumn("bb_mid", F.when(ready, mid))
        .withColumn("bb_upper", F.when(ready, mid + F.lit(width) * sd))
        .withColumn("bb_lower", F.when(ready, mid - F.lit(width) * sd))
    )


def gain_loss(df: DataFrame, keys: list[str]) -> DataFrame:
    """Positive and negative parts of the close-to-close change; 0 at n = 1 or with a null close."""
    prev = F.lag("close").over(series_window(keys))
    change = F.col("close") - prev
    return (
        df.withColumn("gain", F.coalesce(F.greatest(change, F.lit(0.0)), F.lit(0.0)))
        .withColumn("loss", F.coalesce(F.greatest(prev - F.col("close"), F.lit(0.0)), F.lit(0.0)))
    )


def rsi(df: DataFrame, keys: list[str], period: int = RSI_PERIOD) -> DataFrame:
    """RSI with simple means of gain and loss over ``period`` rows; 100 when mean loss is 0."""
    w = _frame(keys, period)
    avg_gain, avg_loss = F.avg("gain").over(w), F.avg("loss").over(w)
    value = F.when(avg_loss == 0, F.lit(100.0)).otherwise(100 - 100 / (1 + avg_gain / avg_loss))
    return df.withColumn(f"rsi{period}", F.when(F.col("n") >= period, value))


# ------------------------------------------------------------------ EMA recurrence


def _fold(values: np.ndarray, alpha: float, seed: float | None) -> np.ndarray:
    """e = first non-null value (or the seed), then e += alpha * (x - e); nulls keep e."""
    series = pd.Series(values if seed is None else np.concatenate([[seed], values]))
    folded = series.ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()
    return folded if seed is None else folded[1:]


def _ema_frame(pdf: pd.DataFrame, order: list[str], spans: tuple[int, ...], names: tuple[str, ...]) -> pd.DataFrame:
    """EMAs of close, in ``pdf``'s series order; with three spans the third is the EMA of
    the difference of the first two (the MACD signal)."""
    pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
    start, seeds = 0, [None] * len(spans)
    if FOLDED in pdf.columns and len(pdf) and pdf[FOLDED].any():
        start = int(pdf[FOLDED].fillna(False).astype(bool).sum())
        first = pdf.iloc[0]
        stored = (SEED_FAST, SEED_SLOW, SEED_SIGNAL)[: len(spans)]
        seeds = [None if pd.isna(first[c]) else float(first[c]) for c in stored]
    closes = pdf["close"].to_numpy(dtype="float64", na_value=np.nan)[start:]
    alphas = [2.0 / (s + 1.0) for s in spans]
    outs = [_fold(closes, alpha, seed) for alpha, seed in zip(alphas[:2], seeds)]
    if len(spans) == 3:
        outs.append(_fold(outs[0] - outs[1], alphas[2], seeds[2]))
    for name, out, seed in zip(names, outs, seeds):
        # Rows folded before keep what was stored for the last of them.
        pdf[name] = np.concatenate([np.full(start, np.nan), out])
        if start and seed is not None:
            pdf.loc[start - 1, name] = seed
    return pdf


def _with_emas(df: DataFrame, keys: list[str], spans: tuple[int, ...], names: tuple[str, ...]) -> DataFrame:
    order = series_order(keys)
    schema = StructType(df.schema.fields + [StructField(n, DoubleType(), True) for n in names])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _ema_frame(pdf, order, spans, names)

    return df.groupBy(*keys).applyInPandas(run, schema)


def ema(df: DataFrame, keys: list[str], span: int = 12, name: str = "ema") -> DataFrame:
    """EMA(span) of close seeded by the first non-null close; never masked."""
    return _with_emas(df, keys, (span,), (name,))


def macd_state(df: DataFrame, keys: list[str], fast: int = MACD_FAST, slow: int = MACD_SLOW,
               signal: int = MACD_SIGNAL) -> DataFrame:
    """Unmasked running EMA(fast), EMA(slow) of close and EMA(signal) of their difference."""
    return _with_emas(df, keys, (fast, slow, signal), ("ema_fast", "ema_slow", "signal"))


def macd(df: DataFrame, keys: list[str], fast: int = MACD_FAST, slow: int = MACD_SLOW,
         signal: int = MACD_SIGNAL) -> DataFrame:
    """MACD line, signal and histogram, null while n < slow; the signal is fed from n = 1."""
    ready = F.col("n") >= slow
    line = F.col("ema_fast") - F.col("ema_slow")
    return (
        macd_state(df, keys, fast, slow, signal)
        .withColumn("macd", F.when(ready, line))
        .withColumn("macd_signal", F.when(ready, F.col("signal")))
        .withColumn("macd_hist", F.when(ready, line - F.col("signal")))
    )


def indicators(bars: DataFrame, keys: list[str] | None = None, keep_state: bool = False) -> DataFrame:
    """All ten indicator columns for every bar of every series.

    With ``keep_state`` the position ``n`` and the unmasked EMA values stay as columns,
    which is what a later run needs to resume.
    """
    keys = keys or ["symbol"]
    df = with_position(bars, keys)
    df = sma(df, keys)
    df = bollinger(df, keys)
    df = rsi(gain_loss(df, keys), keys)
    df = macd(df, keys)
    drop = ["gain", "loss"] + ([] if keep_state else ["n", "ema_fast", "ema_slow", "signal"])
    return df.drop(*drop)
