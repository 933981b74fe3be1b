"""Sliding-window price volatility: window statistics, the burst gate and burst records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_SIZE_S, WINDOW_SLIDE_S = 300, 60
MIN_TICKS, STD_DEV_THRESHOLD = 5, 0.5
BURST_COOLDOWN_MS = 300_000


def window_stats(ticks: DataFrame, time_col: str = "event_time", size_s: int = WINDOW_SIZE_S,
                 slide_s: int = WINDOW_SLIDE_S, only: DataFrame | None = None) -> DataFrame:
    """Count, mean and population std dev of non-null prices per symbol and window.

    With ``only`` (``symbol``, ``window``), just for these windows.

    Windows are [start, start + size) with start a multiple of the slide since the epoch,
    so each tick lies in size/slide windows. The std dev is 0 below two ticks. Partial
    aggregates are combined map-side, so a hot symbol does not concentrate raw ticks.
    """
    win = F.window(F.col(time_col), f"{size_s} seconds", f"{slide_s} seconds")
    # The mean is an exact decimal sum over the count, so it does not depend on the order
    # in which partial sums meet (batch and stream agree even on rounding ties); a sum
    # or a price beyond decimal range falls back to the floating mean.
    dec = F.col("price").try_cast("decimal(38,18)")
    exact_mean = F.when(F.count(dec) == F.count("price"), (F.try_sum(dec) / F.count("price")).cast("double"))
    placed = ticks.where(F.col("price").isNotNull()).select("symbol", "price", win.alias("window"))
    if only is not None:
        placed = placed.join(only, ["symbol", "window"], "left_semi")
    return (
        placed.groupBy("symbol", "window")
        .agg(F.count("price").alias("price_count"), F.coalesce(exact_mean, F.avg("price")).alias("mean_price"),
             F.stddev_pop("price").alias("_sd"))
        .select(
            "symbol", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "price_count", "mean_price",
            F.when(F.col("price_count") < 2, F.lit(0.0)).otherwise(F.col("_sd")).alias("std_dev"),
        )
    )


def burst_gate(stats: DataFrame, min_ticks: int = MIN_TICKS, threshold: float = STD_DEV_THRESHOLD) -> Column:
    """Enough ticks and an unrounded std dev at or above the threshold (absolute price units)."""
    return (F.col("price_count") >= min_ticks) & (F.col("std_dev") >= threshold)


def burst_records(stats: DataFrame, min_ticks: int = MIN_TICKS, threshold: float = STD_DEV_THRESHOLD,
                  gated: bool = True, extra: list[str] | None = None) -> DataFrame:
    """Gated windows as burst records: stats rounded to 6 places (half to even), bounds in ms.

    Without ``gated``, all windows. ``extra`` columns are kept.
    """
    return (stats.where(burst_gate(stats, min_ticks, threshold)) if gated else stats).select(
        "symbol",
        F.bround("std_dev", 6).alias("std_dev"),
        F.bround("mean_price", 6).alias("mean_price"),
        F.col("price_count").cast("long"),
        F.unix_millis(F.col("window_start")).alias("window_start_ms"),
        F.unix_millis(F.col("window_end")).alias("window_end_ms"),
        *(extra or []),
    )
