"""Daily OHLCV bars from ticks, bar validity, and bar-quality counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import label_date, utc_midnight
from marketframe.functions.numbers import nan_to_null

BAR_KEYS = ["symbol", "exchange", "asset_class"]
LABELS = ["year", "month", "day"]
OHLCV = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = BAR_KEYS + LABELS + ["time"] + OHLCV


def ohlcv_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks to one bar per symbol, exchange, asset class and archive day.

    open/close are the prices of the smallest/largest (time, price) pair, so equal
    times give open the lowest and close the highest price, and a null price orders
    below every number. high/low ignore nulls; volume sums non-null volumes. Repeated
    ticks count every time. ``time`` is midnight UTC of the archive day.

    The aggregation is partial before the shuffle, so a hot symbol is combined map-side.
    """
    first_last = F.struct(F.col("time"), F.col("price"))
    return (
        ticks.groupBy(*BAR_KEYS, *LABELS)
        .agg(
            F.min(first_last).alias("_first"),
            F.max(first_last).alias("_last"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("volume").alias("volume"),
        )
        .select(
            *BAR_KEYS, *LABELS,
            utc_midnight(label_date(F.col("year"), F.col("month"), F.col("day"))).alias("time"),
            F.col("_first.price").alias("open"),
            "high", "low",
            F.col("_last.price").alias("close"),
            F.col("volume").cast("long").alias("volume"),
        )
    )


def bar_is_valid(open_: Column, high: Column, low: Column, close: Column, volume: Column) -> Column:
    """True when high >= low, high >= greatest(open, close), low <= least(open, close) and
    volume >= 0. greatest/least skip nulls; any null comparison makes the bar invalid."""
    cond = (
        (high >= low)
        & (high >= F.greatest(open_, close))
        & (low <= F.least(open_, close))
        & (volume >= 0)
    )
    return F.coalesce(cond, F.lit(False))


def with_validity(bars: DataFrame) -> DataFrame:
    """Add a never-null boolean ``valid`` column."""
    return bars.withColumn(
        "valid", bar_is_valid(F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("volume"))
    )


def valid_bars(bars: DataFrame) -> DataFrame:
    """Keep the bars that pass the validity checks."""
    return bars.where(bar_is_valid(F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("volume")))


def clean_bar_prices(bars: DataFrame) -> DataFrame:
    """Treat NaN prices of landed bars as null."""
    return bars.select(
        *[nan_to_null(F.col(c).cast("double")).alias(c) if c in ("open", "high", "low", "close") else F.col(c)
          for c in bars.columns]
    )


def bar_quality(bars_flagged: DataFrame) -> DataFrame:
    """Bars built, dropped (invalid) and kept per asset class and archive day."""
    return (
        bars_flagged.groupBy("asset_class", *LABELS)
        .agg(F.count(F.lit(1)).alias("bars"), F.count_if(~F.col("valid")).alias("dropped"))
        .select(
            "asset_class",
            label_date(F.col("year"), F.col("month"), F.col("day")).alias("trade_date"),
            "bars", "dropped", (F.col("bars") - F.col("dropped")).alias("kept"),
        )
    )


def day_completion(bars_flagged: DataFrame) -> DataFrame:
    """Per archive day: bars written (valid) and dropped (invalid)."""
    return (
        bars_flagged.groupBy(*LABELS)
        .agg(F.count_if(F.col("valid")).alias("bars_written"), F.count_if(~F.col("valid")).alias("bars_dropped"))
        .select(
            label_date(F.col("year"), F.col("month"), F.col("day")).alias("trade_date"),
            "bars_written", "bars_dropped",
        )
    )
