"""Technical signals in the bar history, and how prices moved after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import indicators as ind
from marketframe.plans.bar_jobs import combined_bar_history
from marketframe.plans.technical_jobs import BAR_FIELDS

SERIES = ["symbol", "exchange", "asset_class"]
_SAME = 1e-9  # values that are less apart count as equal


def signal_columns(overbought: float = 70.0, oversold: float = 30.0) -> dict[str, tuple[Column, Column]]:
    """The two series behind each signal; it is given when the first crosses above the second."""
    return {
        "golden_cross": (F.col("sma50"), F.col("sma200")), "death_cross": (F.col("sma200"), F.col("sma50")),
        "macd_up": (F.col("macd"), F.col("macd_signal")), "macd_down": (F.col("macd_signal"), F.col("macd")),
        "overbought": (F.col("rsi14"), F.lit(overbought)), "oversold": (F.lit(oversold), F.col("rsi14")),
        "breakout_up": (F.col("close"), F.col("bb_upper")), "breakout_down": (F.col("bb_lower"), F.col("close")),
    }


def with_signals(bars: DataFrame, signals: dict[str, tuple[Column, Column]] | None = None) -> DataFrame:
    """Add ``signals``, the names of those that each bar gives; every series is in order of ``time``.

    x crosses above y where it is above now and wasn't at the bar before. Without one of
    the four values there is no signal.
    """
    window = ind.series_window(SERIES)
    for name, (x, y) in (signals or signal_columns()).items():
        bars = bars.withColumn(f"_{name}", x - y >= _SAME)
    names = list(signals or signal_columns())
    crossed = [F.when(F.col(f"_{n}") & ~F.lag(f"_{n}").over(window), F.lit(n)) for n in names]
    return bars.withColumn("signals", F.array_compact(F.array(*crossed))).drop(*(f"_{n}" for n in names))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return ind.indicators(combined_bar_history(spark, root).select(*BAR_FIELDS), SERIES)


def technical_signals(spark: SparkSession, root: str) -> DataFrame:
    """Every signal of every bar in the combined history."""
    return with_signals(_history(spark, root)).select(*SERIES, "time", F.explode("signals").alias("signal"), "close")


def track_record(bars: DataFrame, ahead: int = 20) -> DataFrame:
    """How the close moved in the ``ahead`` bars after each kind of signal, and after any bar, per asset class."""
    later = F.lead("close", ahead).over(ind.series_window(SERIES))
    change = F.when(F.col("close") != 0, (later - F.col("close")) / F.col("close") * 100)
    each = bars.withColumn("change", change).select("asset_class", "change", F.explode(F.array_append("signals", F.lit("any_bar"))).alias("signal"))
    return each.groupBy("signal", "asset_class").agg(
        F.count("*").alias("occurrences"), F.count("change").alias("measured"), F.avg("change").alias("mean_return_pct"),
        F.avg((F.col("change") > 0).cast("double")).alias("share_up"),
    )


def signal_track_record(spark: SparkSession, root: str, ahead: int = 20) -> DataFrame:
    """Backtest of all technical signals over the combined history."""
    return track_record(with_signals(_history(spark, root)), ahead)
