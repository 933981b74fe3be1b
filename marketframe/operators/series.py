"""Per-key series selections: newest row, trailing rows, high-water marks, new rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (e.g. newest first).

    ``row_number() == 1`` right after the window lets Spark keep one row per key in each
    task before the shuffle, so a hot key costs one row of shuffle per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def trailing_rows(df: DataFrame, keys: list[str], order: list[Column], count: int,
                  position: str = "n_from_end") -> DataFrame:
    """The first ``count`` rows of each key under ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= count)


def high_water_marks(bars: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Latest bar time and bar count of every key (default: symbol, over all exchanges)."""
    keys = keys or ["symbol"]
    return bars.groupBy(*keys).agg(F.max("time").alias("mark"), F.count(F.lit(1)).alias("bars"))


def after_marks(bars: DataFrame, marks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Bars strictly later than their key's mark, plus every bar of keys without a mark."""
    keys = keys or ["symbol"]
    m = marks.select(*keys, F.col("mark").alias("_mark"))
    joined = bars.join(m, keys, "left")
    return joined.where(F.col("_mark").isNull() | (F.col("time") > F.col("_mark"))).drop("_mark")
