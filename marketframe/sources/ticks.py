"""The tick archive: typed scan with archive-day labels, and archive-day presence."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.dates import label_date
from marketframe.functions.numbers import nan_to_null
from marketframe.sources.tables import read_files

TICK_COLUMNS = ["time", "symbol", "exchange", "asset_class", "price", "volume"]
# Declared archive schema; the last five columns may come from partition directories.
TICK_ARCHIVE_SCHEMA = (
    "time timestamp, exchange string, price double, volume long, "
    "asset_class string, symbol string, year string, month string, day string"
)
LABEL_COLUMNS = ["year", "month", "day"]


def typed_ticks(raw: DataFrame) -> DataFrame:
    """Declared tick schema plus labels; a NaN price becomes null."""
    return raw.select(
        F.col("time").cast("timestamp").alias("time"),
        F.col("symbol").cast("string").alias("symbol"),
        F.col("exchange").cast("string").alias("exchange"),
        F.col("asset_class").cast("string").alias("asset_class"),
        nan_to_null(F.col("price").cast("double")).alias("price"),
        F.col("volume").cast("long").alias("volume"),
        F.col("year").cast("string").alias("year"),
        F.col("month").cast("string").alias("month"),
        F.col("day").cast("string").alias("day"),
    )


def between_days(df: DataFrame, first: _dt.date | None, last: _dt.date | None) -> DataFrame:
    """Keep rows whose archive-day labels lie in [first, last]; None leaves a side open.

    The predicate touches only the label columns, so on a partitioned archive Spark prunes
    whole day directories; the coarse year bound also reaches the Parquet reader.
    """
    d = label_date(F.col("year"), F.col("month"), F.col("day"))
    if first is not None:
        df = df.where((F.col("year") >= f"{first.year:04d}") & (d >= F.lit(first)))
    if last is not None:
        df = df.where((F.col("year") <= f"{last.year:04d}") & (d <= F.lit(last)))
    return df


def scan_ticks(
    spark: SparkSession,
    path: str,
    first: _dt.date | None = None,
    last: _dt.date | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the tick archive at ``path`` with its declared schema and a ``trade_date``.

    Every row is kept (repeats included); ``first``/``last`` bound the archive day.
    """
    ticks = between_days(typed_ticks(read_files(spark, path, fmt, TICK_ARCHIVE_SCHEMA)), first, last)
    return ticks.withColumn("trade_date", label_date(F.col("year"), F.col("month"), F.col("day")))


def archive_days(ticks: DataFrame) -> DataFrame:
    """Distinct archive days (labels and date) that hold at least one tick."""
    return (
        ticks.select(*LABEL_COLUMNS).distinct()
        .withColumn("trade_date", label_date(F.col("year"), F.col("month"), F.col("day")))
    )


def day_presence(ticks: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """One row per calendar date in [first, last] telling whether any tick is filed under it.

    The calendar side is generated from the range, so its size is bounded by the range;
    the archive side is reduced to distinct days before the join.
    """
    spark = ticks.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("trade_date")
    )
    present = (
        between_days(ticks, first, last)
        .select(label_date(F.col("year"), F.col("month"), F.col("day")).alias("trade_date"))
        .distinct()
        .withColumn("has_ticks", F.lit(True))
    )
    return calendar.join(present, "trade_date", "left").select(
        "trade_date", F.coalesce(F.col("has_ticks"), F.lit(False)).alias("has_ticks")
    )


def has_ticks_on(ticks: DataFrame, day: _dt.date) -> bool:
    """Whether any tick is filed under ``day``; reads at most one row of that day."""
    return not between_days(ticks, day, day).limit(1).isEmpty()
