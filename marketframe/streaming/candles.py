"""Live price candles of several lengths per symbol.

Each micro-batch adds up its ticks per candle and merges them with what earlier batches have
written for the same candles. The result is a new version of these candles, so a late tick
corrects the candle it belongs to. A retried batch merges the same versions again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources import messages as msg
from marketframe.streaming.batch_log import BatchLog
from marketframe.streaming.price_alerts import run_batches

INTERVALS_S = (60, 300, 3600)
_KEY = ["symbol", "interval_s", "t"]
_TICK = "struct<at:long,price:double>"
_FIELDS = f"symbol string, interval_s int, t long, first {_TICK}, last {_TICK}, high double, low double, volume double, tick_count long"


def candle_log(spark: SparkSession, out_root: str) -> BatchLog:
    """All versions of the candles below ``out_root``; ``t`` is a candle's start in microseconds."""
    return BatchLog(spark, f"{out_root}/candles", _FIELDS)


def _merged(parts: DataFrame) -> DataFrame:
    """One row per candle from several that cover parts of its ticks."""
    return parts.groupBy(*_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("tick_count").alias("tick_count"),
    )


def tick_candles(ticks: DataFrame, intervals_s: tuple[int, ...] = INTERVALS_S) -> DataFrame:
    """Candles of ticks (``symbol``, ``event_time``, ``price``, ``volume``); those without a price don't count.

    The shortest interval is added up first where it divides the others, so ticks are
    grouped once.
    """
    def start(at: Column, seconds: Column) -> Column:
        return at - F.pmod(at, seconds * 1_000_000)

    at, shortest = F.unix_micros("event_time"), min(intervals_s)
    base = shortest if all(s % shortest == 0 for s in intervals_s) else 1
    tick = F.struct(at.alias("at"), "price")
    small = _merged(ticks.where("price is not null").select(
        "symbol", F.lit(base).alias("interval_s"), start(at, F.lit(base).cast("long")).alias("t"), tick.alias("first"), tick.alias("last"),
        F.col("price").alias("high"), F.col("price").alias("low"), "volume", F.lit(1).cast("long").alias("tick_count"),
    ))
    wide = small.drop("interval_s").withColumn("interval_s", F.explode(F.array(*map(F.lit, intervals_s))))
    return _merged(wide.withColumn("t", start(F.col("t"), F.col("interval_s").cast("long"))))


def _newest(versions: DataFrame) -> DataFrame:
    rest = ["first", "last", "high", "low", "volume", "tick_count"]
    return versions.groupBy(*_KEY).agg(F.max_by(F.struct(*rest), "batch").alias("c")).select(*_KEY, "c.*")


def run_candles(spark: SparkSession, ticks: DataFrame, out_root: str, checkpoint_root: str,
                intervals_s: tuple[int, ...] = INTERVALS_S, available_now: bool = True):
    """Start the query that keeps the candles of a tick stream below ``out_root``; bad messages are left out."""
    log = candle_log(spark, out_root)

    def take(batch: DataFrame, number: int) -> None:
        new = tick_candles(msg.flatten_ticks(msg.envelopes(batch)), intervals_s).persist()
        first = new.agg(F.min("t")).first()[0]
        if first is not None:
            earlier = log.read(first).where(F.col("batch") < number).join(new.select(*_KEY), _KEY, "left_semi")
            log.write(_merged(new.unionByName(_newest(earlier))), number)
        new.unpersist()

    return run_batches(ticks, take, f"{checkpoint_root}/candles", available_now, "10 seconds")


def read_candles(spark: SparkSession, out_root: str) -> DataFrame:
    """The candles as they stand."""
    return _newest(candle_log(spark, out_root).read()).select(
        "symbol", "interval_s", F.timestamp_micros("t").alias("candle_start"), F.col("first.price").alias("open"), "high", "low",
        F.col("last.price").alias("close"), "volume", "tick_count",
    )
