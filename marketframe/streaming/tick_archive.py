"""Files the live price snapshots in a tick archive that the daily jobs can read.

The archive is partitioned by micro-batch, asset class, day and ticker. So late ticks join the
days that are there, and a retried batch replaces only what its first try wrote. Tickers come
last since they are many: each adds one folder to a day, and no folders of years and months.

A message may be delivered again at any time. It then has the same text and so the same
time, so a batch is compared only with the earlier deliveries of its own days. These have a
table of a few files a day, as the archive has one for each ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.dates import day_labels, utc_date
from marketframe.sources import messages as msg
from marketframe.sources.sinks import write_partitioned
from marketframe.streaming.price_alerts import run_batches

DAY = ["year", "month", "day"]
# The folder has the start of the symbol: file systems limit the length of names.
_FOLDERS = ["asset_class", *DAY, "ticker"]
_TICKER_CHARS = 50
_SCHEMA = (
    "time timestamp, symbol string, exchange string, price double, volume long, delivery string, "
    "batch long, asset_class string, year string, month string, day string, ticker string"
)
_DELIVERIES = "delivery string, batch long, year string, month string, day string"


def archive_rows(decoded: DataFrame) -> DataFrame:
    """Decoded messages as rows of the archive, one for each distinct topic and text.

    ``delivery`` tells them apart: a SHA-256 of the text, then the topic. A volume loses its
    fraction, and is null beyond 64 bits.
    """
    # The delivery takes the place of the landing id, which differs between repeats.
    delivery = F.concat(F.sha2("value", 256), F.col("topic"))
    ticks = msg.flatten_ticks(msg.envelopes(decoded.withColumn("msg_id", delivery))).dropDuplicates(["msg_id"])
    fits = (F.col("volume") >= -2.0**63) & (F.col("volume") < 2.0**63)
    year, month, day = day_labels(utc_date(F.col("event_time")))
    return ticks.select(
        F.col("event_time").alias("time"), "symbol", F.regexp_extract("source", r"(?s)^[^.]*\.(.*)$", 1).alias("exchange"), "price",
        F.when(fits, F.col("volume")).cast("long").alias("volume"), F.col("msg_id").alias("delivery"),
        "asset_class", F.substring("symbol", 1, _TICKER_CHARS).alias("ticker"), year.alias("year"), month.alias("month"), day.alias("day"),
    )


def _stored(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{out_root}/ticks")


def create_archive(spark: SparkSession, out_root: str) -> None:
    """Make an empty archive, or leave one that is there as it is."""
    spark.createDataFrame([], _SCHEMA).write.mode("append").partitionBy("batch", *_FOLDERS).parquet(f"{out_root}/ticks")


def file_batch(batch: DataFrame, number: int, out_root: str) -> None:
    """Add a batch of messages to the archive, and set undecodable ones aside."""
    decoded = msg.with_reason(batch).persist()
    msg.quarantine(decoded).write.mode("overwrite").parquet(f"{out_root}/quarantine/batch={number}")
    new = archive_rows(decoded).persist()
    days = [tuple(r) for r in new.select(*DAY).distinct().collect()]  # as many as the batch has days
    if days:
        same_day = F.concat_ws("-", *DAY).isin(["-".join(d) for d in days])
        seen = new.select("delivery", *DAY).hint("rebalance", *DAY)
        seen.write.mode("overwrite").partitionBy(*DAY).parquet(f"{out_root}/deliveries/batch={number}")
        known = batch.sparkSession.read.schema(_DELIVERIES).parquet(f"{out_root}/deliveries").where(same_day & (F.col("batch") < number))
        rows = new.join(known.select("delivery"), "delivery", "left_anti")
        write_partitioned(rows, f"{out_root}/ticks/batch={number}", _FOLDERS, ["time"], keep_others=False)
    new.unpersist()
    decoded.unpersist()


def run_tick_archive(spark: SparkSession, ticks: DataFrame, out_root: str, checkpoint_root: str, available_now: bool = True):
    """Start the query that files a stream of tick messages in ``<out_root>/ticks``.

    What was delivered is noted in ``<out_root>/deliveries``, and undecodable messages go to
    ``<out_root>/quarantine``. After a stop, it goes on where it was.
    """
    create_archive(spark, out_root)
    return run_batches(ticks, lambda batch, number: file_batch(batch, number, out_root), f"{checkpoint_root}/tick_archive", available_now, "1 minute")


def read_tick_archive(spark: SparkSession, out_root: str) -> DataFrame:
    """The archived ticks."""
    return _stored(spark, out_root).select("time", "symbol", "exchange", "price", "volume", "asset_class", *DAY)
