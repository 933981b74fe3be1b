"""Live volatility bursts on Structured Streaming.

The prices of each micro-batch are added to a table. The sliding windows that they fall into
are then worked out anew from all their ticks, by the aggregation of the batch job, and
those that pass the gate are staged as candidates. They are cooled down per symbol, on
window ends (see ``AlertLedger``). A late tick, however late, changes its windows, and with
them the bursts already sent. So the result is that of the batch job.

On landing time no tick can be late. There a window is looked at once it has closed, and
its burst is sent once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.text import burst_text
from marketframe.operators import volatility as vol
from marketframe.sources import messages as msg
from marketframe.streaming import outbox as ob
from marketframe.streaming.alert_ledger import AlertLedger
from marketframe.streaming.batch_log import BatchLog
from marketframe.streaming.price_alerts import publish, run_batches

_FIELDS = (
    "symbol string, t long, std_dev double, mean_price double, price_count long, window_start_ms long, "
    "window_end_ms long, text string, alert_ts_ms long"
)


def burst_ledger(spark: SparkSession, out_root: str, cooldown_ms: int = vol.BURST_COOLDOWN_MS) -> AlertLedger:
    """The bursts kept below ``out_root``."""
    return AlertLedger(spark, f"{out_root}/bursts", _FIELDS, ["symbol"], ["window_start_ms"], [], cooldown_ms * 1000)


class BurstWindows:
    """Turns batches of prices into changed bursts."""

    def __init__(self, spark: SparkSession, out_root: str, by_arrival: bool, size_s: int = vol.WINDOW_SIZE_S,
                 slide_s: int = vol.WINDOW_SLIDE_S, min_ticks: int = vol.MIN_TICKS, threshold: float = vol.STD_DEV_THRESHOLD,
                 cooldown_ms: int = vol.BURST_COOLDOWN_MS):
        self.ledger = burst_ledger(spark, out_root, cooldown_ms)
        self.prices = BatchLog(spark, f"{out_root}/prices", "symbol string, t long, price double")
        self.by_arrival, self.size_s, self.slide_s, self.min_ticks, self.threshold = by_arrival, size_s, slide_s, min_ticks, threshold
        self.clock: int | None = None

    def _placed(self, prices: DataFrame) -> DataFrame:
        """The symbols and windows of prices."""
        at = F.timestamp_micros("t")
        return prices.select("symbol", F.window(at, f"{self.size_s} seconds", f"{self.slide_s} seconds").alias("window")).distinct()

    def _candidates(self, prices: DataFrame, touched: DataFrame, staged: DataFrame) -> DataFrame:
        """The ``touched`` windows that pass the gate (``valid``), and those below it that were ``staged`` before.

        All windows are worked out once, and only then parted.
        """
        stats = vol.window_stats(prices.withColumn("at", F.timestamp_micros("t")), "at", self.size_s, self.slide_s, only=touched)
        gate = vol.burst_gate(stats, self.min_ticks, self.threshold)
        windows = vol.burst_records(stats.withColumn("valid", gate), extra=["valid"], gated=False)
        known = windows.join(staged.withColumn("staged", F.lit(True)), ["symbol", "window_start_ms"], "left")
        return known.where(F.col("valid") | (~F.col("valid") & F.col("staged"))).select(*windows.columns)

    def take(self, prices: DataFrame, number: int, until: int | None = None) -> DataFrame:
        """Take in a batch of prices; returns the changed bursts.

        By arrival, windows that end by ``until`` (the newest price's time if not given) have
        closed, and others wait.
        """
        size_us = self.size_s * 1_000_000
        self.prices.write(prices, number)
        known = self.prices.read().where(F.col("batch") <= number)
        span = known.where(F.col("batch") == number).agg(F.min("t").alias("first"), F.max("t").alias("last")).first()
        if self.by_arrival and self.clock is None:  # after a start or restart
            self.clock = known.where(F.col("batch") < number).agg(F.max("t")).first()[0]
        since = min((x for x in (span["first"], self.clock) if x is not None), default=0) - size_us
        recent = self.prices.read(since).where(F.col("batch") <= number)
        if self.by_arrival:
            self.clock = until or max((x for x in (span["last"], self.clock) if x is not None), default=0)
            end = F.unix_micros("window.end")
            touched = self._placed(recent).where((end > since + size_us) & (end <= self.clock))
        else:
            touched = self._placed(recent.where(F.col("batch") == number))
        staged = self.ledger.candidates.read(since).where(F.col("batch") < number).select("symbol", "window_start_ms").distinct()
        changed = self._candidates(recent, touched, staged).select(
            "*", (F.col("window_end_ms") * 1000).alias("t"),
            burst_text(F.col("symbol"), F.col("std_dev"), F.col("price_count"), F.col("mean_price")).alias("text"),
            F.unix_millis(F.current_timestamp()).alias("alert_ts_ms"),
        )
        return self.ledger.take(changed, number)


def tick_prices(messages: DataFrame, time_col: str = "event_time") -> DataFrame:
    """``symbol``, time ``t`` in microseconds and ``price`` of each price snapshot that has a price."""
    ticks = msg.flatten_ticks(msg.envelopes(messages))
    # A filter on the price would be pushed below the decoding, and each payload decoded twice.
    price = F.explode(F.array_compact(F.array("price")))
    return ticks.select("symbol", F.unix_micros(F.col(time_col)).alias("t"), price.alias("price"))


def run_volatility_bursts(spark: SparkSession, ticks: DataFrame, out_root: str, checkpoint_root: str,
                          chat_id: str | None = None, time_col: str = "event_time", cooldown_ms: int = vol.BURST_COOLDOWN_MS,
                          available_now: bool = True, console: bool = False, past: DataFrame | None = None,
                          past_until=None) -> list:
    """Start the burst query; with ``available_now`` it runs to the end of the input, and this waits for it.

    Writes ``<out_root>/prices``, ``<out_root>/bursts`` and, with a ``chat_id``,
    ``<out_root>/outbox``. Messages of the ``past``, all that landed before the time
    ``past_until``, are handled in one batch before the stream starts; leave them out when
    restarting. On landing time, a run to the end of the input closes the last windows.
    """
    windows = BurstWindows(spark, out_root, time_col == "arrived_at", cooldown_ms=cooldown_ms)
    newest = [0]

    def take(batch: DataFrame, number: int, until: int | None = None) -> None:
        changes = windows.take(tick_prices(batch, time_col), number, until)
        publish(changes, out_root, "burst", ob.burst_alert_id(), chat_id, console, number)
        newest[0] = number

    if past is not None:
        take(past, 0, None if past_until is None else int(past_until.timestamp() * 1_000_000))
    # Even numbers leave room for the batch that closes the last windows.
    query = run_batches(ticks, lambda batch, number: take(batch, 2 * number), f"{checkpoint_root}/bursts", available_now, "60 seconds")
    if available_now:
        query.awaitTermination()
        if time_col == "arrived_at":
            take(spark.createDataFrame([], schemas.TICK_MESSAGES), newest[0] + 1, (1 << 62))
    return [query]


def read_bursts(spark: SparkSession, out_root: str) -> DataFrame:
    """The bursts that stand."""
    return burst_ledger(spark, out_root).current().select(*schemas.BURSTS.fieldNames())
