"""Reports on the live feed: its health, what alerts were followed by, and the cooldowns it stands in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_iso_timestamp
from marketframe.operators import volatility as vol
from marketframe.plans import alert_jobs as aj
from marketframe.sources import messages as msg
from marketframe.sources.sinks import checkpoint_root, new_run_folder
from marketframe.sources.tables import read_table, spread

RULE_KEY = aj.RULE_KEY


def _durable(df: DataFrame) -> DataFrame:
    """Worked out once, for all that read it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


# ------------------------------------------------------------------ feed health


def exact_percentiles(values: DataFrame, keys: list[str], value: str, shares: dict[str, int]) -> DataFrame:
    """For each key and each of ``shares`` (name: percent), the smallest ``value`` that so many values don't exceed.

    ``value`` is a whole number of microseconds. Values are first counted per second, which
    tells the second that holds the percentile, and only that one is looked at closer. So no
    task has to sort a whole key.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    second = F.floor(F.col(value) / 1_000_000).alias("_second")
    whole, upto = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("_second")
    seconds = counts.groupBy(*keys, second).agg(F.sum("_n").alias("_n")).select(
        *keys, "_second", "_n", F.sum("_n").over(whole).alias("_all"), (F.sum("_n").over(upto) - F.col("_n")).alias("_before"))
    asked = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.lit(p).cast("long").alias("percent")) for name, p in shares.items())))
    rank = F.expr("(_all * _p.percent + 99) div 100")
    found = seconds.withColumn("_p", asked).withColumn("_rank", rank).where("_before < _rank and _rank <= _before + _n")
    inside = Window.partitionBy(*keys, "_name").orderBy(value)
    near = counts.withColumn("_second", second).join(found.select(*keys, "_second", "_before", "_rank", F.col("_p.name").alias("_name")), [*keys, "_second"])
    reached = near.withColumn("_upto", F.col("_before") + F.sum("_n").over(inside)).where("_upto >= _rank")
    return reached.groupBy(*keys).agg(*(F.min(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in shares))


def feed_health_frame(messages: DataFrame) -> DataFrame:
    """Per topic and hour of landing: messages, those undecodable or seen before, and how late they were."""
    delay = F.unix_micros("arrived_at") - F.unix_micros(parse_iso_timestamp(F.col("_env.timestamp")))
    rows = _durable(msg.with_reason(messages).select(
        "topic", F.date_trunc("hour", "arrived_at").alias("hour"), F.struct("arrived_at", "msg_id").alias("landed"),
        F.sha2(F.col("value").cast("binary"), 256).alias("digest"), F.col("reason").isNotNull().alias("bad"),
        F.when(F.col("reason").isNull(), delay).alias("delay"),
    ))
    keys = ["topic", "hour"]
    # A value that comes very often is one row per hour before its first landing is looked for.
    copies = rows.groupBy(*keys, "digest").agg(F.count("*").alias("n"), F.min("landed").alias("landed"))
    first = F.min("landed").over(Window.partitionBy("topic", "digest"))
    again = copies.withColumn("n", F.col("n") - (F.col("landed") == first).cast("long")).groupBy(*keys).agg(F.sum("n").alias("redelivered"))
    totals = rows.groupBy(*keys).agg(F.count("*").alias("messages"), F.count_if("bad").alias("undecodable"), F.max("delay").alias("delay_max"))
    shares = exact_percentiles(rows, keys, "delay", {"delay_p50": 50, "delay_p99": 99})
    return totals.join(again, keys).join(shares, keys, "left").select(
        *keys, "messages", "undecodable", "redelivered", *((F.col(c) / 1_000_000).alias(f"{c}_s") for c in ("delay_p50", "delay_p99", "delay_max")))


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Health of the landed message feed, per topic and hour."""
    return feed_health_frame(spread(read_table(spark, root, "tick_messages").select("msg_id", "topic", "arrived_at", "value")))


# ------------------------------------------------------------------ what followed an alert


def last_price_within(alerts: DataFrame, ticks: DataFrame, seconds: int, name: str) -> DataFrame:
    """Add the ``symbol``'s last price after each alert's ``event_time`` and at most ``seconds`` later.

    ``ticks`` have ``symbol``, ``event_time``, ``msg_id`` and a ``price``. Time is cut into
    pieces of that length: the price is either in the piece in which the time is up, or the
    last of the piece before. So ticks are only put in order within a symbol's piece.
    """
    length = seconds * 1_000_000
    piece = F.floor(F.col("at") / length)
    at = F.unix_micros("event_time")
    placed = ticks.select("symbol", at.alias("at"), F.struct(at.alias("at"), "msg_id", "price").alias("tick")).withColumn("piece", piece)
    asked = alerts.withColumn("at", at + length).withColumn("piece", piece)
    row = F.struct(*alerts.columns)
    both = placed.withColumn("alert", F.lit(None).cast(asked.select(row).schema[0].dataType)).unionByName(
        asked.select("symbol", "at", F.lit(None).cast(placed.schema["tick"].dataType).alias("tick"), "piece", row.alias("alert")))
    upto = Window.partitionBy("symbol", "piece").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = both.withColumn("here", F.max("tick").over(upto)).where("alert is not null")
    before = placed.groupBy("symbol", (F.col("piece") + 1).alias("piece")).agg(F.max("tick").alias("before"))
    last = F.coalesce("here", "before")
    return here.join(before, ["symbol", "piece"], "left").select(
        "alert.*", F.when(last["at"] > F.unix_micros("alert.event_time"), last["price"]).alias(name))


def alert_follow_through(spark: SparkSession, root: str, minutes: tuple[int, int] = (5, 60)) -> DataFrame:
    """The price some minutes after every emitted price alert, and the move since the alert in percent."""
    ticks = _durable(msg.flatten_ticks(msg.envelopes(aj.tick_messages(spark, root)), keep_payload=True))
    alerts = aj.cooled_hits(aj.hits_frame(ticks, aj.rules_table(spark, root))).select("msg_id", "rule_idx", "symbol", "event_time", "price")
    priced = ticks.where("price is not null").select("symbol", "event_time", "msg_id", "price")
    for m in minutes:
        alerts = last_price_within(alerts, priced, 60 * m, f"price_{m}m")

    def move(later: str) -> Column:
        return F.when(F.col("price") != 0, (F.col(later) - F.col("price")) / F.col("price") * 100)

    return alerts.select("*", *(move(f"price_{m}m").alias(f"move_{m}m") for m in minutes))


# ------------------------------------------------------------------ cooldown state


def cooldown_state(hits: DataFrame, bursts: DataFrame) -> DataFrame:
    """When each cooldown key last sent an alert, from the emitted ``hits`` and ``bursts``."""
    price = hits.groupBy(*RULE_KEY).agg(F.max("event_time").alias("last_emitted")).select(F.lit("price").alias("kind"), *RULE_KEY, "last_emitted")
    condition = [F.lit("std_dev").alias("field"), F.lit(">=").alias("operator"), F.lit(vol.STD_DEV_THRESHOLD).alias("threshold")]
    burst = bursts.groupBy("symbol").agg(F.timestamp_millis(F.max("window_end_ms")).alias("last_emitted"))
    return price.union(burst.select(F.lit("burst"), "symbol", *condition, "last_emitted"))


def cooldown_state_export(spark: SparkSession, root: str) -> DataFrame:
    """Save the cooldown state after all landed messages, for a live job to go on from.

    ``streaming.price_alerts.resume_cooldowns`` takes it.
    """
    path = f"{new_run_folder(spark, 'cooldown_state')}/state"
    cooldown_state(aj.rule_cooldown_batch(spark, root), aj.burst_cooldown_batch(spark, root)).write.parquet(path)
    return spark.read.parquet(path)
