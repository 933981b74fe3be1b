"""Live price alerts on Structured Streaming.

Each micro-batch of the tick stream is decoded once: bad messages go to a quarantine table,
and price snapshots are matched with the rules, which are validated at the start. The hits
are cooled down per rule key against those of earlier batches (see ``AlertLedger``), so an
alert goes out with the batch that brings its message. If a message comes late, however
late, the alerts that it changes are corrected, and the result is that of the batch job.

All tables are written by batch, and the query has a checkpoint. So a stopped job restarts
where it left off with no alert lost or repeated.

``time_col`` says which clock counts for the cooldown: the message's own time
(``event_time``), or its landing time (``arrived_at``), as for a live feed without reliable
clocks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.text import price_alert_text
from marketframe.operators import rules as rl
from marketframe.sources import messages as msg
from marketframe.sources.sinks import checkpoint_root as shared_folder
from marketframe.streaming import outbox as ob
from marketframe.streaming.alert_ledger import AlertLedger

log = logging.getLogger(__name__)

RULE_KEY = ["symbol", "field", "operator", "threshold"]
_FIELDS = "symbol string, field string, operator string, threshold double, t long, msg_id long, rule_idx long, text string"


def tick_stream(spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed tick messages under ``path`` as a stream (Parquet files with the landing schema)."""
    reader = spark.readStream.schema(schemas.TICK_MESSAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_messages(raw: DataFrame) -> DataFrame:
    """Records of the Kafka source in the landing layout; ``msg_id`` is made of topic, partition and offset."""
    return raw.select(
        F.xxhash64("topic", "partition", "offset").alias("msg_id"),
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("value"),
    )


def kafka_tick_stream(spark: SparkSession, brokers: str, topics: str, starting_offsets: str = "latest") -> DataFrame:
    """Tick messages from Kafka topics (comma-separated) in the landing layout; needs the Kafka connector."""
    return kafka_messages(
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics).option("startingOffsets", starting_offsets).load()
    )


def validated_rules(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """Validate the rules once, log the dropped ones, and freeze the valid ones for the run."""
    for r in rl.dropped_rules(rules).toLocalIterator():
        log.warning("alert rule %s dropped: invalid operator %r", r["rule_idx"], r["operator"])
    shared_folder(spark)
    return rl.valid_rules(rules).checkpoint()


def alert_ledger(spark: SparkSession, out_root: str, cooldown_ms: int = 300_000, time_col: str = "event_time") -> AlertLedger:
    """The price alerts kept below ``out_root``."""
    order = ["rule_idx", "msg_id"] if time_col == "event_time" else ["msg_id", "rule_idx"]
    return AlertLedger(spark, f"{out_root}/alerts", _FIELDS, RULE_KEY, ["msg_id", "rule_idx"], order, cooldown_ms * 1000)


def alert_candidates(decoded: DataFrame, rules: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Rule hits of decoded messages, as candidates of the ledger."""
    hits = rl.match_rules(msg.flatten_ticks(msg.envelopes(decoded), keep_payload=True), rules)
    text = price_alert_text(F.col("symbol"), F.col("ts_text"), F.col("message"), F.col("price"), F.col("pct_change"))
    return hits.select(*RULE_KEY, F.unix_micros(F.col(time_col)).alias("t"), "msg_id", "rule_idx", text.alias("text"), F.lit(True).alias("valid"))


def run_batches(stream: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, every: str):
    """Start a query that hands each micro-batch to ``take`` with its number, from 1 on."""
    trigger = {"availableNow": True} if available_now else {"processingTime": every}
    return (
        stream.writeStream.foreachBatch(lambda batch, number: take(batch, number + 1))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def run_price_alerts(spark: SparkSession, ticks: DataFrame, rules: DataFrame, out_root: str, checkpoint_root: str,
                     chat_id: str | None = None, cooldown_ms: int = 300_000, time_col: str = "event_time",
                     available_now: bool = True, console: bool = False, past: DataFrame | None = None) -> list:
    """Start the alert query; with ``available_now`` it runs to the end of the input.

    Writes ``<out_root>/alerts``, ``<out_root>/outbox`` (when ``chat_id`` is given) and
    ``<out_root>/quarantine``; with ``console`` each alert's text is also printed. Messages
    of the ``past`` are handled in one batch before the stream starts, and the stream goes on
    from there; leave them out when restarting. Returns the started queries.
    """
    frozen = validated_rules(spark, rules)
    ledger = alert_ledger(spark, out_root, cooldown_ms, time_col)

    def take(batch: DataFrame, number: int) -> None:
        decoded = msg.with_reason(batch).persist()
        msg.quarantine(decoded).write.mode("overwrite").parquet(f"{out_root}/quarantine/batch={number}")
        changes = ledger.take(alert_candidates(decoded, frozen, time_col), number)
        publish(changes, out_root, "price", ob.price_alert_id(), chat_id, console, number)
        decoded.unpersist()

    if past is not None:
        take(past, 0)
    return [run_batches(ticks, take, f"{checkpoint_root}/alerts", available_now, "10 seconds")]


def publish(changes: DataFrame, out_root: str, kind: str, alert_id, chat_id: str | None, console: bool, number: int) -> None:
    """Put a batch's changed alerts in the outbox, if there is a destination, and print those to send, if asked for."""
    if chat_id:
        ob.write_changes(changes, f"{out_root}/outbox", kind, alert_id, chat_id, number)
    if console:
        for r in changes.where("valid").select("text").toLocalIterator():
            print(r["text"], flush=True)


def read_alerts(spark: SparkSession, out_root: str, time_col: str = "event_time") -> DataFrame:
    """The alerts that stand."""
    schema = schemas.ALERTS if time_col == "event_time" else schemas.ALERTS_BY_ARRIVAL
    return alert_ledger(spark, out_root).current().withColumn(time_col, F.timestamp_micros("t")).select(*schema.fieldNames())


def resume_cooldowns(spark: SparkSession, state: DataFrame, out_root: str) -> None:
    """Let a new job below ``out_root`` go on from a saved cooldown state, so that it repeats no alert."""
    last = state.where("kind = 'price'").select(*RULE_KEY, F.unix_micros("last_emitted").alias("t"))
    alert_ledger(spark, out_root).resume(last)
