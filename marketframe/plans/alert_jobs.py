"""Alert jobs over the landed tick stream, in batch form.

Price alerts: decode envelopes, keep price snapshots, match the valid rules, cool down per
symbol and rule key (symbol, field, operator, threshold), format the Markdown message.
Volatility bursts: sliding-window std dev of prices per symbol, gated, cooled down per
symbol on window ends, formatted. The streaming jobs in ``marketframe.streaming`` produce
the same rows incrementally.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.text import burst_text, price_alert_text
from marketframe.operators import rules as rl
from marketframe.operators import volatility as vol
from marketframe.operators.cooldown import cooldown
from marketframe.sources import messages as msg
from marketframe.sources.sinks import new_run_folder, write_partitioned
from marketframe.sources.tables import read_table, spread
from marketframe.streaming import outbox as ob

log = logging.getLogger(__name__)

RULE_COOLDOWN_MS = 300_000
RULE_KEY = ["symbol", "field", "operator", "threshold"]
HIT_COLUMNS = ["msg_id", "rule_idx", "symbol", "event_time", "field", "operator", "threshold", "matched_value", "message"]
BURST_COLUMNS = ["symbol", "std_dev", "mean_price", "price_count", "window_start_ms", "window_end_ms"]


def tick_messages(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "tick_messages").select("msg_id", "arrived_at", "value"))


def rules_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_rules")


# ------------------------------------------------------------------ decoding


def parse_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Decodable messages as typed envelopes with a numeric payload map."""
    return msg.envelopes(tick_messages(spark, root)).select(*msg.ENVELOPE_COLUMNS)


def envelope_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable messages with the first reason they fail."""
    return msg.quarantine(tick_messages(spark, root))


def flatten_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Price snapshots as typed tick rows."""
    return msg.flatten_ticks(msg.envelopes(tick_messages(spark, root))).select(*msg.TICK_COLUMNS)


# ------------------------------------------------------------------ price alerts


def valid_rules(spark: SparkSession, root: str) -> DataFrame:
    """Alert rules with one of the five allowed operators; dropped rules are logged."""
    rules = rules_table(spark, root)
    for r in rl.dropped_rules(rules).toLocalIterator():
        log.warning("alert rule %s dropped: invalid operator %r", r["rule_idx"], r["operator"])
    return rl.valid_rules(rules)


def hits_frame(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule hits with the tick columns the message text needs."""
    return rl.match_rules(ticks, rl.valid_rules(rules))


def _hits(spark: SparkSession, root: str) -> DataFrame:
    ticks = msg.flatten_ticks(msg.envelopes(tick_messages(spark, root)), keep_payload=True)
    return hits_frame(ticks, rules_table(spark, root))


def rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot and valid rule that fires, before any cooldown."""
    return _hits(spark, root).select(*HIT_COLUMNS)


def cooled_hits(hits: DataFrame, cooldown_ms: int = RULE_COOLDOWN_MS, time_col: str = "event_time") -> DataFrame:
    """Hits emitted under the cooldown per rule key; ties go in rule then message order
    (by event time) or message then rule order (by arrival time)."""
    order = ["rule_idx", "msg_id"] if time_col == "event_time" else ["msg_id", "rule_idx"]
    return cooldown(hits.drop("payload"), RULE_KEY, F.unix_micros(F.col(time_col)), order, ["msg_id", "rule_idx"],
                    cooldown_ms * 1000)


def rule_cooldown_batch(spark: SparkSession, root: str, cooldown_ms: int = RULE_COOLDOWN_MS) -> DataFrame:
    """Hits that survive the per-key cooldown."""
    return cooled_hits(_hits(spark, root), cooldown_ms).select(*HIT_COLUMNS)


def rule_hit_counts(spark: SparkSession, root: str, cooldown_ms: int = RULE_COOLDOWN_MS) -> DataFrame:
    """Hits and emitted alerts per valid rule, zero when none."""
    hits = _hits(spark, root).select(*HIT_COLUMNS)
    counts = hits.groupBy("rule_idx").agg(F.count(F.lit(1)).alias("hits"))
    emitted = cooled_hits(hits, cooldown_ms).groupBy("rule_idx").agg(F.count(F.lit(1)).alias("emitted"))
    return (
        rl.valid_rules(rules_table(spark, root)).select("rule_idx")
        .join(counts, "rule_idx", "left").join(emitted, "rule_idx", "left")
        .select("rule_idx", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
                F.coalesce("emitted", F.lit(0)).cast("long").alias("emitted"))
    )


def with_alert_text(hits: DataFrame) -> DataFrame:
    return hits.withColumn("text", price_alert_text(
        F.col("symbol"), F.col("ts_text"), F.col("message"), F.col("price"), F.col("pct_change")))


def price_alert_messages(spark: SparkSession, root: str, cooldown_ms: int = RULE_COOLDOWN_MS) -> DataFrame:
    """Emitted price alerts with their four-line Markdown text."""
    return with_alert_text(cooled_hits(_hits(spark, root), cooldown_ms)).select(
        "msg_id", "rule_idx", "symbol", "event_time", "text")


def price_alert_messages_by_arrival(spark: SparkSession, root: str, cooldown_ms: int = RULE_COOLDOWN_MS) -> DataFrame:
    """Price alerts with the cooldown measured on landing time."""
    return with_alert_text(cooled_hits(_hits(spark, root), cooldown_ms, "arrived_at")).select(
        "msg_id", "rule_idx", "symbol", "arrived_at", "text")


# ------------------------------------------------------------------ volatility bursts


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return msg.flatten_ticks(msg.envelopes(tick_messages(spark, root)))


def window_price_stats(spark: SparkSession, root: str, size_s: int = vol.WINDOW_SIZE_S,
                       slide_s: int = vol.WINDOW_SLIDE_S, time_col: str = "event_time") -> DataFrame:
    """Price count, mean and population std dev per symbol and sliding window."""
    return vol.window_stats(_ticks(spark, root), time_col, size_s, slide_s)


def burst_candidates(spark: SparkSession, root: str, size_s: int = vol.WINDOW_SIZE_S,
                     slide_s: int = vol.WINDOW_SLIDE_S, min_ticks: int = vol.MIN_TICKS,
                     threshold: float = vol.STD_DEV_THRESHOLD, time_col: str = "event_time") -> DataFrame:
    """Windows passing the burst gate, as burst records."""
    return vol.burst_records(window_price_stats(spark, root, size_s, slide_s, time_col), min_ticks, threshold)


def cooled_bursts(bursts: DataFrame, cooldown_ms: int = vol.BURST_COOLDOWN_MS) -> DataFrame:
    """At most one burst per symbol per cooldown, measured between window ends."""
    return cooldown(bursts, ["symbol"], F.col("window_end_ms") * 1000, [], ["window_start_ms"], cooldown_ms * 1000)


def burst_cooldown_batch(spark: SparkSession, root: str, cooldown_ms: int = vol.BURST_COOLDOWN_MS,
                         time_col: str = "event_time") -> DataFrame:
    """Bursts that survive the per-symbol cooldown."""
    return cooled_bursts(burst_candidates(spark, root, time_col=time_col), cooldown_ms).select(*BURST_COLUMNS)


def with_burst_text(bursts: DataFrame) -> DataFrame:
    return bursts.withColumn("text", burst_text(F.col("symbol"), F.col("std_dev"), F.col("price_count"),
                                                F.col("mean_price")))


def burst_messages(spark: SparkSession, root: str, cooldown_ms: int = vol.BURST_COOLDOWN_MS,
                   time_col: str = "event_time") -> DataFrame:
    """Emitted bursts with their four-line Markdown text."""
    return with_burst_text(burst_cooldown_batch(spark, root, cooldown_ms, time_col)).select(*BURST_COLUMNS, "text")


VALID_RULES_SQL = """
SELECT rule_idx, COALESCE(source, '*') AS source, symbol, field, operator, threshold, message
FROM alert_rules WHERE operator IN ('<', '>', '<=', '>=', '==')
"""


# ------------------------------------------------------------------ notification outbox


def alert_outbox_frame(price_alerts: DataFrame, bursts: DataFrame, chat_id: str | None) -> DataFrame | None:
    """Chat requests for every price alert and burst; None when there is no destination."""
    if not chat_id:
        return None
    return ob.outbox_rows(price_alerts, "price", ob.price_alert_id(), chat_id).unionByName(
        ob.outbox_rows(bursts, "burst", ob.burst_alert_id(), chat_id))


def run_alert_outbox(spark: SparkSession, root: str, out_root: str, chat_id: str | None) -> int:
    """Write the outbox for all alerts of the landed stream, once per alert.

    Rows are keyed by (kind, alert_id) and the table is partitioned by kind; a rerun
    replaces the partitions with identical rows. Without a destination nothing is written.
    """
    rows = alert_outbox_frame(price_alert_messages(spark, root), burst_messages(spark, root), chat_id)
    if rows is None:
        log.info("outbox: no chat destination, nothing written")
        return 0
    write_partitioned(rows.dropDuplicates(["kind", "alert_id"]), out_root, ["kind"], ["alert_id"],
                      spread_by=["alert_id"])
    return spark.read.parquet(out_root).count()


def alert_outbox(spark: SparkSession, root: str, chat_id: str = "market-alerts") -> DataFrame:
    """Notification requests for every emitted price alert and volatility burst."""
    out_root = new_run_folder(spark, "alert_outbox")
    if not run_alert_outbox(spark, root, out_root, chat_id):
        return spark.createDataFrame([], schemas.OUTBOX)
    return spark.read.schema(schemas.OUTBOX).parquet(out_root).select(*schemas.OUTBOX.fieldNames())


def dropped_rules(spark: SparkSession, root: str) -> DataFrame:
    """Alert rules refused at validation, with why: the operator is not one of the five."""
    return rl.dropped_rules(rules_table(spark, root)).select(
        F.col("rule_idx").cast("long"), "source", "symbol", "field", "operator", "threshold", "message",
        F.lit("invalid_operator").alias("reason"))


DROPPED_RULES_SQL = """
SELECT rule_idx, source, symbol, field, operator, threshold, message, 'invalid_operator' AS reason
FROM alert_rules WHERE operator IS NULL OR operator NOT IN ('<', '>', '<=', '>=', '==')
"""
