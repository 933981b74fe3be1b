"""Notification outbox: one chat request per alert, written once per alert.

Instead of calling a chat service per message from inside the job, alerts become rows
``{chat_id, text, parse_mode}`` in an outbox table that a delivery process drains. Rows
are keyed by (kind, alert_id). Streaming batches write under their batch number, so a
retried batch replaces its own files and every alert lands exactly once. If a late message
changes what was sent, the outbox gets another row for the alert: with a new text, or with
``action`` "withdraw".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARSE_MODE = "Markdown"
OUTBOX_COLUMNS = ["kind", "alert_id", "chat_id", "text", "parse_mode", "request"]
_LOGGED = "alert_id string, chat_id string, text string, parse_mode string, request string, action string, kind string, batch long"


def outbox_rows(alerts: DataFrame, kind: str, alert_id: Column, chat_id: str) -> DataFrame:
    """Chat requests for ``alerts`` (which carry a ``text`` column)."""
    return alerts.select(
        F.lit(kind).alias("kind"), alert_id.alias("alert_id"), F.lit(chat_id).alias("chat_id"),
        F.col("text"), F.lit(PARSE_MODE).alias("parse_mode"),
    ).withColumn("request", F.to_json(F.struct("chat_id", "text", "parse_mode")))


def price_alert_id() -> Column:
    return F.concat_ws(":", F.col("msg_id").cast("string"), F.col("rule_idx").cast("string"))


def burst_alert_id() -> Column:
    return F.concat_ws(":", F.col("symbol"), F.col("window_start_ms").cast("string"))


def write_changes(changes: DataFrame, root: str, kind: str, alert_id: Column, chat_id: str, batch: int) -> None:
    """Write one batch's changed alerts (``text``, and ``valid`` unless withdrawn); a retry overwrites its own folder."""
    rows = [
        outbox_rows(changes.where(F.col("valid") == sent), kind, alert_id, chat_id).withColumn("action", F.lit(action))
        for sent, action in ((True, "send"), (False, "withdraw"))
    ]
    rows[0].union(rows[1]).drop("kind").write.mode("overwrite").parquet(f"{root}/kind={kind}/batch={batch}")


def read_outbox(spark: SparkSession, root: str) -> DataFrame:
    """The request of every alert that stands."""
    rows = spark.read.schema(_LOGGED).parquet(root)
    newest = rows.groupBy("kind", "alert_id").agg(F.max_by(F.struct("chat_id", "text", "parse_mode", "request", "action"), "batch").alias("r"))
    return newest.where("r.action = 'send'").select("kind", "alert_id", "r.*").select(*OUTBOX_COLUMNS)
