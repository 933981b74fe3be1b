"""From a backfill to live alerts without a seam.

Messages that landed before a cut are handled in one batch; the live jobs start from the
cooldowns and open windows that it leaves. Alerts are timed by landing, so one that the
backfill sent holds back live ones as if a single job had run all the time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.streaming import outbox as ob
from marketframe.streaming import price_alerts as pa
from marketframe.streaming import volatility_bursts as vb


def run_handover(spark: SparkSession, past: DataFrame, live: DataFrame, rules: DataFrame, out_root: str, checkpoint_root: str,
                 cut: dt.datetime, chat_id: str, available_now: bool = True) -> list:
    """Run both alert jobs over the ``past`` (all messages that landed before ``cut``), then over the ``live`` stream."""
    clock = {"time_col": "arrived_at", "chat_id": chat_id, "available_now": available_now, "past": past}
    queries = pa.run_price_alerts(spark, live, rules, out_root, checkpoint_root, **clock)
    queries += vb.run_volatility_bursts(spark, live, out_root, checkpoint_root, past_until=cut, **clock)
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def read_handover(spark: SparkSession, out_root: str, cut: dt.datetime) -> DataFrame:
    """Every alert in the outbox with its time (landing, or the window's end), and whether the backfill or the live job sent it."""
    price, burst = pa.alert_ledger(spark, out_root).current(), vb.burst_ledger(spark, out_root).current()
    at, cut_at = F.timestamp_micros("t"), F.lit(cut)
    alerts = price.select(F.lit("price").alias("kind"), ob.price_alert_id().alias("alert_id"), at.alias("alert_at"), (at < cut_at).alias("past")).union(
        burst.select(F.lit("burst"), ob.burst_alert_id(), at, at <= cut_at),
    )
    return ob.read_outbox(spark, f"{out_root}/outbox").join(alerts, ["kind", "alert_id"]).select(
        "kind", "alert_id", "text", "alert_at", F.when(F.col("past"), "backfill").otherwise("live").alias("phase"),
    )
