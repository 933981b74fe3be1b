"""Feed reports and technical signals against plain restatements."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

import brute_alerts as brute
from marketframe.plans import alert_jobs, feed_jobs, signal_jobs
from marketframe.sources import messages as msg
from marketframe.sources.tables import read_table
from marketframe.streaming import price_alerts as pa


def landed(spark, small):
    rows = read_table(spark, small, "tick_messages").select("msg_id", "arrived_at", "value", "topic").collect()
    return [(r["msg_id"], r["arrived_at"].astimezone(dt.timezone.utc), r["value"], r["topic"]) for r in rows]


def test_feed_health_equals_plain_count(spark, small):
    rows = landed(spark, small)
    good, _ = brute.decode([r[:3] for r in rows])
    delay = {e["msg_id"]: (e["arrived_at"] - e["event_time"]).total_seconds() for e in good}
    want, seen = {}, set()
    for i, at, value, topic in sorted(rows, key=lambda r: (r[1], r[0])):
        own = want.setdefault((topic, at.replace(minute=0, second=0, microsecond=0)), [0, 0, 0, []])
        own[0] += 1
        own[1] += i not in delay
        own[2] += (topic, value) in seen
        own[3] += [delay[i]] if i in delay else []
        seen.add((topic, value))
    got = {(r["topic"], r["hour"].astimezone(dt.timezone.utc)): tuple(r)[2:] for r in feed_jobs.feed_health(spark, small).collect()}
    assert got.keys() == want.keys()
    for key, (n, bad, again, delays) in want.items():
        delays.sort()
        marks = [delays[math.ceil(len(delays) * p / 100) - 1] for p in (50, 99, 100)] if delays else [None] * 3
        assert got[key][:3] == (n, bad, again) and got[key][3:] == pytest.approx(marks)
    assert sum(w[2] for w in want.values()) > 0


def test_prices_after_alerts(spark):
    """Ties, prices at the very end of the time, ticks of other symbols, and none at all."""
    rng = random.Random(1)
    start = dt.datetime(2025, 1, 1, 9, tzinfo=dt.timezone.utc)
    ticks = [(rng.choice("AB"), start + dt.timedelta(seconds=rng.randrange(0, 6000, 20)), i, float(i)) for i in range(250)]
    alerts = [(i, rng.choice("ABC"), start + dt.timedelta(seconds=rng.randrange(0, 6600, 20)), None) for i in range(80)]
    df = feed_jobs.last_price_within(
        spark.createDataFrame(alerts, "msg_id long, symbol string, event_time timestamp, price double"),
        spark.createDataFrame(ticks, "symbol string, event_time timestamp, msg_id long, price double"), 300, "later")
    got = {r["msg_id"]: r["later"] for r in df.collect()}
    for i, symbol, at, _ in alerts:
        near = [(t, n, p) for s, t, n, p in ticks if s == symbol and at < t <= at + dt.timedelta(seconds=300)]
        assert got[i] == (max(near)[2] if near else None)
    assert len(got) == len(alerts) and None in got.values()


def test_run_from_saved_cooldowns(spark, small, tmp_path):
    """Alerts on later messages are those of one run over everything."""
    hits = alert_jobs._hits(spark, small).drop("payload").persist()
    cut = hits.agg(F.percentile_approx(F.unix_micros("event_time"), 0.5)).first()[0]
    early = alert_jobs.cooled_hits(hits.where(F.unix_micros("event_time") <= cut).withColumn("payload", F.lit(1)))
    state = feed_jobs.cooldown_state(early, alert_jobs.burst_cooldown_batch(spark, small).limit(0))
    pa.resume_cooldowns(spark, state, str(tmp_path))
    later = msg.with_reason(alert_jobs.tick_messages(spark, small))
    candidates = pa.alert_candidates(later, alert_jobs.rl.valid_rules(alert_jobs.rules_table(spark, small))).where(F.col("t") > cut)
    pa.alert_ledger(spark, str(tmp_path)).take(candidates, 1)
    got = {(r["msg_id"], r["rule_idx"]) for r in pa.read_alerts(spark, str(tmp_path)).collect()}
    whole = alert_jobs.rule_cooldown_batch(spark, small).where(F.unix_micros("event_time") > cut)
    assert got == {(r["msg_id"], r["rule_idx"]) for r in whole.collect()} and got


def test_each_signal_kind(spark):
    """Every kind comes once at its crossing; equal values and missing ones give none."""
    columns = ["close", "sma50", "sma200", "macd", "macd_signal", "rsi14", "bb_upper", "bb_lower"]
    flat = [10.0, 5.0, 5.0, 1.0, 1.0, 50.0, 12.0, 8.0]
    steps = [
        (flat, set()), ([10.0, 5.0 + 1e-10, 5.0, 1.0, 1.0, 70.0, 12.0, 8.0], set()),
        ([13.0, 6.0, 5.0, 2.0, 1.0, 71.0, 12.0, 8.0], {"golden_cross", "macd_up", "overbought", "breakout_up"}),
        ([13.0, 6.0, 5.0, 2.0, 1.0, 75.0, 12.0, 8.0], set()),
        ([7.0, 4.0, 5.0, 0.0, 1.0, 29.0, 12.0, 8.0], {"death_cross", "macd_down", "oversold", "breakout_down"}),
        ([None] * 8, set()), ([13.0, 6.0, 5.0, 2.0, 1.0, 71.0, 12.0, 8.0], set()),
    ]
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("A", "x", "stock", start + dt.timedelta(days=i), *values) for i, (values, _) in enumerate(steps)]
    df = spark.createDataFrame(rows, "symbol string, exchange string, asset_class string, time timestamp, " + ", ".join(f"{c} double" for c in columns))
    signalled = signal_jobs.with_signals(df)
    assert [set(r["signals"]) for r in signalled.orderBy("time").collect()] == [names for _, names in steps]
    record = {r["signal"]: r for r in signal_jobs.track_record(signalled, 2).collect()}
    assert (record["any_bar"]["occurrences"], record["any_bar"]["measured"]) == (7, 4)  # the last two bars end early, and one close is missing
    assert record["golden_cross"]["mean_return_pct"] == pytest.approx((7 - 13) / 13 * 100) and record["golden_cross"]["share_up"] == 0
    assert record["death_cross"]["measured"] == 1
