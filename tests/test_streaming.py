"""Streaming jobs on small landed files: the same results as the batch jobs, however late messages come."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import volatility as vol
from marketframe.plans import alert_jobs
from marketframe.sources import messages as msg
from marketframe.sources.sinks import new_run_folder
from marketframe.streaming import candles, handover, outbox
from marketframe.streaming import price_alerts as pa
from marketframe.streaming import volatility_bursts as vb
from oracle import assert_same

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 12, 29, 9, 0, tzinfo=UTC)
RULES = [(0, "stock", "*", "pct_change", ">=", 3.0, "up"), (1, None, "*", "price", "==", 0.0, "zero"),
         (2, "stock", "*", "pct_change", "!=", 1.0, "bad")]


def _msg(i, sec, symbol, price, pct, arrive_sec=None):
    # made-up price snapshots for the test
    ts = (T0 + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    value = json.dumps({"event_type": "price.snapshot", "symbol": symbol, "source": "vnstock.X", "timestamp": ts,
                        "payload": {"price": price, "pct_change": pct, "volume": i if i % 3 else None}})
    arrived = T0 + dt.timedelta(seconds=sec if arrive_sec is None else arrive_sec)
    return (i, "quotes.stock", 0, i, arrived, value)


def _feed(seed: int, n: int = 150) -> list[tuple]:
    """Messages in landing order; a few come minutes to two days late."""
    rng, out = random.Random(seed), []
    for i in range(n):
        sec, late = i * 25, rng.choice([0] * 8 + [400, 3000, 2 * 86400])
        out.append(_msg(i, sec, rng.choice(["AAA", "BBB", "a b"]), rng.choice([0.0, 10.0, 11.5, 12.25]), 2.0 + rng.randrange(4), sec + late))
    out.append((n, "quotes.stock", 0, n, T0, "{not json"))
    return sorted(out, key=lambda m: (m[4], m[0]))


def _land(spark, folder, batches, first=0):
    for n, rows in enumerate(batches, first):
        spark.createDataFrame(rows, schemas.TICK_MESSAGES).coalesce(1).write.parquet(f"{folder}/part={n:03d}")


def _stream(spark, folder):
    return (spark.readStream.schema(schemas.TICK_MESSAGES).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", "1").parquet(folder))


def _rules(spark):
    return spark.createDataFrame(RULES, "rule_idx long, source string, symbol string, field string, operator string, "
                                        "threshold double, message string")


def _batch_alerts(spark, rows, time_col="event_time"):
    decoded = msg.envelopes(spark.createDataFrame(rows, schemas.TICK_MESSAGES))
    hits = alert_jobs.hits_frame(msg.flatten_ticks(decoded, keep_payload=True), _rules(spark))
    return alert_jobs.with_alert_text(alert_jobs.cooled_hits(hits, time_col=time_col)).select("msg_id", "rule_idx", "symbol", time_col, "text")


def _batch_bursts(spark, rows, time_col="event_time"):
    ticks = msg.flatten_ticks(msg.envelopes(spark.createDataFrame(rows, schemas.TICK_MESSAGES)))
    return alert_jobs.with_burst_text(alert_jobs.cooled_bursts(vol.burst_records(vol.window_stats(ticks, time_col))))


def test_late_messages_correct_price_alerts(spark):
    """Some messages land two days late, and the job is stopped and restarted on the way."""
    base, rows = new_run_folder(spark, "stream_test"), _feed(1)
    _land(spark, f"{base}/src", [rows[:60], rows[60:110]])
    for more in (None, [rows[110:130], rows[130:]]):
        if more:
            _land(spark, f"{base}/src", more, first=2)
        for q in pa.run_price_alerts(spark, _stream(spark, f"{base}/src"), _rules(spark), f"{base}/out", f"{base}/ck", chat_id="c"):
            q.awaitTermination()
    got = pa.read_alerts(spark, f"{base}/out")
    assert_same(got, _batch_alerts(spark, rows))
    assert spark.read.parquet(f"{base}/out/quarantine").count() == 1
    requests = outbox.read_outbox(spark, f"{base}/out/outbox")
    assert_same(requests.select("alert_id", "text"), got.select(outbox.price_alert_id().alias("alert_id"), "text"))
    log = spark.read.parquet(f"{base}/out/outbox")
    assert log.where("action = 'withdraw'").count() > 0
    assert log.groupBy("alert_id", "batch").count().where("count > 1").isEmpty()


def test_alert_goes_out_with_its_message(spark):
    """No later message is needed to bring it out."""
    base = new_run_folder(spark, "prompt_test")
    _land(spark, f"{base}/src", [[_msg(1, 0, "AAA", 10.0, 5.0)]])
    query, = pa.run_price_alerts(spark, _stream(spark, f"{base}/src"), _rules(spark), f"{base}/out", f"{base}/ck", available_now=False)
    query.processAllAvailable()
    assert [r["msg_id"] for r in pa.read_alerts(spark, f"{base}/out").collect()] == [1]
    query.stop()


def test_printed_alerts(spark, capsys):
    base = new_run_folder(spark, "console_test")
    changes = spark.createDataFrame([("new text", True), ("old text", False)], "text string, valid boolean")
    pa.publish(changes, base, "price", F.lit("x"), None, True, 1)
    assert capsys.readouterr().out == "new text\n"


@pytest.mark.parametrize("time_col", ["event_time", "arrived_at"])
def test_late_ticks_correct_bursts(spark, time_col):
    base, rows = new_run_folder(spark, "burst_stream_test"), _feed(2)
    _land(spark, f"{base}/src", [rows[:70], rows[70:120]])
    for more in (None, [rows[120:]]):
        if more:
            _land(spark, f"{base}/src", more, first=2)
        vb.run_volatility_bursts(spark, _stream(spark, f"{base}/src"), f"{base}/out", f"{base}/ck", chat_id="c", time_col=time_col)
    got = vb.read_bursts(spark, f"{base}/out").drop("alert_ts_ms")
    want = _batch_bursts(spark, rows, time_col)
    assert got.count() > 3
    assert_same(got, want.select(*got.columns))
    assert outbox.read_outbox(spark, f"{base}/out/outbox").count() == got.count()


def test_handover_has_no_seam(spark):
    """Wherever the cut is, the alerts are those of one run over everything."""
    rows = _feed(3, 90)
    want = {("price", f"{r['msg_id']}:{r['rule_idx']}", r["text"]) for r in _batch_alerts(spark, rows, "arrived_at").collect()}
    want |= {("burst", f"{r['symbol']}:{r['window_start_ms']}", r["text"]) for r in _batch_bursts(spark, rows, "arrived_at").collect()}
    for at in (rows[20][4], rows[60][4]):
        base = new_run_folder(spark, "handover_test")
        past, live = [r for r in rows if r[4] < at], [r for r in rows if r[4] >= at]
        _land(spark, f"{base}/src", [live[:15], live[15:]])
        handover.run_handover(spark, spark.createDataFrame(past, schemas.TICK_MESSAGES), _stream(spark, f"{base}/src"), _rules(spark),
                              f"{base}/out", f"{base}/ck", at, "c")
        got = handover.read_handover(spark, f"{base}/out", at).collect()
        assert len(got) == len(want) and {(r["kind"], r["alert_id"], r["text"]) for r in got} == want
        assert {r["phase"] for r in got} == {"backfill", "live"}
        assert all((r["phase"] == "backfill") == (r["alert_at"] < at if r["kind"] == "price" else r["alert_at"] <= at)
                   for r in (dict(r.asDict(), alert_at=r["alert_at"].astimezone(UTC)) for r in got))


def test_late_ticks_correct_candles(spark):
    base, rows = new_run_folder(spark, "candle_test"), _feed(4)
    _land(spark, f"{base}/src", [rows[:70], rows[70:120]])
    for more in (None, [rows[120:]]):
        if more:
            _land(spark, f"{base}/src", more, first=2)
        candles.run_candles(spark, _stream(spark, f"{base}/src"), f"{base}/out", f"{base}/ck").awaitTermination()
    ticks: dict[tuple, list] = {}
    for i, *_, value in rows[:]:
        if value.startswith("{not"):
            continue
        e = json.loads(value)
        at = dt.datetime.fromisoformat(e["timestamp"]).timestamp()
        for size in (60, 300, 3600):
            ticks.setdefault((e["symbol"], size, int(at // size * size)), []).append((at, e["payload"]["price"], e["payload"]["volume"]))
    got = {(r["symbol"], r["interval_s"], int(r["candle_start"].timestamp())): tuple(r)[3:] for r in candles.read_candles(spark, f"{base}/out").collect()}
    assert got.keys() == ticks.keys()
    for key, own in ticks.items():
        prices, volumes = [(a, p) for a, p, _ in own], [v for *_, v in own if v is not None]
        assert got[key] == (min(prices)[1], max(p for _, p in prices), min(p for _, p in prices), max(prices)[1],
                            float(sum(volumes)) if volumes else None, len(own))
