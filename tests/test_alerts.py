"""Envelope decoding, rule validation and matching, cooldown, message text."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import brute_alerts as brute
from marketframe.functions.text import fixed_decimals
from marketframe.operators import rules as rl
from marketframe.operators.cooldown import cooldown, fold_emitted
from marketframe.plans import alert_jobs
from marketframe.sources import messages as msg

UTC = dt.timezone.utc
RULE_SCHEMA = "rule_idx long, source string, symbol string, field string, operator string, threshold double, message string"


def messages(spark, values):
    rows = [(i, dt.datetime(2025, 12, 29, tzinfo=UTC), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id long, arrived_at timestamp, value string")


def env(symbol="HQX", source="vnstock.FEED", ts="2025-12-29T01:02:03.5+00:00", payload=None, event_type="price.snapshot"):
    d = {"event_type": event_type, "symbol": symbol, "source": source, "timestamp": ts}
    if payload is not None:
        d["payload"] = payload
    return json.dumps(d)


def test_quarantine_reasons(spark):
    # made-up messages covering each failure
    vals = ['{"event_type":', "[1, 2]", "", "null", env(symbol=None), env(symbol=""),
            json.dumps({"event_type": "price.snapshot", "timestamp": "2025-12-29T00:00:00Z"}),
            env(ts="n/a"), env(ts="2025-12-29"), env()]
    got = {r.msg_id: r.reason for r in msg.quarantine(messages(spark, vals)).collect()}
    assert got == {0: "bad_json", 1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "no_symbol", 5: "no_symbol",
                   6: "no_symbol", 7: "bad_timestamp", 8: "bad_timestamp"}


def test_envelope_fields(spark):
    vals = [env(payload={"price": "25.5", "pct_change": None, "n": {"a": 1}, "v": "x"}),
            '{"event_type":"price.snapshot","symbol":"A","timestamp":"2025-12-29 02:52:37","payload":{"price":NaN}}',
            env(ts="2025-12-29T09:01:45.880Z", payload=5),
            env(ts="2025-12-29T05:30:00+05:30")]
    rows = {r.msg_id: r for r in msg.envelopes(messages(spark, vals)).collect()}
    assert rows[0].payload == {"price": 25.5, "pct_change": None, "n": None, "v": None}
    assert rows[1].source == "" and rows[1].payload == {"price": None}
    assert rows[1].event_time == dt.datetime(2025, 12, 29, 2, 52, 37)
    assert rows[2].payload == {} and rows[2].event_time == dt.datetime(2025, 12, 29, 9, 1, 45, 880000)
    assert rows[3].event_time == dt.datetime(2025, 12, 29, 0, 0)


def test_only_one_whole_object_is_a_message(spark):
    """Made-up messages, damaged on purpose."""
    good = env(payload={"price": 5})
    vals = [good, good + " trailing", good + good, f"{good},{good}", f"[{good}]", good.replace('"', "'"), good[:-3], "7", "", " ", None, f" {good}\n"]
    got = {r.msg_id: r.reason for r in msg.quarantine(messages(spark, vals)).collect()}
    assert got == {i: "bad_json" for i in range(1, 11)}


def test_text_that_spells_an_object_is_no_payload(spark):
    """Made-up payloads: a string holding JSON, and an object with escaped text."""
    vals = [env(payload='{"price": 5}'), env(payload={"price": 6, "note": 'say "so"'})]
    rows = msg.envelopes(messages(spark, vals)).orderBy("msg_id").collect()
    assert [r.payload for r in rows] == [{}, {"price": 6.0, "note": None}]


def test_asset_class_is_case_sensitive(spark):
    df = spark.createDataFrame([("vnstock.FEED",), ("ccxt.binance",), ("Vnstock.kbx",), ("feed",)], "source string")
    got = [r.c for r in df.select(msg.asset_class_of(F.col("source")).alias("c")).collect()]
    assert got == ["stock", "crypto", "unknown", "unknown"]


def rules(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], RULE_SCHEMA)


def test_rule_validation(spark):
    ops = ["<", ">", "<=", ">=", "==", "!=", "=>", " <="]
    r = rules(spark, [(None, "*", "price", op, 1.0, None) for op in ops])
    valid = rl.valid_rules(r).collect()
    assert [x.operator for x in valid] == ops[:5] and all(x.source == "*" for x in valid)
    assert rl.dropped_rules(r).count() == 3


@pytest.mark.parametrize("broadcast", [True, False])
def test_rule_matching(spark, broadcast):
    rs = rules(spark, [
        ("stock", "HQX", "price", ">=", 41.5, "hi"), ("stock", "*", "pct_change", "<=", -3.0, None),
        ("crypto", "*", "pct_change", ">=", 5.0, None), ("*", "*", "price", "==", 0.0, "zero"),
        ("*", "*", "missing", ">", 0.0, None), ("stock", "HQX", "pct_change", "<", -3.0, None),
    ])
    vals = [env(payload={"price": 43.25, "pct_change": -3.0}), env(payload={"price": 40.75}),
            env(symbol="MRN", payload={"price": 43.25}), env(source="ccxt.binance", symbol="BTC/USDT", payload={"pct_change": 6}),
            env(symbol="Z", source="feed", payload={"price": 0}), env(payload={"price": float("nan")}),
            env(symbol="*", payload={"price": 0})]
    ticks = msg.flatten_ticks(msg.envelopes(messages(spark, vals)), keep_payload=True)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold if broadcast else "-1")
    try:
        got = sorted((r.msg_id, r.rule_idx) for r in rl.match_rules(ticks, rl.valid_rules(rs)).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == [(0, 0), (0, 1), (3, 2), (4, 3), (6, 3)]


def test_fold_emitted_gaps():
    times = [0, 200, 299, 300, 599, 601, 900, 901]
    keep = fold_emitted(np.array(times), 300)
    assert [t for t, k in zip(times, keep) if k] == [0, 300, 601, 901]


def test_cooldown_per_key_and_ties(spark):
    rows = [("A", t, i, i) for i, t in enumerate([0, 200, 300, 300, 599, 601])] + [("B", 100, 9, 9)]
    df = spark.createDataFrame(rows, "k string, t long, o long, id long")
    got = sorted((r.k, r.t, r.id) for r in cooldown(df, ["k"], F.col("t"), ["o"], ["id"], 300).collect())
    assert got == [("A", 0, 0), ("A", 300, 2), ("A", 601, 5), ("B", 100, 9)]
    assert cooldown(df, ["k"], F.col("t"), ["o"], ["id"], 0).count() == len(rows)


def test_fixed_decimals_round_half_up(spark):
    df = spark.createDataFrame([(2.675,), (-0.001,), (0.0,), (1234.5,), (-2.005,)], "x double")
    got = [(r.a, r.b) for r in df.select(fixed_decimals(F.col("x"), 2).alias("a"),
                                         fixed_decimals(F.col("x"), 2, True).alias("b")).collect()]
    assert got == [("2.68", "+2.68"), ("0.00", "+0.00"), ("0.00", "+0.00"), ("1234.50", "+1234.50"), ("-2.01", "-2.01")]


def _load(root):
    con = duckdb.connect()
    rows = con.sql(f"select msg_id, arrived_at, value from '{root}/tick_messages.parquet'").fetchall()
    rs = [dict(zip(["rule_idx", "source", "symbol", "field", "operator", "threshold", "message"], r)) for r in con.sql(
        f"select rule_idx, source, symbol, field, operator, threshold, message from '{root}/alert_rules.parquet'").fetchall()]
    return rows, rs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alert_pipeline_matches_row_by_row_statement(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows, rs = _load(root)
    good, bad = brute.decode(rows)
    q = alert_jobs.envelope_quarantine(spark, root).collect()
    assert sorted((r.msg_id, r.reason) for r in q) == sorted((m, why) for m, why, _ in bad)
    assert alert_jobs.parse_envelopes(spark, root).count() == len(good)
    hits = brute.hits(good, rs)
    got = alert_jobs.rule_hits(spark, root).collect()
    assert sorted((r.msg_id, r.rule_idx) for r in got) == sorted((h["msg_id"], h["rule_idx"]) for h in hits)
    emitted = brute.cooldown(hits, lambda h: (h["symbol"], h["field"], h["operator"], h["threshold"]),
                             lambda h: brute.micros(h["event_time"]), lambda h: (h["rule_idx"], h["msg_id"]), 300_000_000)
    texts = {(r.msg_id, r.rule_idx): r.text for r in alert_jobs.price_alert_messages(spark, root).collect()}
    assert set(texts) == {(h["msg_id"], h["rule_idx"]) for h in emitted}
    for h in emitted:
        p, c = h["payload"].get("price"), h["payload"].get("pct_change")
        want = "\n".join(["🚨 *Price Alert*", f"*Symbol:* `{h['symbol']}` | *Time:* `{h['ts_text'][:19]}`",
                          f"*Signal:* {h['message'] or ''}",
                          f"*Price:* `{brute.fixed(p or 0.0, 2)}` | *Change:* `{brute.fixed(c or 0.0, 2, True)}%`"])
        assert texts[(h["msg_id"], h["rule_idx"])] == want
    counts = {r.rule_idx: (r.hits, r.emitted) for r in alert_jobs.rule_hit_counts(spark, root).collect()}
    for r in rs:
        if r["operator"] in brute.OPS:
            n = sum(1 for h in hits if h["rule_idx"] == r["rule_idx"])
            e = sum(1 for h in emitted if h["rule_idx"] == r["rule_idx"])
            assert counts[r["rule_idx"]] == (n, e)


def test_outbox_requests(spark, small):
    out = alert_jobs.alert_outbox(spark, small, chat_id="desk")
    rows = out.collect()
    assert {r.kind for r in rows} <= {"price", "burst"}
    assert len({(r.kind, r.alert_id) for r in rows}) == len(rows)
    for r in rows[:20]:
        assert json.loads(r.request) == {"chat_id": "desk", "text": r.text, "parse_mode": "Markdown"}


@pytest.mark.parametrize("chunk_buckets", [2, 3, 7, 1024])
def test_chunked_cooldown_equals_sequential_fold(spark, chunk_buckets):
    import numpy as np

    rng = np.random.default_rng(chunk_buckets)
    rows, expected = [], set()
    for key, (n, span) in enumerate([(400, 4000), (300, 900), (50, 100000), (1, 10)]):
        times = np.sort(rng.integers(0, span, n))
        # dense bursts, exact repeats and gaps of exactly the cooldown
        times = np.sort(np.concatenate([times, times[: n // 10], times[: n // 20] + 30]))
        for i, t in enumerate(times.tolist()):
            rows.append((f"k{key}", int(t), i))
        uniq = sorted(set(times.tolist()))
        keep = fold_emitted(np.array(uniq), 30)
        for t, k in zip(uniq, keep):
            if k:
                first = min(i for i, x in enumerate(times.tolist()) if x == t)
                expected.add((f"k{key}", t, first))
    df = spark.createDataFrame(rows, "k string, t long, id long")
    got = {(r.k, r.t, r.id) for r in cooldown(df, ["k"], F.col("t"), ["id"], ["id"], 30, chunk_buckets).collect()}
    assert got == expected


def test_outbox_needs_a_destination(spark, small):
    assert alert_jobs.alert_outbox(spark, small, chat_id=None).count() == 0
    assert alert_jobs.alert_outbox_frame(spark.range(0), spark.range(0), None) is None


def test_chunk_summary_maps_every_incoming_state():
    import numpy as np

    from marketframe.operators.cooldown import chunk_summary, entry_class

    rng = np.random.default_rng(7)
    for _ in range(500):
        times = np.unique(rng.integers(0, 200, rng.integers(1, 60)))
        bounds, outs = chunk_summary(times, 0, 30)
        assert len(bounds) == len(outs) - 1
        for e in [None, *range(-35, 0)]:
            emitted = times[fold_emitted(times, 30, e)]
            assert outs[entry_class(bounds, e)] == (int(emitted[-1]) if len(emitted) else None)


def test_decimal_text(spark):
    """Values just below a tie, on a tie, below zero, very large and not finite."""
    values = [0.00499999999999999, 2.675, -0.001, 1e30, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [tuple(r) for r in df.select(fixed_decimals(F.col("x"), 2), fixed_decimals(F.col("x"), 2, signed=True)).collect()]
    large = "1" + "0" * 30 + ".00"
    assert got == [("0.00", "+0.00"), ("2.68", "+2.68"), ("0.00", "+0.00"), (large, "+" + large)] + [(None, None)] * 3
