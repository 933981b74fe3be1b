"""Sliding-window volatility: statistics, gate, records and the burst message."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketframe.functions.text import burst_text
from marketframe.operators import volatility as vol

T0 = dt.datetime(2025, 12, 29, 0, 0, 0)


def ticks(spark, prices, symbol="S", step_s=1):
    rows = [(symbol, T0 + dt.timedelta(seconds=i * step_s), None if p is None else float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "symbol string, event_time timestamp, price double")


def test_population_std_dev(spark):
    stats = vol.window_stats(ticks(spark, [11, 13, 17, 19]), size_s=300, slide_s=300).collect()
    assert len(stats) == 1 and stats[0].std_dev == pytest.approx(10 ** 0.5) and stats[0].price_count == 4
    one = vol.window_stats(ticks(spark, [5.0]), size_s=300, slide_s=300).first()
    assert one.std_dev == 0.0
    two = vol.window_stats(ticks(spark, [3.5, 4.0]), size_s=300, slide_s=300).first()
    assert two.std_dev == pytest.approx(0.25)


def test_sliding_windows_cover_each_tick(spark):
    stats = vol.window_stats(ticks(spark, [1.0, None, 3.0]), size_s=300, slide_s=60).collect()
    assert len(stats) == 5
    assert all(r.window_start.timestamp() % 60 == 0 for r in stats)
    assert sum(r.price_count for r in stats) == 10


def test_gate_and_records(spark):
    df = ticks(spark, [1, 2, 1, 2, 1, 2], step_s=1).unionByName(ticks(spark, [1, 1, 1, 1, 1], symbol="Q"))
    rec = vol.burst_records(vol.window_stats(df, size_s=300, slide_s=300)).collect()
    assert [r.symbol for r in rec] == ["S"]
    assert rec[0].std_dev == 0.5 and rec[0].window_end_ms - rec[0].window_start_ms == 300_000


def test_burst_message(spark):
    df = spark.createDataFrame([("KVX/USDQ", 0.30625, 17, 41.5)], "s string, d double, n long, m double")
    text = df.select(burst_text(F.col("s"), F.col("d"), F.col("n"), F.col("m")).alias("t")).first().t
    assert text == "⚡ *Volatility Burst*\n*Symbol:* `KVX/USDQ`\n*Std Dev:* `0.3063` | *Ticks:* `17`\n*Mean Price:* `41.5000`"
