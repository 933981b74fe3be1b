"""Percent change and the three daily rankings."""

from __future__ import annotations

import pytest

from marketframe.operators import digest as dg


def bars(spark, rows):
    return spark.createDataFrame(
        [(s, "E", "stock", o, c, v, "2025", "03", "07") for s, o, c, v in rows],
        "symbol string, exchange string, asset_class string, open double, close double, volume long, "
        "year string, month string, day string")


def test_change_needs_both_prices_and_an_open(spark):
    """Every pair of prices out of null, zero and others, against the definition."""
    prices = [None, 0.0, 0.5, 3.0, 1e9]
    pairs = {f"{i}-{j}": (o, c) for i, o in enumerate(prices) for j, c in enumerate(prices)}
    got = {r.symbol: r.pct_change for r in dg.with_pct_change(bars(spark, [(s, o, c, 1) for s, (o, c) in pairs.items()])).collect()}
    for symbol, (o, c) in pairs.items():
        assert got[symbol] == (None if not o or c is None else pytest.approx((c - o) / o * 100))


def test_top_n_and_ties(spark):
    df = bars(spark, [(f"S{i:02d}", 100.0, 100.0 + i, i) for i in range(20)] + [("AA", 100.0, 119.0, 0)])
    g = dg.top_gainers(df, 10).orderBy("rank").collect()
    assert [r.rank for r in g] == list(range(1, 11))
    assert [r.symbol for r in g[:2]] == ["AA", "S19"]
    assert all(r.category == "gainer" for r in g)
    losers = dg.top_losers(bars(spark, [(f"L{i}", 100.0, 90.0 + i, 1) for i in range(20)]), 5).orderBy("rank").collect()
    assert [r.pct_change for r in losers][0] == pytest.approx(-10) and len(losers) == 5


def test_flat_bar_ranks_only_by_volume(spark):
    df = bars(spark, [("FLAT", 10.0, 10.0, 1000), ("UP", 10.0, 11.0, 1)])
    d = dg.digest(df, 10).collect()
    assert {(r.category, r.symbol) for r in d} == {("gainer", "UP"), ("volume", "FLAT"), ("volume", "UP")}
