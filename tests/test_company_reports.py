"""Market and company reports on small series with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from marketframe.plans import company_jobs, history_jobs, market_jobs, screen_jobs, signal_jobs
from marketframe.sources.tables import read_table

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BARS = "symbol string, exchange string, asset_class string, time timestamp, close double"


def _bars(spark, **closes):
    rows = [(s, "x", "stock", START + dt.timedelta(days=i), c) for s, own in closes.items() for i, c in enumerate(own)]
    return spark.createDataFrame(rows, BARS)


def test_watchlist_report_agrees_with_its_parts(spark, small):
    """Each symbol shows what the single reports say of its newest bar and its sheet."""
    got = {r["symbol"]: r for r in company_jobs.watchlist_report(spark, small).collect()}
    listed = {r["symbol"] for r in read_table(spark, small, "watchlist").where("list_name = 'weekly'").collect()}
    assert got.keys() == listed
    newest = {}
    for r in history_jobs.multi_day_returns(spark, small).collect():
        order = (r["time"], r["exchange"], r["asset_class"])
        if r["symbol"] in listed and (r["symbol"] not in newest or order > newest[r["symbol"]][0]):
            newest[r["symbol"]] = order, r
    signals = {}
    for r in signal_jobs.technical_signals(spark, small).collect():
        signals.setdefault((r["symbol"], (r["time"], r["exchange"], r["asset_class"])), []).append(r["signal"])
    ratios = {r["symbol"]: r for r in screen_jobs.latest_metrics(spark, small).collect()}
    screens = {}
    for r in screen_jobs.screen_memberships(spark, small).collect():
        screens.setdefault(r["symbol"], []).append(r["screen"])
    for symbol, r in got.items():
        order, bar = newest.get(symbol, (None, None))
        for name in ("exchange", "close", "return_1", "return_5", "return_20"):
            assert r[name] == (bar[name] if bar else None)
        assert r["signals"] == sorted(signals.get((symbol, order), [])) and r["screens"] == sorted(screens.get(symbol, []))
        assert r["pe_ratio"] == (ratios[symbol]["pe_ratio"] if symbol in ratios else None)
    assert newest and len(newest) < len(listed)


def test_highs_lows_and_index(spark):
    """Missing closes are skipped, and a day without any return leaves the index as it is."""
    days = market_jobs.breadth(_bars(spark, A=[10.0, 11.0, None, 12.0, 9.0], B=[10.0, 10.0, 10.0, 10.0, 8.0])).orderBy("trade_date").collect()
    assert [(r["advancers"], r["decliners"], r["unchanged"]) for r in days] == [(0, 0, 0), (1, 0, 1), (0, 0, 1), (0, 0, 1), (0, 2, 0)]
    assert [(r["new_highs"], r["new_lows"]) for r in days] == [(0, 0), (1, 0), (0, 0), (1, 0), (0, 2)]
    assert [r["index_level"] for r in days] == pytest.approx([100, 105, 105, 105, 105 * (1 - 0.225)])


def test_drawdown_day_and_flat_market(spark):
    """The first of equal falls counts; a market that never moves gives no beta."""
    rows = {r["symbol"]: r for r in market_jobs.risk(_bars(spark, A=[10.0, 5.0, 10.0, 5.0], B=[7.0])).collect()}
    assert (rows["A"]["max_drawdown_pct"], rows["A"]["trough_date"], rows["A"]["var95_pct"]) == (50.0, dt.date(2024, 1, 2), -50.0)
    assert rows["A"]["beta"] == pytest.approx(1.0)
    assert (rows["B"]["return_count"], rows["B"]["volatility_pct"], rows["B"]["beta"]) == (0, None, None)
    flat = market_jobs.risk(_bars(spark, C=[3.0, 3.0, 3.0])).first()
    assert (flat["return_count"], flat["volatility_pct"], flat["beta"]) == (2, 0.0, None)


@pytest.mark.parametrize("slot_s", [300, 3600, 86400])
def test_prices_count_across_time_slots(spark, slot_s):
    """A price holds for exactly its time, also over the turn of an hour or a day."""
    midnight = START + dt.timedelta(days=1)
    ticks = [("P", "a", -200, 10.0), ("P", "a", -200, 8.0), ("P", "b", 100, 11.0), ("P", "b", 101, 12.0), ("P", "c", 9000, 1.0), ("Q", "a", 0, 5.0)]
    df = spark.createDataFrame([(s, e, midnight + dt.timedelta(seconds=t), p) for s, e, t, p in ticks], "symbol string, exchange string, time timestamp, price double")
    rows = market_jobs.spreads(df.union(df), slot_s=slot_s).collect()
    assert [tuple(r) for r in rows] == [("P", "a", "b", dt.date(2024, 1, 2), 1, pytest.approx(10), pytest.approx(10), pytest.approx(10))]


def test_ticks_are_moved_once(spark, small):
    """All steps up to the daily sums share one partitioning by symbol and slot."""
    plan = market_jobs.venue_spreads(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_year_without_a_later_close_has_no_return(spark):
    march = [dt.datetime(y, 3, d, tzinfo=dt.timezone.utc) for y, d in ((2021, 1), (2021, 31), (2022, 5), (2024, 5), (2025, 5))]
    rows = [("A", "x", "stock", t, c) for t, c in zip(march, [1.0, 10.0, 15.0, 4.0, 2.0])] + [("A", "y", "stock", march[1], 10.0), ("A", "y", "stock", march[2], 10.0)]
    got = {r["bought"]: (r["measured"], r["total"], r["up"]) for r in company_jobs.year_returns(spark.createDataFrame(rows, BARS)).collect()}
    assert got == {2021: (2, 50.0, 1), 2024: (1, -50.0, 0)}
