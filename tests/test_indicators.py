"""Indicators on hand-made close series with exact expected values, and resumed runs."""

from __future__ import annotations

import datetime as dt

import pytest

from marketframe.operators import indicators as ind

DAY0 = dt.datetime(2025, 1, 1)


def series(spark, closes, symbol="S", exchange="E"):
    rows = [(symbol, exchange, "stock", DAY0 + dt.timedelta(days=i), c, c, c, c, 1) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, exchange string, asset_class string, time timestamp, "
                                       "open double, high double, low double, close double, volume long")


def by_n(df):
    return [r.asDict() for r in df.orderBy("time").collect()]


def test_rising_series_last_row(spark):
    rows = by_n(ind.indicators(series(spark, [100 + 0.5 * i for i in range(60)])))
    last = rows[-1]
    assert last["sma20"] == pytest.approx(124.75)
    assert last["sma50"] == pytest.approx(117.25)
    assert last["sma200"] is None
    assert (last["bb_upper"] - last["bb_mid"]) / 2 == pytest.approx(2.883140649, abs=1e-9)
    assert last["rsi14"] == 100.0
    assert last["bb_lower"] < last["bb_mid"] < last["bb_upper"]


def test_warmup_masks(spark):
    rows = by_n(ind.indicators(series(spark, [100.0] * 19)))
    assert all(r["sma20"] is None and r["bb_mid"] is None for r in rows)
    rows = by_n(ind.indicators(series(spark, [100.0] * 20)))
    assert rows[-1]["rsi14"] == 100.0
    assert rows[-1]["bb_mid"] == rows[-1]["bb_upper"] == rows[-1]["bb_lower"] == 100.0
    assert rows[12]["rsi14"] is None and rows[13]["rsi14"] == 100.0


def test_macd_values(spark):
    rows = by_n(ind.indicators(series(spark, [100.0 + i for i in range(40)])))
    assert rows[24]["macd"] is None
    assert rows[25]["macd"] == pytest.approx(5.259225480, abs=1e-9)
    assert rows[25]["macd_signal"] == pytest.approx(4.592308540, abs=1e-9)
    assert rows[39]["macd"] == pytest.approx(6.386727318, abs=1e-9)
    assert rows[39]["macd_signal"] == pytest.approx(6.114555741, abs=1e-9)
    for r in rows[25:]:
        assert r["macd_hist"] == pytest.approx(r["macd"] - r["macd_signal"])


def test_rsi_with_simple_means(spark):
    closes = [100 + 0.5 * i + 2 * (i % 2) for i in range(16)]
    rows = by_n(ind.indicators(series(spark, closes)))
    assert rows[12]["rsi14"] is None
    assert rows[13]["rsi14"] == pytest.approx(66.037735849, abs=1e-9)
    assert rows[14]["rsi14"] == pytest.approx(62.5, abs=1e-9)


def test_ema_skips_null_closes(spark):
    df = series(spark, [10.0, None, 20.0, None])
    rows = by_n(ind.ema(df, ["symbol"], span=3))
    a = 0.5
    assert [r["ema"] for r in rows] == [10.0, 10.0, 10.0 + a * 10.0, 15.0]
    df = series(spark, [None, 4.0])
    assert [r["ema"] for r in by_n(ind.ema(df, ["symbol"], span=3))] == [None, 4.0]


def test_exchanges_interleave_unless_keyed(spark):
    a = series(spark, [1.0, 2.0, 3.0], exchange="A")
    b = series(spark, [10.0, 20.0, 30.0], exchange="B")
    both = a.unionByName(b)
    mixed = ind.with_position(both, ["symbol"]).orderBy("time", "exchange").collect()
    assert [r.n for r in mixed] == [1, 2, 3, 4, 5, 6]
    split = ind.with_position(both, ["symbol", "exchange"]).collect()
    assert sorted(r.n for r in split) == [1, 1, 2, 2, 3, 3]


def test_resumed_series_equals_full(spark):
    from marketframe.plans import technical_jobs as tj
    from marketframe.sources.history import HistoryStore
    from marketframe.sources.sinks import new_run_folder

    closes = [100 + ((i * 37) % 11) - 0.3 * i for i in range(260)]
    bars = series(spark, closes).unionByName(series(spark, closes[:30], symbol="T"))
    folder = new_run_folder(spark, "test_resume")
    store = HistoryStore(spark, f"{folder}/history")
    cut, day = (DAY0 + dt.timedelta(days=240)).date(), (DAY0 + dt.timedelta(days=259)).date()
    full = tj.run_technical_snapshot(spark, bars, day, f"{folder}/full").orderBy("symbol").collect()
    tj.run_technical_snapshot(spark, bars, cut, f"{folder}/snap", store)
    inc = tj.run_technical_incremental(spark, bars, day, f"{folder}/snap", store).orderBy("symbol").collect()
    assert full == inc


def test_indicator_job_writes_what_it_computes(spark, small):
    from marketframe.plans import technical_jobs as tj
    from oracle import assert_same

    assert_same(tj.bar_indicators(spark, small), tj.bar_indicators_frame(spark, small), rel=0, abs_=0)


def test_incremental_without_new_bars_equals_full(spark):
    from marketframe.plans import technical_jobs as tj
    from marketframe.sources.history import HistoryStore
    from marketframe.sources.sinks import new_run_folder

    bars = series(spark, [50 + (i % 7) * 0.25 for i in range(230)])
    folder = new_run_folder(spark, "test_no_new")
    store = HistoryStore(spark, f"{folder}/history")
    day = (DAY0 + dt.timedelta(days=229)).date()
    full = tj.run_technical_snapshot(spark, bars, day, f"{folder}/snap", store).collect()
    again = tj.run_technical_incremental(spark, bars, day, f"{folder}/snap", store).collect()
    assert full == again
    assert store.load().bars.count() == 200


def test_run_dated_before_the_history_is_cut_at_its_date(spark):
    from marketframe.plans import technical_jobs as tj
    from marketframe.sources.history import HistoryStore
    from marketframe.sources.sinks import new_run_folder

    bars = series(spark, [20.0 + i for i in range(60)])
    folder = new_run_folder(spark, "test_backdated")
    store = HistoryStore(spark, f"{folder}/history")
    early, late = ((DAY0 + dt.timedelta(days=i)).date() for i in (39, 59))
    tj.run_technical_snapshot(spark, bars, late, f"{folder}/snap", store)
    version = store.latest_version()
    got = tj.run_technical_incremental(spark, bars, early, f"{folder}/snap", store).collect()
    assert [r.close for r in got] == [59.0] and store.latest_version() == version


def test_absent_history_means_full_run(spark):
    from marketframe.plans import technical_jobs as tj
    from marketframe.sources.history import HistoryStore
    from marketframe.sources.sinks import new_run_folder

    bars = series(spark, [10.0 + i for i in range(40)])
    folder = new_run_folder(spark, "test_absent")
    day = (DAY0 + dt.timedelta(days=39)).date()
    got = tj.run_technical_incremental(spark, bars, day, f"{folder}/snap", HistoryStore(spark, f"{folder}/h")).collect()
    assert got == tj.run_technical_snapshot(spark, bars, day, f"{folder}/snap2").collect()
