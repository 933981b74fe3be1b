"""Daily bars: open/close tie-breaks, validity rules, quality counts, partitioned writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators.bars import bar_quality, ohlcv_bars, valid_bars, with_validity
from marketframe.plans import bar_jobs
from marketframe.sources.sinks import new_run_folder

UTC = dt.timezone.utc


def _ticks(spark, rows):
    schema = ("time timestamp, symbol string, exchange string, asset_class string, price double, "
              "volume long, year string, month string, day string")
    return spark.createDataFrame(rows, schema)


def t(sec):
    return dt.datetime(2025, 3, 7, 2, 0, sec, tzinfo=UTC)


def test_open_close_break_time_ties_by_price(spark):
    rows = [(t(1), "X", "E", "stock", p, 1, "2025", "03", "07") for p in (5.0, 3.0)]
    rows += [(t(2), "X", "E", "stock", p, 1, "2025", "03", "07") for p in (7.0, 9.0)]
    bar = ohlcv_bars(_ticks(spark, rows)).first()
    assert (bar.open, bar.close, bar.high, bar.low, bar.volume) == (3.0, 9.0, 9.0, 3.0, 4)
    assert bar.time == dt.datetime(2025, 3, 7)


def test_null_price_orders_lowest_and_repeats_count(spark):
    rows = [(t(1), "X", "E", "stock", None, 2, "2025", "03", "07"),
            (t(1), "X", "E", "stock", 4.0, 2, "2025", "03", "07"),
            (t(1), "X", "E", "stock", 4.0, 2, "2025", "03", "07"),
            (t(3), "X", "E", "stock", float("nan"), None, "2025", "03", "07")]
    from marketframe.sources.ticks import typed_ticks
    bar = ohlcv_bars(typed_ticks(_ticks(spark, rows))).first()
    assert bar.open is None and bar.close is None
    assert (bar.high, bar.low, bar.volume) == (4.0, 4.0, 6)


def test_archive_day_labels_not_tick_date(spark):
    # a tick stamped just before midnight but filed under the next day
    rows = [(dt.datetime(2025, 3, 6, 23, 59, 59, tzinfo=UTC), "X", "E", "crypto", 1.0, 1, "2025", "03", "07")]
    bar = ohlcv_bars(_ticks(spark, rows)).first()
    assert (bar.year, bar.month, bar.day, bar.time) == ("2025", "03", "07", dt.datetime(2025, 3, 7))


def test_validity_table(spark):
    cases = [
        ((7, 9, 6, 8, 40), True), ((7, 5, 6, 5.5, 40), False),
        ((9.5, 9, 6, 8, 40), False), ((7, 9, 6, 5.5, 40), False),
        ((7, 9, 6, 8, -40), False), ((9, 9, 9, 9, 0), True),
        ((7, 9, 6, None, 40), True), ((7, 9, 6, 8, None), False),
        ((None, None, None, None, 5), False), ((0.0, 0.0, -1.0, -1.0, 5), True),
    ]
    rows = [(i, *[None if v is None else float(v) for v in c[:4]], c[4]) for i, (c, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, open double, high double, low double, close double, volume long")
    got = {r.i: r.valid for r in with_validity(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
    assert valid_bars(df).count() == sum(1 for _, w in cases if w)


def test_bar_quality_counts(spark):
    df = spark.createDataFrame(
        [("stock", "2025", "01", "02", True), ("stock", "2025", "01", "02", False), ("crypto", "2025", "01", "02", False)],
        "asset_class string, year string, month string, day string, valid boolean")
    got = {(r.asset_class, r.bars, r.dropped, r.kept) for r in bar_quality(df).collect()}
    assert got == {("stock", 2, 1, 1), ("crypto", 1, 1, 0)}


def test_daily_bars_job_is_idempotent_and_partial(spark, small):
    out = new_run_folder(spark, "test_bars")
    ticks = f"{small}/ticks.parquet"
    bar_jobs.run_daily_bars(spark, ticks, out)
    first = sorted(bar_jobs.read_bars(spark, f"{out}/bars").collect())
    day = dt.date(2025, 3, 7)
    res = bar_jobs.run_daily_bars(spark, ticks, out, day, day)
    again = sorted(bar_jobs.read_bars(spark, f"{out}/bars").collect())
    assert first == again
    assert res["dropped"] >= 0
    expected = sorted(bar_jobs.daily_bars_frame(bar_jobs._ticks(spark, small)).collect())
    assert again == expected
    done = bar_jobs.read_completion(spark, f"{out}/completed")
    assert done.count() == done.select("trade_date").distinct().count()


def test_rerun_that_rejects_a_day_clears_it(spark):
    def day(volume, label):
        return (t(1), "X", "E", "stock", 4.0, volume, "2025", "03", label)

    folder = new_run_folder(spark, "test_stale")
    _ticks(spark, [day(1, "07"), day(1, "08")]).write.parquet(f"{folder}/ticks")
    _ticks(spark, [day(-1, "07")]).write.parquet(f"{folder}/corrected")
    bar_jobs.run_daily_bars(spark, f"{folder}/ticks", folder)
    bar_jobs.run_daily_bars(spark, f"{folder}/corrected", folder)
    assert [r.day for r in bar_jobs.read_bars(spark, f"{folder}/bars").collect()] == ["08"]
    done = {r.trade_date.day: r.bars_written for r in bar_jobs.read_completion(spark, f"{folder}/completed").collect()}
    assert done == {7: 0, 8: 1}


def test_day_without_ticks_writes_nothing(spark, small):
    got = bar_jobs.daily_bars_for_date(spark, small, "2030-01-01")
    assert got.count() == 0 and got.schema == schemas.BARS


def test_day_presence_covers_calendar(spark, small):
    got = bar_jobs.day_presence(spark, small, "2024-12-30", "2025-01-02").orderBy("trade_date").collect()
    assert [r.trade_date for r in got] == [dt.date(2024, 12, 30) + dt.timedelta(days=i) for i in range(4)]
    assert [r.has_ticks for r in got][:2] == [False, False]


def test_scan_ticks_date_bounds(spark, small):
    got = bar_jobs.scan_ticks(spark, small, "2025-02-01", "2025-02-28")
    bounds = got.agg(F.min("trade_date"), F.max("trade_date")).first()
    assert bounds[0] >= dt.date(2025, 2, 1) and bounds[1] <= dt.date(2025, 2, 28)


def test_partitioned_avro_archive_gives_the_same_bars(spark, small):
    from marketframe.sources.tables import AVRO_FORMAT
    from marketframe.sources.ticks import scan_ticks

    folder = new_run_folder(spark, "avro_archive")
    # one archive week, laid out as asset_class/symbol/year/month/day folders
    first, last = dt.date(2025, 3, 3), dt.date(2025, 3, 9)
    raw = spark.read.parquet(f"{small}/ticks.parquet").where("year = '2025' AND month = '03' AND day <= '09' AND day >= '03'")
    (raw.write.partitionBy("asset_class", "symbol", "year", "month", "day").format(AVRO_FORMAT).save(folder))
    from_avro = bar_jobs.daily_bars_frame(scan_ticks(spark, folder, fmt="avro"))
    from_parquet = bar_jobs.daily_bars_frame(bar_jobs._ticks(spark, small, first, last))
    assert sorted(from_avro.collect()) == sorted(from_parquet.collect())
    one_day = scan_ticks(spark, folder, dt.date(2025, 3, 7), dt.date(2025, 3, 7), fmt="avro")
    assert one_day.select("month").distinct().collect() == [("03",)]


def test_scan_bars_whole_or_one_day(spark, small):
    from marketframe.sources.tables import scan_bars

    out = new_run_folder(spark, "scan_bars")
    bar_jobs.run_daily_bars(spark, f"{small}/ticks.parquet", out)
    every = scan_bars(spark, f"{out}/bars")
    one = scan_bars(spark, f"{out}/bars", "2025-03-07")
    assert every.count() == bar_jobs.daily_bars_frame(bar_jobs._ticks(spark, small)).count()
    assert one.count() == every.where("year = '2025' AND month = '03' AND day = '07'").count() > 0


def test_launcher_runs_a_day(spark, small):
    from marketframe.__main__ import _parser, run

    out = new_run_folder(spark, "launcher")
    res = run(_parser().parse_args(["daily-bars", "--data", small, "--out", out, "--date", "2025-03-07"]), spark)
    got = bar_jobs.read_bars(spark, res["bars"])
    assert got.count() > 0 and {r.day for r in got.select("day").distinct().collect()} == {"07"}
    res = run(_parser().parse_args(["digest", "--data", small, "--out", out + "/digest", "--date", "2030-01-01"]), spark)
    assert res["rows"] == 0


def test_bars_match_a_pandas_statement_on_random_ticks(spark):
    import math

    import numpy as np
    import pandas as pd

    from marketframe.sources.ticks import typed_ticks

    rng = np.random.default_rng(3)
    rows = []
    for _ in range(600):
        price = float(rng.choice([1.0, 2.0, 3.0, 2.5, np.nan])) if rng.random() < 0.9 else None
        volume = int(rng.integers(-2, 5)) if rng.random() < 0.9 else None
        rows.append((dt.datetime(2025, 3, 7, 2, 0, int(rng.integers(0, 4)), tzinfo=UTC), f"S{rng.integers(0, 5)}", "E",
                     "stock", price, volume, "2025", "03", f"0{rng.integers(1, 4)}"))
    got = {(r.symbol, r.day): r for r in ohlcv_bars(typed_ticks(_ticks(spark, rows))).collect()}
    pdf = pd.DataFrame(rows, columns=["time", "symbol", "exchange", "asset_class", "price", "volume", "y", "m", "day"])
    for (sym, day), g in pdf.groupby(["symbol", "day"]):
        clean = [None if p is None or p != p else p for p in g["price"]]
        key = [(t, -math.inf if p is None else p, p) for t, p in zip(g["time"], clean)]
        want_open, want_close = min(key)[2], max(key)[2]
        prices = [p for p in clean if p is not None]
        vols = [v for v in g["volume"] if v is not None and not (isinstance(v, float) and math.isnan(v))]
        bar = got[(sym, day)]
        assert (bar.open, bar.close) == (want_open, want_close)
        assert (bar.high, bar.low) == ((max(prices), min(prices)) if prices else (None, None))
        assert bar.volume == (int(sum(vols)) if vols else None)


def test_repartitioning_changes_no_bar(spark, small):
    ticks = bar_jobs._ticks(spark, small)
    once = sorted(bar_jobs.daily_bars_frame(ticks).collect())
    shuffled = sorted(bar_jobs.daily_bars_frame(ticks.repartition(13, "price")).collect())
    assert once == shuffled


def test_rerun_of_one_day_leaves_other_days_files_alone(spark, small):
    import os

    out = new_run_folder(spark, "untouched")
    ticks = f"{small}/ticks.parquet"
    bar_jobs.run_daily_bars(spark, ticks, out)

    def files():
        found = {}
        for base, _, names in os.walk(f"{out}/bars"):
            for n in names:
                if n.endswith(".parquet"):
                    p = os.path.join(base, n)
                    found[p] = os.stat(p).st_mtime_ns
        return found

    before = files()
    bar_jobs.run_daily_bars(spark, ticks, out, dt.date(2025, 3, 7), dt.date(2025, 3, 7))
    after = files()
    others = {p: m for p, m in before.items() if "day=07" not in p or "month=03" not in p}
    assert all(after.get(p) == m for p, m in others.items())
    assert any("month=03" in p and "day=07" in p and p not in before for p in after)
