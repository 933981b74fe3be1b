"""Upkeep of the stored daily tables: late ticks and missed days leave what one full build leaves."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

from pyspark.sql import functions as F

from marketframe.plans import table_jobs as tj
from marketframe.sources.ticks import typed_ticks
from oracle import assert_same

FIELDS = "time timestamp, symbol string, exchange string, price double, volume long, asset_class string, year string, month string, day string"
START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def made_ticks(spark, days: int = 30):
    """Made-up ticks of some symbols; some prices and volumes spoil their bars, and one day has no good bar."""
    rng, rows = random.Random(8), []
    for n in range(days):
        for symbol, exchange in (("AAA", "x"), ("BBB", "x"), ("BBB", "y"), ("CCC", "x")):
            for i in range(rng.randrange(4) if n != 12 else 1):
                at = START + dt.timedelta(days=n, hours=i + 1)
                price = rng.choice([None, 0.0, *range(5, 20)]) if n != 12 else None
                rows.append((at, symbol, exchange, None if price is None else float(price), rng.choice([None, 1, 5, 9, -30]), "stock", *at.strftime("%Y %m %d").split()))
    ticks = typed_ticks(spark.createDataFrame(rows, FIELDS))
    return ticks.withColumn("trade_date", F.to_date(F.concat_ws("-", "year", "month", "day"))).persist()


def tables(spark, root: str, names: list[str]):
    return {name: spark.read.parquet(f"{root}/{name}") for name in names}


def same_tables(spark, a: str, b: str, names: list[str]) -> None:
    got, want = tables(spark, a, names), tables(spark, b, names)
    for name in names:
        assert want[name].count() > 0
        assert_same(got[name].select(*sorted(got[name].columns)), want[name].select(*sorted(want[name].columns)))


def bar_files(root: str) -> dict[str, float]:
    found = glob.glob(f"{root.removeprefix('file:')}/bars/**/*.parquet", recursive=True)
    return {f: os.path.getmtime(f) for f in found}


def test_late_ticks_restate_days(spark, tmp_path):
    """Late ticks add, change and remove bars; days without a change keep their files."""
    ticks = made_ticks(spark)
    late = (F.col("trade_date").isin([dt.date(2025, 3, d) for d in (5, 6, 7, 19, 20, 21)]) & (F.hour("time") >= 2)) | (F.col("trade_date") == dt.date(2025, 3, 10))
    whole, root = str(tmp_path / "whole"), str(tmp_path / "restated")
    tj.build_tables(spark, ticks, whole)
    tj.build_tables(spark, ticks.where(~late), root)
    before = bar_files(root)
    report = tj.restatement_report(tj.restate(spark, ticks, ticks.where(late), root)).collect()
    assert {r["change"] for r in report} == {"added", "changed", "removed"}
    same_tables(spark, root, whole, ["bars", "digests", "indicators"])
    changed = {r["trade_date"].isoformat() for r in report}
    kept = {f for f in before if not any(f"month={d[5:7]}/day={d[8:]}/" in f for d in changed)}
    after = bar_files(root)
    assert kept and all(after.get(f) == before[f] for f in kept)


def test_catching_up_in_parts(spark, tmp_path):
    """Two runs leave the tables that one leaves, and a third finds nothing to do."""
    ticks = made_ticks(spark)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    rows = {r["trade_date"]: r for r in tj.run_catch_up(spark, ticks, whole).collect()}
    first = tj.run_catch_up(spark, ticks, parts, dt.date(2025, 3, 14)).collect()
    second = tj.run_catch_up(spark, ticks, parts).collect()
    assert {r["trade_date"]: r for r in first + second} == rows and len(first) > 5 < len(second)
    bad = rows[dt.date(2025, 3, 15)]
    assert (bad["bars_written"], bad["digest_rows"]) == (0, 0) and bad["indicator_rows"] == 3
    same_tables(spark, parts, whole, ["bars", "digests", "snapshots"])
    assert tj.run_catch_up(spark, ticks, parts).count() == 0
