"""Ratio sheets: cell parsing, latest period, metrics and screens on hand-made sheets."""

from __future__ import annotations

import pytest

from marketframe.operators import screen as sc

LABELS = ["P/E", "P/B", "ROE (%)", "Debt/Equity", "Current Ratio"]


def sheet(spark, symbol, rows):
    return spark.createDataFrame([(symbol, i, lab, vals) for i, (lab, vals) in enumerate(rows)],
                                 "symbol string, row_idx int, item_en string, values array<string>")


FIELDS = ["pe_ratio", "pb_ratio", "roe", "de_ratio", "current_ratio"]


def metric_rows(periods: int):
    """Each metric's cell tells its row and period: row 2, period 3 is 2.03."""
    return [(label, [f"{i}.{p:02d}" for p in range(periods)]) for i, label in enumerate(LABELS, 1)]


def record(spark, rows):
    return sc.sheet_records(sheet(spark, "X", rows)).first()


@pytest.mark.parametrize("years,period,year", [
    (["2019", "2023", "2021"], 1, 2023),                # the latest year is neither first nor last
    (["2024", "2024"], 0, 2024),                        # repeated: the first one counts
    ([None, "TTM", "1.999e3", "1998"], 2, 1999),
    (["2022.9", "2022", "2021"], 0, 2022),              # the fraction is cut
    (["", "?", None], 2, 0),                            # no year at all: the last period
    (None, 3, 0),                                       # no year row
])
def test_latest_period_decides_all_metrics(spark, years, period, year):
    rows = metric_rows(len(years or "four"))
    r = record(spark, rows + ([("Ratio Year Id", years)] if years else []))
    assert r.period_idx == period and (r.year or 0) == year
    assert [r[f] for f in FIELDS] == [pytest.approx(i + period / 100) for i in range(1, 6)]


def test_cells_and_repeated_labels(spark):
    rows = [("P/E", ["NaN", " 1e1 ", "-", "1d"]), ("P/E", ["1", "2", "3", None]), ("Ratio Year Id", ["2020", "2021", "2022", "2023"])]
    cells = {(r.row_idx, r.period_idx): r.value_num for r in sc.sheet_cells(sheet(spark, "X", rows)).collect()}
    assert cells[(0, 0)] is None and cells[(0, 1)] == 10.0 and cells[(0, 2)] is None and cells[(0, 3)] is None
    r = record(spark, rows)
    assert r.period_idx == 3 and r.pe_ratio is None and r.pb_ratio is None


def test_empty_sheet_gives_no_record(spark):
    assert sc.sheet_records(sheet(spark, "X", [("P/E", [])])).count() == 0


def test_criteria_and_funnel(spark):
    rows = [dict(field="pe_ratio", op="<=", value=20.0), dict(field="eps", op=">=", value=1.0),
            dict(field="roe", op=None, value=25.0), dict(field="pb_ratio", op="~", value=3.0),
            dict(field="de_ratio", op=">=", value=None)]
    crit = sc.applicable_criteria(rows)
    assert crit == [("pe_ratio", "<=", 20.0), ("roe", "<=", 25.0)]
    recs = spark.createDataFrame([("A", 10.0, 20.0), ("B", 30.0, 1.0), ("C", None, 1.0)],
                                 "symbol string, pe_ratio double, roe double")
    assert [r.symbol for r in recs.where(sc.screen_predicate(crit)).collect()] == ["A"]
    funnel = [(r.step, r.criterion, r.remaining) for r in sc.screen_funnel(recs, crit).orderBy("step").collect()]
    assert funnel == [(0, None, 3), (1, "pe_ratio <= 20.0", 1), (2, "roe <= 25.0", 1)]
    m = sc.memberships(recs, {"a": crit, "all": []}).collect()
    assert sorted((r.screen, r.symbol) for r in m) == [("a", "A"), ("all", "A"), ("all", "B"), ("all", "C")]


@pytest.mark.parametrize("text,expected", [("2024.0", 2024), ("2024.7", 2024), ("abc", 0), (None, 0)])
def test_year_cells(spark, text, expected):
    rows = metric_rows(1)[:1] + [("Ratio Year Id", [text])]
    r = record(spark, rows)
    assert r.year == (expected if expected > 0 else 0)


def _folder(spark, tmp, sheets_rows, thresholds):
    sheet(spark, "AAA", sheets_rows).write.parquet(f"{tmp}/ratio_sheets.parquet")
    spark.createDataFrame([("weekly", "AAA", None), ("weekly", "aaa", None)],
                          "list_name string, symbol string, added_at timestamp").write.parquet(f"{tmp}/watchlist.parquet")
    spark.createDataFrame(thresholds, "threshold_id long, screen string, field string, op string, value double") \
        .write.parquet(f"{tmp}/screen_thresholds.parquet")


def test_weekly_screen_replaces_and_clears_its_week(spark, tmp_path):
    from marketframe.plans import screen_jobs
    from marketframe.sources.sinks import new_run_folder

    out = new_run_folder(spark, "weekly")
    passing, failing = str(tmp_path / "a"), str(tmp_path / "b")
    _folder(spark, passing, metric_rows(3), [(1, "default", "pe_ratio", "<=", 20.0)])
    _folder(spark, failing, metric_rows(3), [(1, "default", "pe_ratio", ">", 20.0)])
    res = screen_jobs.run_weekly_screen(spark, passing, out, "2024-12-30")
    assert (res["year"], res["week"], res["funnel"]) == ("2025", "01", {0: 1, 1: 1})
    assert [r.symbol for r in spark.read.parquet(out).collect()] == ["AAA"]
    res = screen_jobs.run_weekly_screen(spark, failing, out, "2024-12-31")
    assert res["funnel"] == {0: 1, 1: 0}
    assert spark.read.parquet(out).where("year = 2025 AND week = 1").count() == 0
