"""Physical plan shape: pruning and pushdown at the scan, top-k before the shuffle,
one sort for all frame indicators."""

from __future__ import annotations

import re

from marketframe.plans import bar_jobs, digest_jobs, technical_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_day_bounds(spark, small):
    df = bar_jobs.scan_ticks(spark, small, "2025-02-01", "2025-02-28").select("symbol", "price")
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan(df)
    assert "PushedFilters" in text and "year" in text.split("PushedFilters")[1][:300]
    assert "ReadSchema" in text
    read = text.split("ReadSchema: struct<")[1].split(">")[0]
    assert "volume" not in read and "exchange" not in read


def test_rankings_limit_rows_per_day_before_shuffle(spark, small):
    assert "WindowGroupLimit" in plan(digest_jobs.top_gainers(spark, small))


def test_digest_reads_the_ticks_once(spark, small):
    from marketframe.operators.digest import digest

    text = plan(digest(bar_jobs.daily_bars_frame(bar_jobs._ticks(spark, small))))
    assert text.count("FileScan parquet") == 1 and "WindowGroupLimit" in text


def _series_exchanges(text: str) -> int:
    # Exchanges on the series key alone (the bar aggregation shuffles on its own keys).
    return len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", text))


def test_frame_indicators_share_one_sort(spark, small):
    text = plan(technical_jobs.rsi_series(spark, small))
    assert _series_exchanges(text) == 1


def test_ema_pass_reuses_the_window_partitioning(spark, small):
    text = plan(technical_jobs.bar_indicators_frame(spark, small))
    assert "FlatMapGroupsInPandas" in text
    assert _series_exchanges(text) == 1


def test_each_message_is_parsed_once(spark, small):
    from marketframe.plans import alert_jobs

    text = plan(alert_jobs.rule_hits(spark, small))
    assert text.count("StructField(event_type") == 1


def test_each_payload_is_decoded_once_for_bursts(spark, small):
    from marketframe.plans import alert_jobs
    from marketframe.streaming import volatility_bursts as vb

    text = plan(vb.tick_prices(alert_jobs.tick_messages(spark, small)))
    assert text.count("from_json(MapType(") == 1


def test_burst_windows_are_worked_out_once(spark):
    """Those that pass the gate and those that no longer do come from one aggregation."""
    from marketframe.sources.sinks import new_run_folder
    from marketframe.streaming import volatility_bursts as vb

    windows = vb.BurstWindows(spark, new_run_folder(spark, "burst_plan_test"), by_arrival=False)
    plans, take = [], windows.ledger.take
    windows.ledger.take = lambda changed, number: plans.append(plan(changed)) or take(changed, number)
    windows.take(spark.createDataFrame([("AAA", 0, 1.0)], "symbol string, t long, price double"), 1)
    assert plans[0].count("partial_stddev_pop") == 1
