"""Each query with a SQL statement of its result agrees with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marketframe.plans import (
    alert_jobs, bar_jobs, company_jobs, digest_jobs, history_jobs, market_jobs, screen_jobs, technical_jobs,
)
from oracle import assert_same, duck

CASES = [
    (bar_jobs.scan_ticks, bar_jobs.SCAN_TICKS_SQL),
    (bar_jobs.bars_with_validity, bar_jobs.BARS_WITH_VALIDITY_SQL),
    (bar_jobs.daily_bars, bar_jobs.DAILY_BARS_SQL),
    (bar_jobs.bar_quality, bar_jobs.BAR_QUALITY_SQL),
    (bar_jobs.day_presence, bar_jobs.DAY_PRESENCE_SQL),
    (bar_jobs.valid_vendor_bars, bar_jobs.VALID_VENDOR_BARS_SQL),
    (bar_jobs.combined_bar_history, bar_jobs.COMBINED_BAR_HISTORY_SQL),
    (digest_jobs.bar_pct_change, digest_jobs.BAR_PCT_CHANGE_SQL),
    (digest_jobs.digest_all_days, digest_jobs.DIGEST_ALL_DAYS_SQL),
    (digest_jobs.latest_bar_per_symbol, digest_jobs.LATEST_BAR_PER_SYMBOL_SQL),
    (digest_jobs.iso_week_keys, digest_jobs.ISO_WEEK_KEYS_SQL),
    (technical_jobs.sma_series, technical_jobs.SMA_SERIES_SQL),
    (technical_jobs.bollinger_series, technical_jobs.BOLLINGER_SERIES_SQL),
    (technical_jobs.rsi_series, technical_jobs.RSI_SERIES_SQL),
    (technical_jobs.ema_series, technical_jobs.EMA_SERIES_SQL),
    (technical_jobs.macd_series, technical_jobs.MACD_SERIES_SQL),
    (technical_jobs.bar_indicators, technical_jobs.BAR_INDICATORS_SQL),
    (technical_jobs.bar_indicators_by_exchange, technical_jobs.BAR_INDICATORS_BY_EXCHANGE_SQL),
    (technical_jobs.technical_snapshot, technical_jobs.TECHNICAL_SNAPSHOT_SQL),
    (technical_jobs.technical_incremental, technical_jobs.TECHNICAL_SNAPSHOT_SQL),
    (technical_jobs.indicator_state, technical_jobs.INDICATOR_STATE_SQL),
    (technical_jobs.trailing_history, technical_jobs.TRAILING_HISTORY_SQL),
    (technical_jobs.high_water_mark, technical_jobs.HIGH_WATER_MARK_SQL),
    (technical_jobs.new_bars_after_mark, technical_jobs.NEW_BARS_AFTER_MARK_SQL),
    (technical_jobs.vendor_indicators_snapshot, technical_jobs.VENDOR_INDICATORS_SNAPSHOT_SQL),
    (technical_jobs.technical_incremental_trailing, technical_jobs.TECHNICAL_INCREMENTAL_TRAILING_SQL),
    (screen_jobs.screen_funnel, screen_jobs.SCREEN_FUNNEL_SQL),
    (screen_jobs.weekly_screen, screen_jobs.WEEKLY_SCREEN_SQL),
    (bar_jobs.daily_bars_for_date, bar_jobs.DAILY_BARS_FOR_DATE_SQL),
    (digest_jobs.daily_digest, digest_jobs.DAILY_DIGEST_SQL),
    (screen_jobs.sheet_cells, screen_jobs.SHEET_CELLS_SQL),
    (screen_jobs.latest_period, screen_jobs.LATEST_PERIOD_SQL),
    (screen_jobs.latest_metrics, screen_jobs.LATEST_METRICS_SQL),
    (screen_jobs.threshold_screen, screen_jobs.THRESHOLD_SCREEN_SQL),
    (screen_jobs.screen_memberships, screen_jobs.SCREEN_MEMBERSHIPS_SQL),
    (alert_jobs.valid_rules, alert_jobs.VALID_RULES_SQL),
    (alert_jobs.dropped_rules, alert_jobs.DROPPED_RULES_SQL),
    (bar_jobs.vendor_bar_quality, bar_jobs.VENDOR_BAR_QUALITY_SQL),
    (history_jobs.bar_gaps, history_jobs.BAR_GAPS_SQL),
    (history_jobs.multi_day_returns, history_jobs.MULTI_DAY_RETURNS_SQL),
    (market_jobs.market_breadth, market_jobs.MARKET_BREADTH_SQL),
    (market_jobs.risk_report, market_jobs.RISK_REPORT_SQL),
    (market_jobs.venue_spreads, market_jobs.VENUE_SPREADS_SQL),
    (company_jobs.screen_track_record, company_jobs.SCREEN_TRACK_RECORD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    root = f"{data_root}/{folder}"
    assert_same(query(spark, root), duck(root, sql), rel=1e-8, abs_=1e-8)
