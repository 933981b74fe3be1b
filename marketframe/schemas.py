"""Declared schemas of the tables the jobs write and read back."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, T, I, B, DT = StringType(), DoubleType(), LongType(), TimestampType(), IntegerType(), BooleanType(), DateType()

BARS = _schema(
    ("symbol", S), ("exchange", S), ("asset_class", S), ("year", S), ("month", S), ("day", S),
    ("time", T), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
)
BARS_FLAGGED = StructType(BARS.fields + [StructField("valid", B, True)])

COMPLETION = _schema(("trade_date", DT), ("bars_written", L), ("bars_dropped", L), ("completed_at", T))

SERIES_BAR = _schema(
    ("symbol", S), ("exchange", S), ("asset_class", S), ("time", T),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
)

INDICATOR_COLUMNS = [
    "sma20", "sma50", "sma200", "bb_mid", "bb_upper", "bb_lower", "rsi14", "macd", "macd_signal", "macd_hist",
]
INDICATORS = StructType(SERIES_BAR.fields + [StructField(c, D, True) for c in INDICATOR_COLUMNS])
SNAPSHOT = StructType(INDICATORS.fields + [StructField(c, S, True) for c in ("year", "month", "day")])

DIGEST = _schema(
    ("category", S), ("rank", I), ("symbol", S), ("exchange", S), ("asset_class", S),
    ("open", D), ("close", D), ("volume", L), ("pct_change", D), ("year", S), ("month", S), ("day", S),
)

SCREEN = _schema(
    ("symbol", S), ("pe_ratio", D), ("pb_ratio", D), ("roe", D), ("de_ratio", D), ("current_ratio", D),
    ("year", S), ("week", S),
)

TRAILING = StructType(SERIES_BAR.fields + [StructField("n_from_end", I, True)])
STATE = _schema(
    ("symbol", S), ("last_time", T), ("last_exchange", S), ("n", L),
    ("ema12", D), ("ema26", D), ("signal9", D),
)

TICK_MESSAGES = _schema(
    ("msg_id", L), ("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("arrived_at", T), ("value", S),
)

ALERTS = _schema(("msg_id", L), ("rule_idx", L), ("symbol", S), ("event_time", T), ("text", S))
ALERTS_BY_ARRIVAL = _schema(("msg_id", L), ("rule_idx", L), ("symbol", S), ("arrived_at", T), ("text", S))
BURSTS = _schema(
    ("symbol", S), ("std_dev", D), ("mean_price", D), ("price_count", L),
    ("window_start_ms", L), ("window_end_ms", L), ("text", S), ("alert_ts_ms", L),
)
OUTBOX = _schema(
    ("kind", S), ("alert_id", S), ("chat_id", S), ("text", S), ("parse_mode", S), ("request", S),
)
