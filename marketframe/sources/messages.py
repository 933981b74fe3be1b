"""The landed tick stream: JSON envelopes decoded to typed rows, bad messages set aside.

Works the same on a batch DataFrame and on a streaming one: everything here is a
row-local column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_iso_timestamp
from marketframe.functions.numbers import parse_number

# The envelope as JSON text: payload is kept as raw text here and decoded on its own, so a
# payload that is not an object yields an empty map instead of spoiling the message.
ENVELOPE_SCHEMA = (
    "struct<event_type string, symbol string, source string, timestamp string, payload string>"
)
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

BAD_JSON, NO_SYMBOL, BAD_TIMESTAMP = "bad_json", "no_symbol", "bad_timestamp"

ENVELOPE_COLUMNS = ["msg_id", "arrived_at", "event_type", "symbol", "source", "ts_text", "event_time", "payload"]
TICK_COLUMNS = ["msg_id", "arrived_at", "symbol", "source", "asset_class", "event_time", "price", "pct_change", "volume"]


def _decoded(messages: DataFrame) -> DataFrame:
    # The parse sits behind a one-element explode: filters on its fields cannot be pushed
    # below a generator, so each message is parsed once instead of once per predicate.
    # As the first of two elements, of which the second holds a hash of the message: text after
    # the object or a second object, brackets included, loses the second element or moves it.
    # By itself, such text would go unnoticed.
    seal = F.xxhash64("value").cast("string")
    sealed = F.concat(F.lit("["), F.col("value"), F.lit(',{"event_type":"'), seal, F.lit('"}]'))
    found = F.from_json(sealed, f"array<{ENVELOPE_SCHEMA}>", _JSON_OPTIONS)
    only = F.transform(F.array(found), lambda x: F.when((F.size(x) == 2) & (x[1]["event_type"] == seal), x[0]))
    return messages.select("*", F.explode(only).alias("_env"))


def _reason() -> Column:
    env = F.col("_env")
    bad_json = env.isNull()
    no_symbol = env["symbol"].isNull() | (env["symbol"] == "")
    bad_ts = parse_iso_timestamp(env["timestamp"]).isNull()
    return (
        F.when(bad_json, F.lit(BAD_JSON))
        .when(no_symbol, F.lit(NO_SYMBOL))
        .when(bad_ts, F.lit(BAD_TIMESTAMP))
    )


def payload_numbers(payload_text: Column, message: Column) -> Column:
    """Payload object text to map<string,double>: numbers and numeric strings as numbers,
    NaN, null and anything else null; a missing or non-object payload is an empty map."""
    raw = F.from_json(payload_text, "map<string,string>", _JSON_OPTIONS)
    # A string that spells an object looks like one by now. It needs escaped quotes, so only
    # messages with a backslash are decoded again to tell the two apart.
    exact = F.from_json(message, "struct<payload map<string,string>>", _JSON_OPTIONS)["payload"]
    raw = F.when(message.contains("\\"), exact).otherwise(raw)
    typed = F.transform_values(raw, lambda _k, v: parse_number(v))
    return F.coalesce(typed, F.create_map().cast("map<string,double>"))


def with_reason(messages: DataFrame) -> DataFrame:
    """Messages with ``_env`` (decoded envelope) and ``reason`` (null when decodable).

    Messages that have them already are returned as they are, so a job can decode once and
    then take both ``envelopes`` and ``quarantine``.
    """
    if "_env" in messages.columns:
        return messages
    return _decoded(messages).withColumn("reason", _reason())


def envelopes(messages: DataFrame) -> DataFrame:
    """Decodable messages as typed envelopes, repeats kept."""
    env = F.col("_env")
    return (
        with_reason(messages)
        .where(F.col("reason").isNull())
        .select(
            "msg_id", "arrived_at",
            env["event_type"].alias("event_type"),
            env["symbol"].alias("symbol"),
            F.coalesce(env["source"], F.lit("")).alias("source"),
            env["timestamp"].alias("ts_text"),
            parse_iso_timestamp(env["timestamp"]).alias("event_time"),
            payload_numbers(env["payload"], F.col("value")).alias("payload"),
        )
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Undecodable messages with the first reason they fail."""
    return with_reason(messages).where(F.col("reason").isNotNull()).select("msg_id", "reason", "value")


def asset_class_of(source: Column) -> Column:
    """'stock' for sources starting with 'vnstock', 'crypto' for 'ccxt', else 'unknown' (case counts)."""
    return (
        F.when(source.startswith("vnstock"), F.lit("stock"))
        .when(source.startswith("ccxt"), F.lit("crypto"))
        .otherwise(F.lit("unknown"))
    )


PRICE_SNAPSHOT = "price.snapshot"


def flatten_ticks(env: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Price snapshots with payload price, pct_change and volume lifted to columns.

    The envelope's symbol and source are kept as they are, whatever the payload holds.
    """
    p = F.col("payload")
    out = env.where(F.col("event_type") == PRICE_SNAPSHOT).select(
        "msg_id", "arrived_at", "symbol", "source", asset_class_of(F.col("source")).alias("asset_class"),
        "event_time",
        F.try_element_at(p, F.lit("price")).alias("price"),
        F.try_element_at(p, F.lit("pct_change")).alias("pct_change"),
        F.try_element_at(p, F.lit("volume")).alias("volume"),
        *(["ts_text", "payload"] if keep_payload else []),
    )
    return out
