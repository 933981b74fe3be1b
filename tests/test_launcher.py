"""The launcher's choice of input."""

from __future__ import annotations

import datetime as dt

import pytest

from marketframe import __main__ as launcher
from marketframe.plans import bar_jobs, digest_jobs
from marketframe.sources.tables import table_path
from marketframe.streaming import price_alerts
from oracle import assert_same


def test_digest_from_stored_bars(spark, small, tmp_path):
    """The same day's digest, with rows, whether it is made from ticks or from written bars."""
    day = dt.date(2025, 3, 7)
    bars = bar_jobs.run_daily_bars(spark, table_path(small, "ticks"), str(tmp_path), day, day)["bars"]
    for out, more in (("a", []), ("b", ["--bars", bars])):
        args = launcher._parser().parse_args(["digest", "--data", small, "--out", str(tmp_path / out), "--date", str(day), *more])
        assert launcher.run(args, spark)["rows"] > 0
    made, stored = (digest_jobs.read_digest(spark, str(tmp_path / out)) for out in "ab")
    assert_same(made, stored)


def test_feed_is_landed_files_or_a_broker():
    parse = launcher._parser().parse_args
    common = ["volatility-bursts", "--out", "o", "--checkpoints", "c"]
    assert parse([*common, "--brokers", "host:9092"]).topics == "quotes.stock,quotes.crypto"
    with pytest.raises(SystemExit):
        parse(common)


def test_broker_records_get_the_landing_layout(spark):
    """Records as a broker source gives them; equal offsets of two topics are different messages."""
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(None, bytearray(b"{}"), t, 1, 5, at, 0) for t in ("quotes.stock", "quotes.crypto")],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    rows = price_alerts.kafka_messages(raw).collect()
    assert len({r["msg_id"] for r in rows}) == 2 and {r["value"] for r in rows} == {"{}"}
