"""The archive that the live feed fills: every tick once, whatever the batches, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import json

from marketframe import schemas
from marketframe.plans import bar_jobs
from marketframe.sources import ticks as tick_source
from marketframe.sources.sinks import new_run_folder
from marketframe.streaming import tick_archive

T0 = dt.datetime(2025, 12, 30, 23, 59, tzinfo=dt.timezone.utc)


def _message(i, seconds, symbol="AAA", topic="quotes.stock", source="vnstock.X.y", **payload):
    # made-up price snapshots for the test
    at = (T0 + dt.timedelta(seconds=seconds)).isoformat()
    value = json.dumps({"event_type": "price.snapshot", "symbol": symbol, "source": source, "timestamp": at, "payload": payload})
    return i, topic, 0, i, T0 + dt.timedelta(days=i), value


ROWS = [
    _message(1, 0, price=5.0, volume=7.9), _message(2, 0, price=5.0, volume=7.9),  # delivered twice at once
    _message(3, 120, "A/B" + "x" * 300, source="ccxt", price=None, volume=1e30), (4, "quotes.stock", 0, 4, T0, "{not json"),
    _message(5, 0, price=5.0, volume=7.9), _message(6, 1, price=6.0),  # a repeat and a late tick of the first day
    _message(7, 0, topic="quotes.crypto", price=5.0, volume=7.9),  # the same text on another topic is another message
]
WANT = sorted([
    (0, "AAA", "X.y", 5.0, 7, "stock", "30"), (0, "AAA", "X.y", 5.0, 7, "stock", "30"), (1, "AAA", "X.y", 6.0, None, "stock", "30"),
    (120, "A/B" + "x" * 300, "", None, None, "crypto", "31"),
], key=str)


def _archived(spark, out):
    rows = tick_archive.read_tick_archive(spark, out).collect()
    assert {(r["year"], r["month"]) for r in rows} == {("2025", "12")}
    return sorted(((int((r["time"].astimezone(dt.timezone.utc) - T0).total_seconds()), *r[1:6], r["day"]) for r in rows), key=str)


def test_repeats_late_ticks_and_a_restart(spark):
    base = new_run_folder(spark, "archive_test")
    for part, rows in enumerate((ROWS[:4], ROWS[4:])):
        spark.createDataFrame(rows, schemas.TICK_MESSAGES).coalesce(1).write.parquet(f"{base}/src/part={part}")
        stream = spark.readStream.schema(schemas.TICK_MESSAGES).option("recursiveFileLookup", "true").parquet(f"{base}/src")
        tick_archive.run_tick_archive(spark, stream, f"{base}/out", f"{base}/ck").awaitTermination()
    assert _archived(spark, f"{base}/out") == WANT
    assert [r["msg_id"] for r in spark.read.parquet(f"{base}/out/quarantine").collect()] == [4]
    bars = bar_jobs.daily_bars_frame(tick_source.scan_ticks(spark, f"{base}/out/ticks"))
    assert [(r["symbol"], r["open"], r["close"], r["volume"]) for r in bars.where("day = '30'").collect()] == [("AAA", 5.0, 6.0, 14)]


def test_a_retried_batch_changes_nothing(spark):
    """Nor does another order or cut of the messages."""
    out = new_run_folder(spark, "archive_test")
    tick_archive.create_archive(spark, out)
    for number, rows in ((1, ROWS[5:]), (2, ROWS[2:5]), (2, ROWS[2:5]), (3, ROWS[:2])):
        tick_archive.file_batch(spark.createDataFrame(rows, schemas.TICK_MESSAGES), number, out)
    assert _archived(spark, out) == WANT


def test_tickers_of_a_day_share_its_folder(spark):
    """So a batch makes one folder for each ticker and day, not one at every level."""
    out = new_run_folder(spark, "archive_test")
    tick_archive.create_archive(spark, out)
    rows = [_message(i, 0, symbol, price=1.0) for i, symbol in enumerate(("AAA", "BBB", "CCC"))]
    tick_archive.file_batch(spark.createDataFrame(rows, schemas.TICK_MESSAGES), 1, out)
    files = spark.read.parquet(f"{out}/ticks").inputFiles()
    assert len(files) == 3
    assert len({f.rsplit("/", 2)[0] for f in files}) == 1
