"""Command-line launcher for the writing jobs, for ``spark-submit`` or ``python -m marketframe``.

    python -m marketframe daily-bars  --data ROOT --out OUT [--date D | --first D --last D]
    python -m marketframe technical   --data ROOT --out OUT [--date D] [--full]
    python -m marketframe digest      --data ROOT --out OUT [--date D] [--top N]
    python -m marketframe screener    --data ROOT --out OUT [--date D] [--list weekly] [--screen default]
    python -m marketframe price-alerts      --landing DIR --rules RULES --out OUT --checkpoints CK [--chat ID]
    python -m marketframe volatility-bursts --landing DIR --out OUT --checkpoints CK [--chat ID]
    python -m marketframe archive-ticks     --landing DIR --out OUT --checkpoints CK

The last three read a message broker with ``--brokers HOSTS --topics quotes.stock,quotes.crypto``
instead of ``--landing``.

``ROOT`` is a folder of tables (``<name>.parquet``); ``OUT`` is where a job writes.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marketframe")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("daily-bars", "technical", "digest", "screener"):
        s = sub.add_parser(name)
        s.add_argument("--data", required=True)
        s.add_argument("--out", required=True)
        s.add_argument("--date")
    sub.choices["daily-bars"].add_argument("--first")
    sub.choices["daily-bars"].add_argument("--last")
    sub.choices["daily-bars"].add_argument("--lookback-days", type=int, default=0)
    sub.choices["technical"].add_argument("--full", action="store_true")
    sub.choices["technical"].add_argument("--bars", help="written daily-bar table to read instead of the ticks")
    sub.choices["digest"].add_argument("--top", type=int, default=10)
    sub.choices["digest"].add_argument("--bars", help="written daily-bar table to read instead of the ticks")
    sub.choices["screener"].add_argument("--list", default="weekly")
    sub.choices["screener"].add_argument("--screen", default="default")
    for name in ("price-alerts", "volatility-bursts", "archive-ticks"):
        s = sub.add_parser(name)
        feed = s.add_mutually_exclusive_group(required=True)
        feed.add_argument("--landing", help="folder that tick messages land in")
        feed.add_argument("--brokers", help="Kafka servers to read from; needs the Kafka connector")
        s.add_argument("--topics", default="quotes.stock,quotes.crypto")
        s.add_argument("--out", required=True)
        s.add_argument("--checkpoints", required=True)
        s.add_argument("--once", action="store_true", help="process what has landed, then stop")
    for name in ("price-alerts", "volatility-bursts"):
        s = sub.choices[name]
        s.add_argument("--chat")
        s.add_argument("--clock", choices=["arrival", "event"], default="arrival",
                       help="time alerts by a message's arrival, or by its own time")
        s.add_argument("--print", action="store_true", help="also print each alert")
    sub.choices["price-alerts"].add_argument("--rules", required=True)
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> dict:
    from marketframe.functions.dates import resolve_date
    from marketframe.sources.tables import read_table, scan_bars, table_path

    if args.job == "daily-bars":
        from marketframe.plans.bar_jobs import run_daily_bars
        if args.first or args.last:
            first, last = resolve_date(args.first), resolve_date(args.last)
        else:
            first = last = resolve_date(args.date, args.lookback_days)
        return run_daily_bars(spark, table_path(args.data, "ticks"), args.out, first, last)
    if args.job == "technical":
        from marketframe.plans import technical_jobs as tj
        from marketframe.sources.history import HistoryStore
        day = resolve_date(args.date)
        store = HistoryStore(spark, f"{args.out}/history")
        bars = scan_bars(spark, args.bars).select(*tj.BAR_FIELDS) if args.bars else tj.series_bars(spark, args.data)
        snap = tj.run_technical_incremental(spark, bars, day, f"{args.out}/snapshot",
                                            store, full_recompute=args.full)
        return {"symbols": snap.count(), "history_version": store.latest_version()}
    if args.job == "digest":
        from marketframe.plans.digest_jobs import run_digest, write_digest
        from marketframe.plans.bar_jobs import _ticks
        from marketframe.sources.ticks import between_days
        day = resolve_date(args.date)
        if args.bars:
            return {"rows": write_digest(scan_bars(spark, args.bars, day), args.out, args.top)}
        ticks = between_days(_ticks(spark, args.data), day, day)
        if ticks.limit(1).isEmpty():
            return {"rows": 0, "skipped": str(day)}
        return {"rows": run_digest(spark, ticks, args.out, args.top)}
    if args.job == "screener":
        from marketframe.plans.screen_jobs import run_weekly_screen
        res = run_weekly_screen(spark, args.data, args.out, args.date, args.list, args.screen)
        return {"funnel": res["funnel"], "year": res["year"], "week": res["week"]}
    from marketframe.streaming import price_alerts as pa
    ticks = pa.tick_stream(spark, args.landing) if args.landing else pa.kafka_tick_stream(spark, args.brokers, args.topics)
    if args.job == "archive-ticks":
        from marketframe.streaming.tick_archive import run_tick_archive
        run_tick_archive(spark, ticks, args.out, args.checkpoints, args.once).awaitTermination()
        return {"queries": 1}
    clock = {"time_col": "arrived_at" if args.clock == "arrival" else "event_time", "console": args.print}
    if args.job == "price-alerts":
        rules = spark.read.parquet(args.rules) if args.rules.endswith(".parquet") else read_table(spark, args.rules,
                                                                                                  "alert_rules")
        queries = pa.run_price_alerts(spark, ticks, rules, args.out, args.checkpoints, chat_id=args.chat,
                                      available_now=args.once, **clock)
    else:
        from marketframe.streaming import volatility_bursts as vb
        queries = vb.run_volatility_bursts(spark, ticks, args.out, args.checkpoints, chat_id=args.chat,
                                           available_now=args.once, **clock)
    for q in queries:
        q.awaitTermination()
    return {"queries": len(queries)}


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"marketframe-{args.job}").getOrCreate()
    print(json.dumps(run(args, spark), default=str))


if __name__ == "__main__":
    main()
