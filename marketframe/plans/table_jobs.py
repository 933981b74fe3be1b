"""Upkeep of the stored daily tables: bars, digests and indicators.

``run_catch_up`` brings the tables up to date after any number of missed days.
``restate`` takes in ticks that came after their day was published. Both read ticks only of
the days that they work on, and make everything else from the stored bars.

Below their folder, the tables are ``bars``, ``digests``, ``indicators`` (every bar with its
indicators), ``snapshots`` (each day's newest indicators per symbol), ``history`` (what the
next run resumes the indicators from) and ``completed`` (a record per finished day).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.dates import label_date, resolve_date
from marketframe.operators import digest as dg
from marketframe.operators import indicators as ind
from marketframe.operators.bars import BAR_COLUMNS, BAR_KEYS, LABELS, OHLCV, day_completion
from marketframe.plans.bar_jobs import BAR_PARTITIONS, flagged_bars, read_bars, read_completion, write_daily_bars
from marketframe.plans.technical_jobs import BAR_FIELDS, INDICATOR_FIELDS, _state_of, _trailing_of, resume_frame
from marketframe.sources.history import HistoryStore
from marketframe.sources.sinks import append_records, checkpoint_root, clear_partition, new_run_folder, stamp_now, write_partitioned
from marketframe.sources.tables import table_path
from marketframe.sources.ticks import archive_days, scan_ticks

_STATE = [ind.SEED_N, ind.SEED_FAST, ind.SEED_SLOW, ind.SEED_SIGNAL, ind.FOLDED]


def on_days(days: list[_dt.date]) -> Column:
    """Whether a row's archive day is among ``days``. It needs only the labels, so other days' folders are skipped."""
    return F.concat_ws("-", *LABELS).isin([day.isoformat() for day in days])


def _durable(df: DataFrame) -> DataFrame:
    """Written to the checkpoint folder, so that the tables it was read from can be replaced."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def replace_partitions(rows: DataFrame, root: str, partitions: list[str], expected: DataFrame, schema, order: list[str]) -> None:
    """Write ``rows`` over their partitions, and clear those of the ``expected`` ones that have no row any more."""
    rows = _durable(rows)
    # As many as there are days at most. They are listed first, since the table's own rows may be expected.
    empty = expected.select(*partitions).distinct().join(rows, partitions, "left_anti").collect()
    write_partitioned(rows, root, partitions, order)
    for r in empty:
        clear_partition(rows.sparkSession, root, schema, r.asDict())


def build_tables(spark: SparkSession, ticks: DataFrame, out_root: str) -> None:
    """Build bars, digests and indicators of all ``ticks``."""
    write_daily_bars(spark, ticks, out_root)
    bars = read_bars(spark, f"{out_root}/bars")
    write_partitioned(dg.digest(bars), f"{out_root}/digests", LABELS, ["category", "rank"])
    write_partitioned(ind.indicators(bars.select(*BAR_FIELDS, *LABELS)), f"{out_root}/indicators", LABELS, ["symbol", "exchange"])


def changed_bars(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bars that are not the same in both tables: their keys, and the structs ``old`` and ``new``, null where there is none."""
    keys = [*BAR_KEYS, *LABELS]
    old, new = (df.select(*keys, F.struct("time", *OHLCV).alias(name)) for df, name in ((before, "old"), (after, "new")))
    return old.join(new, keys, "full").where(~F.col("old").eqNullSafe(F.col("new")))


def restate(spark: SparkSession, ticks: DataFrame, late: DataFrame, out_root: str) -> DataFrame:
    """Take ``late`` ticks into the tables of ``build_tables``; ``ticks`` is the archive, which has them by now.

    Only bar and digest days that changed are rewritten. Indicators are renewed from each
    symbol's first changed day on. Returns the changed bars (see ``changed_bars``).
    """
    days = [r["trade_date"] for r in archive_days(late).collect()]
    flagged = _durable(flagged_bars(ticks.where(on_days(days))))
    bars_root = f"{out_root}/bars"
    before = read_bars(spark, bars_root).where(on_days(days))
    changes = _durable(changed_bars(before, flagged.where("valid")))
    trade_date = label_date(*map(F.col, LABELS))
    changed = changes.select(*LABELS, trade_date.alias("trade_date")).distinct()
    dates = [r["trade_date"] for r in changed.collect()]

    parts = changes.select(*BAR_PARTITIONS).distinct()
    bars = flagged.where("valid").select(*BAR_COLUMNS).join(parts, BAR_PARTITIONS, "left_semi").select(*BAR_COLUMNS)
    replace_partitions(bars, bars_root, BAR_PARTITIONS, parts, schemas.BARS, ["symbol", "exchange"])

    stored = read_bars(spark, bars_root)
    replace_partitions(dg.digest(stored.where(on_days(dates))), f"{out_root}/digests", LABELS, changed, schemas.DIGEST, ["category", "rank"])

    starts = changes.withColumn("at", trade_date).groupBy("symbol").agg(F.min("at").alias("start"))
    series = stored.select(*BAR_FIELDS, *LABELS).join(starts.select("symbol"), "symbol", "left_semi")
    table = f"{out_root}/indicators"
    first = min(dates, default=_dt.date.max)
    kept = spark.read.schema(schemas.SNAPSHOT).parquet(table).where(trade_date >= F.lit(first))
    renewed = ind.indicators(series).join(starts, "symbol").where(trade_date >= F.col("start"))
    others = kept.join(starts, "symbol", "left").where(F.col("start").isNull() | (trade_date < F.col("start")))
    columns = [*INDICATOR_FIELDS, *LABELS]
    replace_partitions(renewed.select(*columns).unionByName(others.select(*columns)), table, LABELS, kept, schemas.SNAPSHOT, ["symbol", "exchange"])

    append_records(stamp_now(day_completion(flagged.where(on_days(dates)))), f"{out_root}/completed")
    return changes


def restatement_report(changes: DataFrame) -> DataFrame:
    """Changed bars as rows to read: what happened, and close and volume before and after."""
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return changes.select(
        *BAR_KEYS, label_date(*map(F.col, LABELS)).alias("trade_date"), change.alias("change"), F.col("old.close").alias("old_close"),
        F.col("new.close").alias("new_close"), F.col("old.volume").alias("old_volume"), F.col("new.volume").alias("new_volume"),
    )


def finished_days(spark: SparkSession, out_root: str) -> list[_dt.date]:
    """The days with a completion record; none before the first run."""
    try:
        return [r["trade_date"] for r in read_completion(spark, f"{out_root}/completed").select("trade_date").collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def day_snapshots(frame: DataFrame, days: DataFrame) -> DataFrame:
    """For each of the ``days`` (``trade_date``), every symbol's newest row of ``frame`` up to it, labelled with the day."""
    newest = frame.groupBy("symbol", "time").agg(F.max_by(F.struct(*[c for c in INDICATOR_FIELDS if c not in ("symbol", "time")]), "exchange").alias("r"))
    following = F.lead("time").over(Window.partitionBy("symbol").orderBy("time"))
    rows = newest.withColumn("until", F.coalesce(following, F.lit(_dt.datetime(9999, 1, 1)))).select("symbol", "time", "until", "r.*")
    # A day is one row of the calendar, and a list of days is small at any number of ticks.
    return rows.join(F.broadcast(days), (F.to_date("time") <= F.col("trade_date")) & (F.to_date("until") > F.col("trade_date"))).select(
        *INDICATOR_FIELDS, *(F.date_format("trade_date", f).alias(c) for f, c in zip(("yyyy", "MM", "dd"), LABELS)),
    )


def run_catch_up(spark: SparkSession, ticks: DataFrame, out_root: str, run_date: _dt.date | None = None) -> DataFrame:
    """Run every archive day up to ``run_date`` (default: the last one) that is not finished.

    Each day gets its bars, its digest and its indicator snapshot; a day counts as finished
    only after all of them are written. Returns a row per day run.
    """
    done = set(finished_days(spark, out_root))
    found = [r["trade_date"] for r in archive_days(ticks).collect()]
    days = sorted(d for d in found if d not in done and (run_date is None or d <= run_date))
    if not days:
        return spark.createDataFrame([], "trade_date date, bars_written long, bars_dropped long, digest_rows long, indicator_rows long")
    flagged = flagged_bars(ticks.where(on_days(days))).persist()
    replace_partitions(flagged.where("valid").select(*BAR_COLUMNS), f"{out_root}/bars", BAR_PARTITIONS, flagged, schemas.BARS, ["symbol", "exchange"])
    completion = _durable(day_completion(flagged))
    flagged.unpersist()

    stored = read_bars(spark, f"{out_root}/bars")
    new = stored.where(on_days(days))
    digests = _durable(dg.digest(new))
    write_partitioned(digests, f"{out_root}/digests", LABELS, ["category", "rank"])

    store = HistoryStore(spark, f"{out_root}/history")
    history = store.load() if done and max(done) < days[0] else None  # days from before the stored history need all bars
    series = stored.where(F.col("time") <= F.lit(max([*days, *done]))).select(*BAR_FIELDS) if history is None else resume_frame(history, new)
    frame = ind.indicators(series, keep_state=True).drop(*_STATE).persist()
    snapshots = _durable(day_snapshots(frame, completion.select("trade_date")))
    write_partitioned(snapshots, f"{out_root}/snapshots", LABELS, ["symbol"])
    store.save(_trailing_of(frame, ["symbol"]), _state_of(frame, ["symbol"]))
    frame.unpersist()

    append_records(stamp_now(completion), f"{out_root}/completed")
    counted = completion
    for rows, name in ((digests, "digest_rows"), (snapshots, "indicator_rows")):
        counts = rows.groupBy(label_date(*map(F.col, LABELS)).alias("trade_date")).agg(F.count("*").alias(name))
        counted = counted.join(counts, "trade_date", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return counted


def catch_up_run(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Bring a fresh set of daily tables up to date with the whole tick archive."""
    ticks = scan_ticks(spark, table_path(root, "ticks"))
    return run_catch_up(spark, ticks, new_run_folder(spark, "catch_up"), resolve_date(run_date) if run_date else None)
