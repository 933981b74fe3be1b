"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.sources.sinks import checkpoint_root, new_run_folder


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Used where a costly result is read more than once or a loop would grow the plan. An
    executor that is lost takes nothing with it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``durable``, as a compressed table: for large results, which take less than half the disk this way."""
    path = new_run_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key's decimal text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """All rows, or about ``size`` of them if there are more.

    A hash of ``key`` picks them, so reruns pick the same, and no row is moved.
    """
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)


def numbers(count: int) -> Column:
    """A row for each number from 0 to ``count - 1``, as a long."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
