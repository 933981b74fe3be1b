"""Sinks: idempotent partitioned Parquet writes, completion records, work folders."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local or ad-hoc session), one is set below the SQL
    warehouse folder, which on a cluster is shared storage as well.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = f"{warehouse.rstrip('/')}/marketframe-checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root; never reused."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{checkpoint_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_partitioned(df: DataFrame, root: str, partition_cols: list[str], sort_cols: list[str] | None = None,
                      spread_by: list[str] | None = None, keep_others: bool = True) -> None:
    """Overwrite only the partitions present in ``df`` below ``root``.

    Rows are clustered by the partition columns so each partition gets one file, and
    sorted inside it, so a rerun over the same input writes the same rows in the same
    order. Other partitions keep their files untouched (dynamic partition overwrite).
    A few large partitions can be dealt over all tasks by the columns ``spread_by``.
    Without ``keep_others`` all of ``root`` is replaced, which is faster if there are many
    partitions, since they need not be moved into place one by one.
    """
    # A stated count keeps adaptive execution from writing all folders in one task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartition(tasks, *partition_cols, *(spread_by or []))
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(*partition_cols)
        .parquet(root)
    )


def clear_partition(spark: SparkSession, root: str, schema, partition: dict[str, str]) -> None:
    """Replace one partition with no rows: its old files are dropped, others stay.

    Dynamic overwrite leaves a partition alone when the new data has no row for it, so
    an empty result would otherwise keep stale rows; overwriting exactly that partition's
    folder with an empty frame clears it.
    """
    empty = spark.createDataFrame([], schema).drop(*partition.keys())
    folder = f"{root}/" + "/".join(f"{k}={v}" for k, v in partition.items())
    empty.write.mode("overwrite").parquet(folder)


def append_records(df: DataFrame, root: str) -> None:
    """Append small records (completion markers, commit log entries) to a table."""
    df.coalesce(1).write.mode("append").parquet(root)


def stamp_now(df: DataFrame, column: str = "completed_at") -> DataFrame:
    """Add the record-creation time."""
    return df.withColumn(column, F.current_timestamp())
