"""Locating and reading the landed tables of a data folder.

Every table lives at ``<root>/<name>.parquet``: a single Parquet file or a directory of
Parquet files (possibly Hive-partitioned, e.g. ``asset_class=stock/year=2025/...``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe import schemas
from marketframe.functions.dates import date_labels, resolve_date

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_files(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read an archive in ``fmt`` ("parquet", "avro" or any Spark source name).

    Partition directories below ``path`` become columns through partition discovery,
    so filters on them prune whole directories. With ``schema`` the declared types win,
    so zero-padded labels such as ``month=03`` stay text.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    source = AVRO_FORMAT if fmt == "avro" else fmt
    return reader.format(source).load(path)


def spread(df: DataFrame) -> DataFrame:
    """Rebalance an under-split scan before CPU-heavy row work (JSON decoding, regexes).

    A landed table that arrives as one large file (one row group) scans as a single
    task; spreading it over the cluster's cores costs one shuffle of the raw rows. An
    archive already split into at least as many partitions as there are cores is left
    as it is, so at scale this adds nothing. Streams are never touched.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def scan_bars(spark: SparkSession, bars_root: str, day=None) -> DataFrame:
    """Read a written daily-bar table: all history, or one archive day.

    The day filter is on the partition labels only, so just that day's folders are read.
    """
    bars = spark.read.schema(schemas.BARS).parquet(bars_root)
    if day is not None:
        y, m, d = date_labels(resolve_date(day))
        bars = bars.where((bars.year == y) & (bars.month == m) & (bars.day == d))
    return bars.select(*schemas.BARS.fieldNames())
