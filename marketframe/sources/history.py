"""Versioned store of indicator history: trailing bars plus resumable per-key state.

Each save writes a new version folder (``versions/<version>/bars`` and ``.../state``)
and only then appends the version to the ``commits`` table, so a reader that takes the
newest committed version never sees a half-written one, and a crash mid-save leaves the
previous version in force. Versions sort by their UTC creation time.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas


@dataclass
class History:
    version: str
    bars: DataFrame
    state: DataFrame


class HistoryStore:
    """Indicator history kept under ``root`` on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/commits"

    def _version_path(self, version: str, part: str) -> str:
        return f"{self.root}/versions/{version}/{part}"

    def save(self, bars: DataFrame, state: DataFrame) -> str:
        """Write ``bars`` (trailing rows) and ``state`` (one row per key) as a new version."""
        version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        bars.write.mode("errorifexists").parquet(self._version_path(version, "bars"))
        state.write.mode("errorifexists").parquet(self._version_path(version, "state"))
        record = self.spark.createDataFrame([(version,)], "version string").withColumn(
            "committed_at", F.current_timestamp())
        record.coalesce(1).write.mode("append").parquet(self._commits)
        return version

    def latest_version(self) -> str | None:
        try:
            row = self.spark.read.parquet(self._commits).agg(F.max("version").alias("v")).first()
        except AnalysisException:
            return None
        return row["v"] if row else None

    def load(self) -> History | None:
        """The newest committed version, or None when nothing was committed yet."""
        version = self.latest_version()
        if version is None:
            return None
        bars = self.spark.read.schema(schemas.TRAILING).parquet(self._version_path(version, "bars"))
        state = self.spark.read.schema(schemas.STATE).parquet(self._version_path(version, "state"))
        return History(version, bars, state)
