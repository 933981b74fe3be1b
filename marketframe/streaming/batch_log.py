"""Tables that streaming jobs grow by one folder per micro-batch.

A retried batch replaces its own folder and reads only the batches before it, so it leaves
what the first try would have left. Rows are filed by the day of their time, and readers
that need only recent times skip the files of earlier days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def day_of(micros: Column) -> Column:
    """Number of the UTC day of a time in microseconds."""
    return F.floor(micros / F.lit(_DAY_US)).cast("int")


class BatchLog:
    """A table with ``fields`` (a DDL text) below ``root``; ``t``, in microseconds, is among them."""

    def __init__(self, spark: SparkSession, root: str, fields: str):
        self.spark, self.root = spark, root
        empty = spark.createDataFrame([], fields)
        self.columns, self.fields = empty.columns, empty.schema.fields
        self.schema = f"{fields}, batch long, day int"
        # A folder without rows lets readers start before the first batch.
        empty.write.mode("ignore").parquet(f"{root}/batch=-1/day=0")

    def write(self, rows: DataFrame, batch: int) -> None:
        filed = rows.select(*self.columns, day_of(F.col("t")).alias("day"))
        # Rebalancing makes few files of a small batch, and splits a large day.
        filed.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/batch={batch}")

    def read(self, since: int | None = None) -> DataFrame:
        """All rows with their ``batch``, or those from the time ``since`` on."""
        rows = self.spark.read.schema(self.schema).parquet(self.root)
        if since is not None:
            rows = rows.where((F.col("day") >= since // _DAY_US) & (F.col("t") >= since))
        return rows.drop("day")
