"""Cooldowns that stay right when messages come late.

A live job can't know whether a message from earlier is still on its way. So each batch's
candidates are cooled down at once, and what was sent is corrected if a late one changes it.

Both the candidates and the alerts sent are kept as tables (see ``BatchLog``). A batch looks
at the keys that it brings candidates for, each from its earliest new candidate on. Only the
alert sent last before that time can hold any of them back. It leads the key's candidates
from then on through the same cooldown as in a batch run, and the difference to what was
sent is recorded: alerts to send, and alerts to withdraw. Batches that come in time find
nothing to correct, and read little more than one cooldown of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.cooldown import cooldown
from marketframe.streaming.batch_log import BatchLog


class AlertLedger:
    """Candidates and sent alerts of one kind of alert, below ``root``.

    ``fields`` (a DDL text) are the columns of an alert: its cooldown ``keys``, its time ``t``
    in microseconds, the ``ids`` that tell it apart, and others. ``order`` decides which of
    several candidates of a key at the same time may be sent.
    """

    def __init__(self, spark: SparkSession, root: str, fields: str, keys: list[str], ids: list[str], order: list[str], cooldown_us: int):
        self.keys, self.ids, self.order, self.cooldown_us = keys, ids, order, cooldown_us
        self.candidates = BatchLog(spark, f"{root}/candidates", f"{fields}, valid boolean")
        self.sent = BatchLog(spark, f"{root}/sent", f"{fields}, valid boolean")
        self.columns = self.sent.columns[:-1]
        self.identity = list(dict.fromkeys([*keys, "t", *ids]))
        self.rest = [c for c in self.columns if c not in self.identity]

    def _newest(self, rows: DataFrame) -> DataFrame:
        """The last word on each candidate or alert."""
        newest = rows.groupBy(*self.identity).agg(F.max_by(F.struct(*self.rest, "valid"), "batch").alias("_r"))
        return newest.select(*self.identity, "_r.*").select(*self.columns, "valid")

    def take(self, changes: DataFrame, batch: int) -> DataFrame:
        """Take in a batch's new, changed or void (not ``valid``) candidates.

        Returns the alerts that this changes: to send if ``valid``, else to withdraw.
        """
        self.candidates.write(changes, batch)
        starts = self.candidates.read().where(F.col("batch") == batch).groupBy(*self.keys).agg(F.min("t").alias("start")).persist()
        first = starts.agg(F.min("start")).first()[0]
        if first is None:
            self.sent.write(changes.limit(0), batch)
            starts.unpersist()
            return self.changes(batch)
        known = self.candidates.read(first).where(F.col("batch") <= batch)
        open_ = self._newest(known.join(starts, self.keys).where("t >= start").select(*known.columns)).where("valid")
        past = self.sent.read(first - self.cooldown_us).where(F.col("batch") < batch).join(starts, self.keys)
        # Alerts taken over from an earlier run have no word on validity, and hold others back too.
        past = past.where(F.col("t") > F.col("start") - self.cooldown_us).persist()
        leads = self._newest(past.where("t < start")).where("valid is null or valid").withColumn("valid", F.lit(None).cast("boolean"))
        before = self._newest(past.where("t >= start")).where("valid")
        now = cooldown(leads.union(open_), self.keys, F.col("t"), self.order, self.ids, self.cooldown_us).where("valid")
        # Those in both are as they were; of the others, a withdrawn one may be sent anew with other figures.
        diff = now.withColumn("_now", F.lit(1)).union(before.withColumn("_now", F.lit(0)))
        alone = diff.groupBy(*self.columns).agg(F.sum("_now").alias("_now"), F.count("*").alias("_n")).where("_n = 1")
        last = alone.groupBy(*self.identity).agg(F.max_by(F.struct(*self.rest, "_now"), "_now").alias("_r"))
        self.sent.write(last.select(*self.identity, "_r.*").withColumn("valid", F.col("_now") == 1), batch)
        past.unpersist()
        starts.unpersist()
        return self.changes(batch)

    def changes(self, batch: int) -> DataFrame:
        """What a batch changed."""
        return self.sent.read().where(F.col("batch") == batch).drop("batch")

    def current(self) -> DataFrame:
        """All alerts that stand."""
        return self._newest(self.sent.read()).where("valid").drop("valid")

    def state(self) -> DataFrame:
        """When each key last sent an alert: what another run needs to go on from here."""
        return self.current().groupBy(*self.keys).agg(F.max("t").alias("t"))

    def resume(self, state: DataFrame) -> None:
        """Go on from the last alerts of another run (the keys and ``t``), without sending them again."""
        kinds = {f.name: f.dataType for f in self.sent.fields}
        rest = [F.lit(None).cast(kinds[c]).alias(c) for c in (*self.columns, "valid") if c not in (*self.keys, "t")]
        self.sent.write(state.select(*self.keys, "t", *rest), -2)
