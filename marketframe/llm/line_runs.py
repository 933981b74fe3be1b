"""Removal of lines that other documents have already.

The lines seen so far are kept as sorted runs of hashes, level by level. Each new batch of
documents is anti-joined with the runs by merging, and what is left becomes a run of its
own. When a level has ``fanout`` runs, they are compacted into one run of the next level. So
a batch meets few runs, however many came before, and a hash is rewritten once a level.

Runs are bucketed tables, so a join moves only the new batch's hashes. All work is done by
built-in functions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import durable

_HASH = ["line", "check"]  # two numbers for a line: one alone would make strangers equal in large corpora
_SPACES = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LAST = (1 << 63) - 1


class LineRuns:
    """The sorted runs of one store of lines. They are tables in the session's warehouse."""

    def __init__(self, spark: SparkSession, fanout: int = 2):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def write(self, lines: DataFrame, level: int) -> DataFrame:
        """Write distinct lines as a run of a level."""
        name = f"line_run_{uuid.uuid4().hex}"
        (
            lines.repartition(self.buckets, *_HASH).write.format("parquet")
            .bucketBy(self.buckets, *_HASH).sortBy(*_HASH).saveAsTable(name)
        )
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(name)
        return self.spark.table(name)

    def add(self, lines: DataFrame) -> DataFrame:
        """Add distinct lines (``line``, ``check``, ``owner``), less those that a run has; returns what was added."""
        known = [self.spark.table(name).select(*_HASH) for level in self.levels for name in level]
        return self.write(reduce(lambda left, run: left.join(run, _HASH, "left_anti"), known, lines), 0)

    def compact(self) -> None:
        """Merge the runs of every full level into one run of the next."""
        for level, names in enumerate(self.levels):
            if len(names) >= self.fanout:
                self.write(reduce(DataFrame.union, map(self.spark.table, names)), level + 1)
                self.levels[level] = []
                self.drop(names)

    def drop(self, names: list[str] | None = None) -> None:
        """Drop the tables of some runs, or of all."""
        for name in names or [name for level in self.levels for name in level]:
            self.spark.sql(f"DROP TABLE {name}")


def _document(key: str, text: str) -> dict[str, Column]:
    """What tells rows apart. Rows without a key are one document that comes last."""
    return {"_doc": F.coalesce(F.col(key).cast("long"), F.lit(_LAST)), "_row": F.xxhash64(text)}


def line_keys(docs: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """The hashes of all lines with at least ``least`` characters, and where each is (``at``, from 0).

    White space at both ends and the case of A-Z make no difference.
    """
    plain = F.translate(text, _CAPITALS, _CAPITALS.lower())
    lines = docs.select(*(c.alias(name) for name, c in _document(key, text).items()), F.posexplode(F.split(plain, "\n")).alias("at", "own"))
    own = F.btrim("own", F.lit(_SPACES))
    return lines.where(F.length(own) >= least).select("_doc", "_row", "at", F.xxhash64(own).alias("line"), F.xxhash64(F.lit(1), own).alias("check"))


def repeated_lines(docs: DataFrame, runs: LineRuns, key: str = "doc_id", text: str = "text", least: int = 10) -> DataFrame:
    """The lines that a batch of documents should lose: those in earlier batches or in a smaller key of this one.

    Adds the batch's other lines to ``runs``. Returns a row for each text that loses any, for
    ``cut_lines``. ``key`` is a whole number.
    """
    lines = durable(line_keys(docs, key, text, least))
    own = runs.add(lines.groupBy(*_HASH).agg(F.min("_doc").alias("owner")))
    # The document is part of the join's key, so a line that is everywhere is dealt over all tasks.
    lost = lines.join(own.withColumnRenamed("owner", "_doc"), [*_HASH, "_doc"], "left_anti")
    found = durable(lost.groupBy("_doc", "_row").agg(F.sort_array(F.collect_set("at")).alias("_lost")))
    runs.compact()
    return found


def cut_lines(docs: DataFrame, lost: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the lines in ``lost``, with ``n_lines`` before and ``n_dropped``.

    A null text is an empty one, and an empty text is one empty line. Columns that have the
    names of the added ones are replaced.
    """
    def rest(lines: Column) -> Column:
        """The stretches between lost lines, put together."""
        starts = F.concat(F.array(F.lit(0)), F.transform("_lost", lambda at: at + 1))
        ends = F.concat(F.col("_lost"), F.array(F.size(lines)))
        return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a)))

    whole = F.coalesce(text, F.lit(""))
    # A transform over one element splits the text once, not once for each stretch.
    kept = F.transform(F.array(F.split(whole, "\n")), lambda lines: F.array_join(rest(lines), "\n"))[0]
    joined = docs.withColumns(_document(key, text)).join(lost, ["_doc", "_row"], "left")
    return joined.withColumns({
        "n_lines": F.length(whole) - F.length(F.replace(whole, F.lit("\n"))) + F.lit(1).cast("long"),
        "n_dropped": F.coalesce(F.size("_lost"), F.lit(0)).cast("long"),
        text: F.when(F.col("_lost").isNull(), whole).otherwise(kept),
    }).drop("_doc", "_row", "_lost")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 10, batches: int = 5) -> DataFrame:
    """Keep each line only in the document with the smallest key that has it.

    The documents are taken in ``batches`` ranges of keys, smallest first. Lines of less than
    ``least`` characters stay everywhere. Rows that share a key are one document, and so are
    rows without a key, which come last. Repeats inside a document stay. See ``cut_lines``
    for the columns.
    """
    runs = LineRuns(docs.sparkSession)
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(docs.agg(F.percentile_approx(F.col(key).cast("long"), shares)).first()[0] or []))
    low, lost = None, []
    for cut in [*cuts, None]:
        part = docs if low is None else docs.where((F.col(key) > low) | F.col(key).isNull() if cut is None else F.col(key) > low)
        lost.append(repeated_lines(part if cut is None else part.where(F.col(key) <= cut), runs, key, text, least))
        low = cut
    runs.drop()
    return cut_lines(docs, reduce(DataFrame.union, lost), key, text)
