"""Sharding along a Hilbert curve.

Rows are placed on a grid of several metadata dimensions, ordered by the grid cell's
position on a Hilbert curve and cut into runs of equal length. Neighbours on the curve are
close in every dimension, so each run covers a narrow range of all of them and a reader
that filters on any dimension can skip most files.

Everything is DataFrame operations. The global position of a row is the sum of three
counts (cells before its cell, buckets before its bucket, rows before it in the bucket), so
no task sorts the table, or even one crowded cell.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CELL, _BUCKET, _ROWS, _BEFORE, _START, _TOTAL, _AT = (f"_hilbert_{x}" for x in "cell bucket rows before start total at".split())


def curve_positions(dims: int, bits: int) -> list[int]:
    """Hilbert position of every cell of a grid with ``2**bits`` steps in ``dims`` dimensions.

    Cells are listed in row-major order. The grid's size is fixed by the arguments.
    """
    def position(cell: tuple[int, ...]) -> int:
        # Undo the reflections and exchanges of each level, coarsest first, then read the
        # Gray-coded bits across the dimensions.
        x = list(cell)
        for level in range(bits - 1, 0, -1):
            low = (1 << level) - 1
            for i in range(dims):
                if x[i] >> level & 1:
                    x[0] ^= low
                else:
                    swap = (x[0] ^ x[i]) & low
                    x[0] ^= swap
                    x[i] ^= swap
        gray = 0
        for level in range(bits - 1, -1, -1):
            for value in x:
                gray = gray << 1 | value >> level & 1
        plain = 0
        while gray:
            plain ^= gray
            gray >>= 1
        return plain

    return [position(cell) for cell in itertools.product(range(1 << bits), repeat=dims)]


def text_rank(column: str) -> Column:
    """A number that orders texts by their first six bytes."""
    return F.conv(F.substring(F.rpad(F.hex(column), 12, "0"), 1, 12), 16, 10).cast("double")


def _steps(df: DataFrame, dims: list[Column], bits: int) -> list[Column]:
    """Each dimension as a step from 0 to ``2**bits - 1``, cut at approximate quantiles."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.select(*(F.percentile_approx(d.cast("double"), shares, 1000) for d in dims)).first()
    return [
        sum((F.coalesce(d.cast("double") > cut, F.lit(False)).cast("int") for cut in found or []), F.lit(0))
        for d, found in zip(dims, cuts)
    ]


def hilbert_shards(df: DataFrame, key: str, dims: list[Column], shards: int, bits: int = 4, buckets: int = 1024) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``), ``slot`` (position in it, from 0) and ``curve``.

    Shard sizes differ by one row at most. ``dims`` are numeric columns; a null counts as
    the lowest step. ``curve`` is the cell's position on the curve. Rows of one cell are
    ordered by a hash of ``key``, then by ``key``; rows with equal keys, repeated rows
    included, keep a place each. Columns that have the names of the added ones are
    replaced. An empty table stays empty.
    """
    index = 0
    for step in _steps(df, dims, bits):
        index = index * (1 << bits) + step
    placed = df.withColumns({
        _CELL: F.element_at(F.lit(curve_positions(len(dims), bits)), (index + 1).cast("int")),
        _BUCKET: F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"),
    })
    sizes = placed.groupBy(_CELL, _BUCKET).agg(F.count("*").alias(_ROWS))
    earlier = (Window.unboundedPreceding, -1)
    cells = sizes.groupBy(_CELL).agg(F.sum(_ROWS).alias(_ROWS)).select(
        _CELL,
        F.coalesce(F.sum(_ROWS).over(Window.orderBy(_CELL).rowsBetween(*earlier)), F.lit(0)).alias(_START),
        F.sum(_ROWS).over(Window.partitionBy()).alias(_TOTAL),
    )
    before = F.sum(_ROWS).over(Window.partitionBy(_CELL).orderBy(_BUCKET).rowsBetween(*earlier))
    offsets = (
        sizes.select(_CELL, _BUCKET, F.coalesce(before, F.lit(0)).alias(_BEFORE))
        .join(F.broadcast(cells), _CELL)  # a row per grid cell at most
        .select(_CELL, _BUCKET, (F.col(_START) + F.col(_BEFORE)).alias(_START), _TOTAL)
    )
    inside = F.row_number().over(Window.partitionBy(_CELL, _BUCKET).orderBy(key))
    return (
        placed.join(offsets, [_CELL, _BUCKET])
        .withColumn(_AT, F.col(_START) + inside - 1)
        .withColumn("shard", F.expr(f"int({_AT} * {shards} div {_TOTAL})"))
        .withColumn("slot", F.expr(f"{_AT} - (shard * {_TOTAL} + {shards - 1}) div {shards}"))
        .withColumn("curve", F.col(_CELL))
        .drop(_CELL, _BUCKET, _START, _TOTAL, _AT)
    )


def write_shards(sharded: DataFrame, path: str, files: int) -> None:
    """Write one folder per shard below ``path``, in curve order, in about ``files`` files."""
    (
        sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )
