"""Per-key cooldown: emit a candidate unless an earlier *emitted* one is too close.

The rule is a recurrence on the last emitted row, so it cannot be written with lag,
session windows or fixed buckets alone. The batch form is exact and never sends one key
to one task:

1. Candidates of one key sharing a timestamp can emit at most one row (the first in
   order), so they are reduced to that row, with partial aggregation before the shuffle.
2. Time is cut into chunks of ``chunk_buckets`` cooldown widths. Each (key, chunk) is
   summarised in parallel: an incoming "last emitted" time only matters through which of
   the chunk's first-cooldown-width candidates it lets through first, so the chunk maps
   every incoming state to one of a few outgoing states (the last emission on that path).
3. Per key, the chunk summaries — one small row per chunk, as many as the key's time
   span allows, not as many as it has rows — are chained in time order to find each
   chunk's true incoming state.
4. Each (key, chunk) replays its fold from that state in parallel and emits its rows.

The rows of step 1 are written to the checkpoint folder, since the later steps read them
more than once; so whatever the candidates come from is worked out once.

A cooldown of zero or less suppresses nothing, and no fold is run at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from marketframe.sources.sinks import checkpoint_root

DEFAULT_CHUNK_BUCKETS = 1024
_LONGS = pa.list_(pa.int64())


def fold_emitted(times: np.ndarray, cooldown: int, last: int | None = None) -> np.ndarray:
    """Mask of emitted entries among sorted ``times`` given the last emitted time before them."""
    keep = np.zeros(len(times), dtype=bool)
    following = np.searchsorted(times, times + cooldown, side="left")
    i = 0 if last is None else int(np.searchsorted(times, last + cooldown, side="left"))
    while i < len(times):
        keep[i] = True
        i = int(following[i])
    return keep


def _last_on_path(times: np.ndarray, cooldown: int) -> np.ndarray:
    """For each candidate j: the last candidate on the greedy path that emits j first."""
    n = len(times)
    nxt = np.searchsorted(times, times + cooldown, side="left")
    last = np.where(nxt < n, nxt, np.arange(n))
    while (further := last[last]).tolist() != last.tolist():  # each pass doubles the steps followed
        last = further
    return last


def chunk_summary(times: np.ndarray, start: int, cooldown: int) -> tuple[list[int], list[int | None]]:
    """How a chunk starting at ``start`` maps an incoming last-emitted time to an outgoing one.

    Only candidates in the chunk's first cooldown width can be held back by an incoming
    emission. Incoming ``e`` selects class ``entry_class(bounds, e)``: class i < head means
    candidate i emits first, class ``head`` means the first candidate after that width
    does. ``outs[class]`` is the last time emitted in the chunk on that path.
    """
    head = int(np.searchsorted(times, start + cooldown, side="left"))
    last = _last_on_path(times, cooldown)
    bounds = [int(t) - cooldown for t in times[:head]]
    outs = [int(times[last[f]]) if f < len(times) else None for f in range(head + 1)]
    # Paths that meet end alike: neighbouring classes with the same outcome are one class,
    # so a summary keeps one entry per distinct outcome, not per candidate.
    kept_bounds, kept_outs = [], []
    for i, out in enumerate(outs):
        if kept_outs and kept_outs[-1] == out:
            if i < head:
                kept_bounds[-1] = bounds[i]
            else:
                kept_bounds.pop()
            continue
        kept_outs.append(out)
        if i < head:
            kept_bounds.append(bounds[i])
    return kept_bounds, kept_outs


def entry_class(bounds, e: int | None) -> int:
    return 0 if e is None else int(np.searchsorted(np.asarray(bounds, dtype=np.int64), e, side="left"))


def cooldown(df: DataFrame, keys: list[str], time_us: Column, order: list[str], ids: list[str],
             cooldown_us: int, chunk_buckets: int = DEFAULT_CHUNK_BUCKETS) -> DataFrame:
    """Rows of ``df`` that survive the cooldown within each key.

    ``time_us`` is the candidate time in microseconds; ``order`` and then ``ids`` break ties
    among equal times (the first is the one that may emit).
    """
    if cooldown_us <= 0:
        return df
    span = cooldown_us * max(2, int(chunk_buckets))
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*dict.fromkeys(order + ids))
    first = df.withColumn("_t", time_us).groupBy(*keys, "_t").agg(F.min_by(F.struct(*others), rank).alias("_r"))
    checkpoint_root(df.sparkSession)
    first = first.select(*keys, "_t", F.floor(F.col("_t") / F.lit(span)).cast("long").alias("_chunk"), "_r").checkpoint()
    key_fields = [f for f in first.schema.fields if f.name in keys]
    longs = ArrayType(LongType())

    summary_schema = StructType(key_fields + [StructField("_chunk", LongType()), StructField("_bounds", longs),
                                              StructField("_outs", longs)])

    def summarise(group: pa.Table) -> pa.Table:
        chunk = group["_chunk"][0].as_py()
        bounds, outs = chunk_summary(np.sort(group["_t"].to_numpy()), chunk * span, cooldown_us)
        row = {**{k: [group[k][0].as_py()] for k in keys}, "_chunk": [chunk], "_bounds": [bounds], "_outs": [outs]}
        return pa.table([pa.array(v, t) for v, t in zip(row.values(), [*(group.schema.field(k).type for k in keys), pa.int64(), _LONGS, _LONGS])], list(row))

    times_only = first.drop("_r")
    summaries = times_only.groupBy(*keys, "_chunk").applyInArrow(summarise, summary_schema)

    incoming_schema = StructType(key_fields + [StructField("_chunk", LongType()), StructField("_in", LongType())])

    def chain(group: pa.Table) -> pa.Table:
        group = group.sort_by("_chunk")
        e, ins = None, []
        for bounds, outs in zip(group["_bounds"].to_pylist(), group["_outs"].to_pylist()):
            ins.append(e)
            out = outs[entry_class(bounds, e)]
            e = e if out is None else out
        return group.select([*keys, "_chunk"]).append_column("_in", pa.array(ins, pa.int64()))

    incoming = summaries.groupBy(*keys).applyInArrow(chain, incoming_schema)

    out_schema = StructType(key_fields + [StructField("_t", LongType(), True)])

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("_t")
        return group.select([*keys, "_t"]).filter(pa.array(fold_emitted(group["_t"].to_numpy(), cooldown_us, group["_in"][0].as_py())))

    emitted = (
        times_only.join(incoming, [*keys, "_chunk"], "inner")
        .groupBy(*keys, "_chunk").applyInArrow(run, out_schema)
    )
    return first.join(emitted, [*keys, "_t"], "left_semi").select(*keys, "_r.*").select(*df.columns)
