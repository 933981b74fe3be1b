"""Benchmark decontamination.

A window is a run of words of a benchmark item. The set of all windows goes to every
executor, each text is scanned once for them, and every word inside a found window counts
as hit. Windows are compared as whole word sequences, so a hit is never a hash collision.

The set is sent in blocks of bounded size. A benchmark that needs several blocks takes as
many scans, which add their hits to one another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import written

#: Letters A-Z become a-z; digits, a-z and bytes of non-ASCII characters stay; others part words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_SPANS = "array<struct<item:string,start:int,end:int>>"


def words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of digits, letters and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


def item_windows(items: DataFrame, size: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """Each distinct window (``words`` joined by spaces, ``length``) with its ``items``.

    An item shorter than ``size`` is one window; an item without words has none.
    """
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for w in map(words, batch.cast(pa.binary()).to_pylist()):
                n = min(size, len(w))
                found.append([{"words": b" ".join(w[i:i + n]), "length": n} for i in range(len(w) - n + 1) if n])
            yield pa.array(found, pa.list_(pa.struct([("words", pa.binary()), ("length", pa.int32())])))

    windows = F.arrow_udf(cut, "array<struct<words:binary,length:int>>")
    return (
        items.select(F.col(key).cast("string").alias("item"), F.explode(windows(F.col(text))).alias("w"))
        .groupBy("w.words", "w.length").agg(F.collect_set(F.coalesce("item", F.lit(""))).alias("items"))
    )


def _spans(text: bytes | None, windows: dict[bytes, list[str]], lengths: list[int]) -> list[dict]:
    """Spans of the windows in a text; runs of overlapping windows of an item are one span."""
    w = words(text)
    joined = b" ".join(w)
    ends = np.cumsum(np.fromiter(map(len, w), np.int64, len(w)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]) if w else ends
    spans: list[dict] = []
    for n in lengths:
        if n > len(w):
            continue
        cuts = map(slice, starts[:len(w) - n + 1].tolist(), ends[n - 1:].tolist())
        last: dict[str, dict] = {}
        for at, window in enumerate(map(joined.__getitem__, cuts)):
            if window in windows:
                for item in windows[window]:
                    if item in last and at <= last[item]["end"]:
                        last[item]["end"] = at + n
                    else:
                        last[item] = {"item": item, "start": at, "end": at + n}
                        spans.append(last[item])
    return spans


def find_contamination(df: DataFrame, windows: DataFrame, text: str = "text", block: int = 200_000) -> DataFrame:
    """Add what each whole text shares with the benchmark.

    ``n_words`` words of the text, ``n_hit`` of them inside a found window, ``items`` the
    sorted ids of the items found, ``hits`` the spans of words (``item``, ``start``,
    ``end``). ``windows`` is what ``item_windows`` returns; at most about ``block`` of them
    are sent to the executors at once. A larger benchmark takes a pass over the texts for each
    block, and the hits so far are written in between. Null and empty texts have no words and no hits.
    Columns that have the names of the added ones are replaced.
    """
    blocks = -(-windows.count() // block)
    number = F.pmod(F.xxhash64("words"), F.lit(max(1, blocks)))
    df = df.withColumn("hits", F.array().cast(_SPANS))
    for i in range(blocks):
        rows = windows.where(number == i).collect()
        sent = df.sparkSession.sparkContext.broadcast({bytes(r["words"]): r["items"] for r in rows})
        df = df.withColumn("hits", F.concat("hits", F.arrow_udf(_scanner(sent, sorted({r["length"] for r in rows})), _SPANS)(F.col(text))))
        if i < blocks - 1:
            df = written(df)
            sent.unpersist()

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(words(x)) for x in texts.cast(pa.binary()).to_pylist()], pa.int64())

    inside = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["end"] - 1)))
    return df.withColumn("n_words", F.arrow_udf(count, "long")(F.col(text))).withColumns({
        "n_hit": F.size(F.array_distinct(inside)).cast("long"),
        "items": F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"]))),
    })


def _scanner(sent: Broadcast, lengths: list[int]):
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            yield pa.array([_spans(x, sent.value, lengths) for x in batch.cast(pa.binary()).to_pylist()], kind)

    return scan


def is_contaminated(percent: int = 5) -> Column:
    """Whether at least ``percent`` percent of the words, and at least one, are hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)


def cut_hits(df: DataFrame, text: str = "text") -> DataFrame:
    """Remove the words inside ``hits`` from the text, with what stands between them."""
    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        out = []
        for raw, spans in zip(texts.cast(pa.binary()).to_pylist(), hits.to_pylist()):
            if spans:
                at = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_WORD_BYTES))]
                kept, done = b"", 0
                for start, end in sorted((s["start"], s["end"]) for s in spans):
                    kept += raw[done:at[start][0]]
                    done = max(done, at[end - 1][1])
                raw = kept + raw[done:]
            out.append(raw)
        return pa.array(out, pa.binary()).cast(pa.string())

    return df.withColumn(text, F.arrow_udf(cut, "string")(F.col(text), F.col("hits")))
