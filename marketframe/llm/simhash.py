"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; similar texts differ in few of them. Two fingerprints link when
they differ in at most four bits, and linked documents form groups.

Candidates come from the pigeonring principle. Cut the 64 bits into five segments on a
ring. If two fingerprints differ in at most four bits, then from some segment on every
chain of consecutive segments stays within its proportional share of the four: the first
segment is equal (share 0.8), the first two differ in at most one bit (1.6), the first
three in at most two (2.4). So the second segment has an equal half, and the third an equal
third. These equal pieces make up a join key of about 23 bits; 30 such keys (5 starts, 2
halves, 3 thirds) miss no pair. The budgets of all chains are checked before the full
Hamming distance.

Documents with equal fingerprints are one class, and only class representatives are
compared, so copies never form pairs. A large group of near copies has many fingerprints
that link with each other. Its members are first compared with a few pivots per join key and
merged; the join of all pairs then returns only links between groups that are still apart.

All joins are merge joins: every side grows with the corpus, and a broadcast would pass
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import durable
from marketframe.llm.components import connected_components

MAX_BITS = 4
PIVOT_ORDERS = (0, 0x5555555555555555, 0x3333333333333333)  # bits turned over before sorting
_SEGMENTS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]  # first bit, bits
_ROWS_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text's word shingles: a bit is set if over half the hashes set it.

    Words are parted by ASCII white space, letters A-Z lower-cased. A text of fewer words
    than ``shingle`` is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n]
    cuts = map(joined.__getitem__, map(slice, starts.tolist(), ends[-n:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, cuts, repeat(42)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _ROWS_AT_ONCE):
        part = hashes[at:at + _ROWS_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(len(part), 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def with_fingerprints(df: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a signed long."""
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            bits = [fingerprint(x, shingle) for x in batch.cast(pa.binary()).to_pylist()]
            yield pa.array(np.array(bits, np.uint64).view(np.int64))

    return df.withColumn("fingerprint", F.arrow_udf(hashed, "long")(F.col(text)))


def _mask(first: int, bits: int) -> int:
    """``bits`` ones from bit ``first`` on, as a signed long."""
    mask = ((1 << bits) - 1) << first
    return mask - (1 << 64) if mask >> 63 else mask


def _parts(segment: int, parts: int) -> list[int]:
    """Masks of a segment's near-equal parts."""
    first, bits = _SEGMENTS[segment % 5]
    cuts = [first + bits * i // parts for i in range(parts + 1)]
    return [_mask(a, b - a) for a, b in zip(cuts, cuts[1:])]


def key_masks() -> list[int]:
    """The bits that each of the 30 join keys takes."""
    return [
        _parts(i, 1)[0] | half | third
        for i in range(5) for half in _parts(i + 1, 2) for third in _parts(i + 2, 3)
    ]


def _within_chain_budgets(differing: Column) -> Column:
    """Whether some segment starts chains that all keep to their share of the four bits."""
    found = F.lit(False)
    for start in range(5):
        kept, chain = F.lit(True), 0
        for length in range(1, 5):
            chain |= _parts(start + length - 1, 1)[0]
            kept = kept & (F.bit_count(differing.bitwiseAND(F.lit(chain))) <= MAX_BITS * length // 5)
        found = found | kept
    return found


def _listed_masks() -> Column:
    return F.array(*map(F.lit, key_masks()))


def with_join_keys(classes: DataFrame) -> DataFrame:
    """``classes`` once for each join key: ``number`` of the key, and its ``bits``."""
    keys = F.transform(_listed_masks(), lambda m: m.bitwiseAND(F.col("fingerprint")))
    return classes.select("fingerprint", "component", F.posexplode(keys).alias("number", "bits"))


def _linked() -> Column:
    """Whether ``a`` and ``b`` share a join key and link, at the first of the keys that they share."""
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    earlier = F.exists(F.slice(_listed_masks(), 1, F.col("a.number")), lambda m: m.bitwiseAND(differing) == 0)
    return (
        (F.col("a.number") == F.col("b.number")) & (F.col("a.bits") == F.col("b.bits")) & (differing != 0)
        & _within_chain_budgets(differing) & (F.bit_count(differing) <= MAX_BITS) & ~earlier
    )


def pivot_links(classes: DataFrame) -> DataFrame:
    """Links ``src``, ``dst`` from each fingerprint to a few pivots of each join key.

    The pivots are the first and the last fingerprint in some orders. So the links grow with
    the number of fingerprints, however many of them are alike.
    """
    keyed = with_join_keys(classes)
    ends = [end(F.col("fingerprint").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order)) for order in PIVOT_ORDERS for end in (F.min, F.max)]
    pivots = (
        keyed.groupBy("number", "bits").agg(F.count("*").alias("n"), F.array(*ends).alias("ends")).where("n > 1")
        .select("number", "bits", F.explode(F.array_distinct("ends")).alias("fingerprint"))
    )
    return keyed.alias("a").join(pivots.alias("b").hint("merge"), _linked()).select(F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst"))


def remaining_links(classes: DataFrame) -> DataFrame:
    """All links between fingerprints of different components, as components ``src``, ``dst``."""
    a, b = with_join_keys(classes).alias("a"), with_join_keys(classes).alias("b")
    apart = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.col("a.component") != F.col("b.component"))
    return a.join(b.hint("merge"), apart & _linked()).select(F.col("a.component").alias("src"), F.col("b.component").alias("dst"))


def merge_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with the components that ``links`` join made one."""
    merged = connected_components(links).withColumnRenamed("component", "lower")
    return durable(
        classes.join(merged.hint("merge"), classes["component"] == merged["node"], "left")
        .select("fingerprint", "rep", F.coalesce("lower", "component").alias("component"))
    )


def group_fingerprints(classes: DataFrame) -> DataFrame:
    """The smallest ``rep`` that links reach from each ``fingerprint``, as ``component_id``.

    ``classes`` has one row per ``fingerprint`` with its representative ``rep``.
    """
    classes = classes.select("fingerprint", "rep", F.col("fingerprint").alias("component"))
    classes = merge_components(classes, pivot_links(classes))
    classes = merge_components(classes, remaining_links(classes))
    names = classes.groupBy("component").agg(F.min("rep").alias("component_id"))
    return classes.join(names.hint("merge"), "component").select("fingerprint", "component_id")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key that links reach, the document's own included. Null
    and empty texts have fingerprint zero and link like any other. Repeated rows stay. Rows
    whose key is null belong to their fingerprint's group as well, without naming it; a
    group of null keys only has a null ``component_id``.
    """
    prints = durable(with_fingerprints(df.select(key, text), shingle, text).select(key, "fingerprint"))
    classes = durable(prints.groupBy("fingerprint").agg(F.min(key).alias("rep")))
    return prints.join(group_fingerprints(classes).hint("merge"), "fingerprint").select(key, "fingerprint", "component_id")


def first_of_groups(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """One whole row of ``df`` for each near-duplicate group: the one with the smallest key.

    Null keys come last, and a hash of the row settles ties, so a group without keys keeps a
    row as well. Rows that are equal in every column count as one.
    """
    rows = df.withColumn("_row", F.struct(F.xxhash64(*df.columns).alias("a"), F.xxhash64(F.lit(1), *df.columns).alias("b")))
    prints = with_fingerprints(rows.select(key, text, "_row"), shingle, text)
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col("_row").alias("row"))
    classes = durable(prints.groupBy("fingerprint").agg(F.min(order).alias("rep")))
    firsts = group_fingerprints(classes).select(F.col("component_id.row").alias("_row"))
    return rows.join(firsts.hint("merge"), "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
