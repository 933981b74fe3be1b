"""Ranked search for words, with equal documents scored once.

For a set of queries, only their own terms matter. Restricted to these, a document is a bag:
how often it has each term, and its length as the score sees it. Documents with equal bags
are one class. Classes are found by hash, and equal in every count. Each is scored once for
all queries, and the best classes are expanded into their documents, smallest key first.

All scores are whole numbers, so a ranking does not depend on how the work is divided.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.common import durable
from marketframe.llm.contamination import words

_CELLS = 2_000_000  # numbers of a table that is multiplied at once
_LAST = (1 << 63) - 1


def term_bags(docs: DataFrame, vocabulary: list[bytes], key: str, text: str) -> DataFrame:
    """Each document's key, number of terms (``n``) and ``bag``: sorted pairs of term number and count, packed."""
    numbers = {term: i for i, term in enumerate(vocabulary)}

    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, bags = [], []
            for x in batch:
                found = words(x.as_py())
                own = Counter(map(numbers.get, found))
                del own[None]
                sizes.append(len(found))
                bags.append(np.array(sorted(own.items()), np.int32).tobytes())
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], names=["n", "bag"])

    packed = F.arrow_udf(pack, "struct<n:long,bag:binary>")(F.col(text).cast("binary"))
    return docs.select(F.col(key).alias("key"), packed.alias("b")).select("key", "b.*").where("n > 0")


def document_counts(bags: DataFrame, terms: int) -> np.ndarray:
    """In how many bags each term is."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(terms, np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch[0].to_pylist()), np.int32).reshape(-1, 2)
            seen += np.bincount(pairs[:, 0], minlength=terms)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["term", "n"])

    out = np.zeros(terms, np.int64)
    for r in bags.select("bag").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        out[r["term"]] = r["n"]
    return out


def best_classes(classes: DataFrame, weights: np.ndarray, queries: np.ndarray, top: int) -> DataFrame:
    """The ``top`` best classes of each task for each query: ``query``, ``score``, and the class's ``hash`` and ``first``.

    ``weights`` has a number for each term, ``queries`` a column for each query: how often it
    has each term. Equal scores are ordered by ``first``.
    """
    # Floating point is exact for whole numbers below 2**53, and much faster.
    exact = float(weights.max(initial=0)) * 1e6 * float(queries.sum(0).max(initial=0)) < 2 ** 53
    table = (queries * weights[:, None]).astype(np.float64 if exact else np.int64)
    at_once = max(1, _CELLS // max(1, *queries.shape))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0, queries.shape[1]), np.int64)
        for batch in batches:
            for part in (batch.slice(i, at_once) for i in range(0, len(batch), at_once)):
                bags = part["bag"].to_pylist()
                terms, counts = np.frombuffer(b"".join(bags), np.int32).reshape(-1, 2).astype(np.int64).T
                owner = np.repeat(np.arange(len(bags)), np.fromiter(map(len, bags), np.int64, len(bags)) // 8)
                values = np.zeros((len(bags), len(weights)), table.dtype)
                values[owner, terms] = 1_000_000_000 * counts // (1000 * counts + 12 * part["m"].to_numpy()[owner])
                own = (values @ table).astype(np.int64)
                names = [np.broadcast_to(part[c].to_numpy()[:, None], own.shape) for c in ("first", "hash")]
                held = np.concatenate([held, np.stack([own, *names])], axis=1)
                order = np.lexsort((held[1], -held[0]), axis=0)[:top]
                held = np.take_along_axis(held, order[None], axis=1)
        good = held[0] > 0
        query = np.broadcast_to(np.arange(held.shape[2]), good.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x[good]) for x in (query, *held)], names=["query", "score", "first", "hash"])

    return classes.select("first", "hash", "m", "bag").mapInArrow(score, "query long, score long, first long, hash long")


def search(docs: DataFrame, items: DataFrame, top: int = 20, key: str = "doc_id", item: str = "item_id",
           text: str = "text", block: int = 1_000) -> DataFrame:
    """The ``top`` documents for each item, by how well they match its text: ``item``, ``rank``, ``key``, ``score``.

    Terms are runs of digits, letters A-Z in any case and characters beyond ASCII. A term
    that is in few documents weighs more, more of it in a document adds less each time, and
    longer documents count it less. Documents without a common term aren't returned. Ranks
    start at 1; equal scores are ordered by key, and documents without a key come last.
    Repeated rows are documents and items of their own. Null texts have no terms.

    ``key`` is a whole number. Items are searched for in blocks of ``block``, each of which
    reads the documents once.
    """
    spark, found = docs.sparkSession, []
    asked = durable(items.select(F.col(item).alias("item"), F.col(text).cast("binary").alias("text"), F.monotonically_increasing_id().alias("number")))
    blocks = max(1, -(-asked.count() // block))
    for i in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == i).orderBy("number").collect()
        terms = [Counter(words(r["text"])) for r in own]
        vocabulary = sorted({term for t in terms for term in t})
        numbers = {term: j for j, term in enumerate(vocabulary)}
        queries = np.zeros((len(vocabulary), len(own)), np.int64)
        for j, t in enumerate(terms):
            for term, n in t.items():
                queries[numbers[term], j] = n

        bags = durable(term_bags(docs, vocabulary, key, text))
        count, length = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in document_counts(bags, len(vocabulary)).tolist()], np.int64)
        same = Window.partitionBy("hash", "m", "bag").orderBy("order")
        members = durable(
            bags.where(F.length("bag") > 0)
            .select("key", "bag", F.coalesce(F.col("key").cast("long"), F.lit(_LAST)).alias("order"),
                    (75 + F.floor(F.expr(f"(25 * n * {count}) div {max(1, length)}"))).alias("m"))
            .withColumn("hash", F.xxhash64("m", "bag"))
            # No more than the first ones of a class can be in a result, so others stay in their tasks.
            .withColumn("place", F.row_number().over(same)).where(F.col("place") <= top)
            .withColumn("first", F.min("order").over(same))
        )
        best = best_classes(members.where("place = 1"), weights, queries, top)
        ranked = Window.partitionBy("query").orderBy(F.desc("score"), "first")
        best = best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).drop("rank")
        names = spark.createDataFrame([(j, r["item"]) for j, r in enumerate(own)], f"query long, item {asked.schema['item'].dataType.simpleString()}")
        documents = Window.partitionBy("query").orderBy(F.desc("score"), "order")
        found.append(
            best.join(members.select("hash", "first", "order", "key"), ["hash", "first"])
            .withColumn("rank", F.row_number().over(documents)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "query").select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
        )
    return reduce(DataFrame.union, found)
