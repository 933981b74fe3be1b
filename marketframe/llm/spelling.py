"""Groups of spelling variants.

Words that differ by one inserted, deleted or replaced letter are near. One edit can destroy
only one of two bigrams that don't overlap. So two such bigrams of a word, its pivots, can't
both be missing in a near word. They are the rarest that can be had, chosen among the word's
rare bigrams (its prefix) by dynamic programming. Pivots are looked up in the prefixes of
other words, at the places and word lengths that one edit allows, and every match is
verified. Which of two words has to bring the pivot depends on whose prefix ends first. The
edit is on one side of the shared bigram, so the letters on its other side must be equal.
They are part of the lookup, which keeps common bigrams from matching many strangers.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import durable

_HELD_WORDS = 200_000
#: As Latin-1 bytes, letters are a-z and all from À (0xC0) on; A-Z become a-z, the rest parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_PIVOTS = 2
_PREFIX = 3  # of three bigrams at different places, two don't overlap
#: How length and place of a shared bigram may change from one word to a near one, and whether the start stays.
_SHIFTS = [(0, 0, True), (0, 0, False), (1, 0, True), (1, 1, False), (-1, 0, True), (-1, -1, False)]


def slip(key: int | None, word: bytes, every: int) -> bytes:
    """``word`` (Latin-1) with a letter left out, for one in ``every`` pairs of key and word, as a hash picks them."""
    name = b"" if key is None else b"%d" % key
    number = zlib.crc32(b"%s:%s" % (name, word if word.isascii() else word.decode("latin-1").encode()))
    at = number % len(word)
    return word if number % every else word[:at] + word[at + 1:]


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", slip_every: int = 0, least_length: int = 6) -> DataFrame:
    """How often (``n``) all texts have each ``word`` of at least ``least_length`` letters.

    Words are runs of the letters A-Z, in lower case, and À-ÿ as they are. With
    ``slip_every``, the words are first given typing slips (see ``slip``), which shows how
    well variants are found. Null texts have no words; a null key is written as nothing.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in seen]
            counts = list(seen.values())
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], names=["word", "n"])

        for batch in batches:
            for own, x in zip(batch[0].to_pylist(), batch[1]):
                words = (x.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split()
                if slip_every:
                    for word, n in Counter(words).items():
                        seen[slip(own, word, slip_every)] += n
                else:
                    seen.update(words)
                if len(seen) > _HELD_WORDS:
                    yield flush()
        yield flush()

    return (
        docs.select(key, text).mapInArrow(tally, "word string, n long").where(F.length("word") >= least_length)
        .groupBy("word").agg(F.sum("n").alias("n"))
    )


def pick_pivots(grams: list[tuple[int, int]], count: int = _PIVOTS) -> tuple[int, ...]:
    """Places of ``count`` bigrams that don't overlap and have the least total cost.

    ``grams`` are (place, cost), ordered by place. ``plans`` holds, after each bigram, the
    cheapest choice of every size among those so far.
    """
    none = (float("inf"), ())
    plans = [[(0, ())] + [none] * count]
    for i, (at, cost) in enumerate(grams):
        apart = next((j for j in range(i, 0, -1) if grams[j - 1][0] <= at - 2), 0)
        own = [(plans[apart][m][0] + cost, (*plans[apart][m][1], at)) for m in range(count)]
        plans.append([plans[-1][0], *map(min, plans[-1][1:], own)])
    return plans[-1][count][1]


def signature(word: str, ranks: dict[str, int], costs: dict[str, int]) -> tuple[int, list[tuple[int, int, bool]]]:
    """The rank that a word's prefix ends with, and its bigrams there: (rank, place, whether a pivot).

    All places of the last bigram belong to the prefix, so no repeat of it is missed.
    """
    grams = [word[i:i + 2] for i in range(len(word) - 1)]
    last = sorted(ranks[g] for g in grams)[:_PREFIX][-1]
    prefix = [(at, g) for at, g in enumerate(grams) if ranks[g] <= last]
    pivots = pick_pivots([(at, costs[g]) for at, g in prefix])
    return last, [(ranks[g], at, at in pivots) for at, g in prefix]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, either way round: ``word`` and ``near``.

    ``words`` has distinct words of at least four letters, in ``word``.
    """
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2)))
    # Bigrams of letters: there can't be more than the square of the alphabet.
    found = words.select(gram.alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    ranks, costs = {r["gram"]: i for i, r in enumerate(found)}, {r["gram"]: r["count"] for r in found}

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (word, len(word), last, *gram)
                for word in batch[0].to_pylist() for last, grams in [signature(word, ranks, costs)] for gram in grams
            ]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "size", "last", "gram", "at", "pivot"])

    signed = durable(words.select("word").mapInArrow(sign, "word string, size int, last int, gram int, at int, pivot boolean"))
    kept = F.when(F.col("by.start"), F.expr("substring(word, 1, at)")).otherwise(F.expr("substring(word, at + 3)"))
    shifts = F.explode(F.array(*(F.struct(F.lit(a).alias("size"), F.lit(b).alias("at"), F.lit(c).alias("start")) for a, b, c in _SHIFTS)))
    pivots = signed.where("pivot").select("*", shifts.alias("by")).select(
        "word", "last", "gram", (F.col("size") + F.col("by.size")).alias("size"), (F.col("at") + F.col("by.at")).alias("at"),
        F.col("by.start").alias("start"), F.xxhash64(kept).alias("kept"),
    )
    sides = F.explode(F.array(*(F.struct(F.lit(c).alias("start")) for c in (True, False))))
    others = signed.select("*", sides.alias("by")).select(
        F.col("word").alias("near"), F.col("last").alias("near_last"), "gram", "size", "at", F.col("by.start").alias("start"), F.xxhash64(kept).alias("kept"),
    )
    matches = pivots.join(others, ["gram", "size", "at", "start", "kept"]).where("last <= near_last and word != near and levenshtein(word, near, 1) = 1")
    pairs = matches.select("word", "near")
    return pairs.union(pairs.select("near", "word")).distinct()


def variant_groups(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Trace each word to the form that it is a variant of.

    ``words`` has distinct words (``word``, ``n``) of at least four letters. Adds

    * ``n_near``: how many near words it has;
    * ``form`` and ``form_n``: the most frequent near word and its count, if that is at least
      ``ratio`` times the word's own; of equally frequent ones, the first in order;
    * ``root``: where following the forms from the word ends; the word itself without a form.
    """
    words = durable(words.select("word", "n"))
    counts = words.toDF("near", "near_n")
    near = near_words(words).join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("top"),
    )
    often = -F.col("top.n") >= ratio * F.col("n")
    formed = durable(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("top.word")).alias("form"), F.when(often, -F.col("top.n")).alias("form_n"),
    ))
    # Each pass doubles the steps followed. Counts grow at each step, so there are few.
    steps = formed.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        new = durable(steps.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        steps = new.select("word", "root")
        if not new.where("moved").limit(1).count():
            return formed.join(steps, "word")
