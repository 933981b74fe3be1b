"""Language-model scores from a probabilistic suffix tree.

A state of the tree is a context: the last one to ``depth`` words. It has a distribution of the
next word, and is kept only if that differs enough from what the next shorter state says (a
divergence test against the cost of the added parameters). Scoring uses the longest kept
state at each word. A next word that the state has not often seen gets the state's leftover
probability, dealt out as the shorter states say. So do all words of the training corpus in
the empty context, by their frequency, and words never seen share one symbol. The
probabilities of all next symbols add up to one in every state.

Counts come from the whole training corpus, by one shuffle for each context length. Every
word sequence that is there twice can enter the tree. A text's score is a sum of one weight
for each of its sequences (see ``fit_weights``), so the tree stays a table at every corpus
size: only its most frequent part goes to the executors, and the rest is joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import written

_HELD_WORDS = 300_000
_HELD_TOKENS = 1_000_000
_DISCOUNT = 0.5
_BITS = 1 << 28
_BITMAP = 1 << 15  # bits in one of Spark's bitmaps
_END = b" end"  # no word has a space


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: letters A-Z in lower case, parted by ASCII white space."""
    return (text or b"").lower().split()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each ``word`` (``n``) is in all texts."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(seen), pa.binary()).cast(pa.string()), pa.array(list(seen.values()), pa.int64())]
            seen.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for x in batch[0].cast(pa.binary()).to_pylist():
                seen.update(words(x))
                if len(seen) > _HELD_WORDS:
                    yield flush()
        yield flush()

    return docs.select(text).mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordHashes(dict):
    """Maps a word to the number that Spark's ``xxhash64`` gives it; words are remembered for a while."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _HELD_WORDS:
            self.clear()
        self[word] = number = xxhash.xxh64_intdigest(word, 42)
        return number


def sequences(texts: list[list[bytes]], hashes: WordHashes, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of all word sequences of up to ``longest`` words in texts, one text after another.

    Returns each token's place in its text, and for each length the hash of the sequence that
    ends at each token. It holds only where the place is at least the length less one. Each
    text has an end as its last token.
    """
    sizes = np.array([len(found) + 1 for found in texts])
    tokens = np.fromiter((hashes[w] for found in texts for w in (*found, _END)), np.uint64, sizes.sum())
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = [tokens]
    for _ in range(longest - 1):
        before = np.concatenate([found[-1][:1], found[-1][:-1]])
        found.append((before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return place, [x.view(np.int64) for x in found]


def bitmap(table: DataFrame) -> np.ndarray:
    """A bit for each ``gram`` of a table, by its low bits. Its size is the same for every table.

    A gram whose bit is not set is not in the table; more bits are shared in larger tables.
    """
    bit = F.pmod("gram", F.lit(_BITS))
    parts = table.groupBy(F.floor(bit / _BITMAP).alias("part")).agg(F.bitmap_construct_agg(bit % _BITMAP).alias("bits"))
    bits = np.zeros(_BITS // 8, np.uint8)
    for r in parts.toLocalIterator():
        bits[r["part"] * _BITMAP // 8:(r["part"] + 1) * _BITMAP // 8] = np.frombuffer(r["bits"], np.uint8)
    return bits


def may_have(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether each gram's bit is set."""
    at = grams & (_BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Rows with their texts' words, about ``_HELD_TOKENS`` words at a time."""
    for batch in batches:
        first, held, size = 0, [], 0
        for i in range(len(batch)):
            held.append(words(batch[column][i].as_py()))
            size += len(held[-1])
            if size >= _HELD_TOKENS or i == len(batch) - 1:
                yield batch.slice(first, i + 1 - first), held
                first, held, size = i + 1, [], 0


def count_sequences(docs: DataFrame, text: str, length: int, shorter: np.ndarray) -> DataFrame:
    """The sequences of ``length`` tokens that are there twice or more.

    Columns are ``gram``, how often it occurs (``n``), and the hashes of it without its last
    word (``context``) and without its first (``ending``). Both are in the bitmap ``shorter``
    of the sequences one word shorter that are there twice, or the sequence is not.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for _, texts in _chunks(batches, 0):
            place, found = sequences(texts, hashes, length)
            often = may_have(shorter, found[-2])
            at = np.flatnonzero((place >= length - 1) & often & np.concatenate([[False], often[:-1]]))
            grams, first, n = np.unique(found[-1][at], return_index=True, return_counts=True)
            columns = [grams, found[-2][at[first] - 1], found[-2][at[first]], n]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["gram", "context", "ending", "n"])

    binary = docs.select(F.col(text).cast("binary"))
    return (
        binary.mapInArrow(tally, "gram long, context long, ending long, n long")
        .groupBy("gram").agg(F.max("context").alias("context"), F.max("ending").alias("ending"), F.sum("n").alias("n"))
        .where("n >= 2")
    )


def fit_weights(docs: DataFrame, text: str, tokens: DataFrame, depth: int) -> DataFrame:
    """The tree as a table: ``gram``, ``n`` and ``weight``.

    ``tokens`` has each word that occurs twice, and the end: ``gram``, ``n``, and its log10
    probability in the empty context, ``score``.

    A context stays if the divergence from the next shorter state, in nats, exceeds half the
    logarithm of its count for each successor, as the Bayesian information criterion has it.
    A kept context adds its ``leave``, what the leftover probability is scaled by, to a text's
    score wherever it occurs. A successor that it knows takes that back, and replaces the
    score that the shorter states give. So a text's score is that of its words alone plus the
    weights of all its sequences.
    """
    known, parts = written(tokens), []
    for length in range(2, depth + 2):
        level = written(
            count_sequences(docs, text, length, bitmap(known))
            .join(known.select(F.col("gram").alias("ending"), F.col("score").alias("below")), "ending")
            .join(known.select(F.col("gram").alias("context"), F.col("n").alias("size")), "context")
            .select("gram", "context", "n", "size", "below", ((F.col("n") - _DISCOUNT) / F.col("size")).alias("own"))
        )
        usual = F.pow(F.lit(10.0), "below")
        left, usual_left = (F.greatest(F.lit(1e-12), 1 - F.col(c)) for c in ("own", "usual"))
        gain = F.col("size") * (F.col("gain") + left * F.log(left / usual_left))
        states = written(
            level.groupBy("context", "size").agg(
                F.sum("own").alias("own"), F.sum(usual).alias("usual"), F.count("*").alias("following"),
                F.sum(F.col("own") * F.log(F.col("own") / usual)).alias("gain"),
            ).where(gain > F.col("following") * F.log("size") / 2)
            .select("context", "size", F.log10(left / usual_left).alias("leave"))
        )
        score = F.when(F.col("leave").isNotNull(), F.log10("own")).otherwise(F.col("below"))
        known = written(level.join(states.drop("size"), "context", "left").select(
            "gram", "n", score.alias("score"), (score - F.col("below") - F.col("leave")).alias("weight"),
        ))
        parts += [known.where("weight is not null").select("gram", "n", "weight"), states.toDF("gram", "n", "weight")]
    return written(reduce(DataFrame.union, parts).groupBy("gram").agg(F.max("n").alias("n"), F.sum("weight").alias("weight")))


def score_texts(df: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text",
                depth: int = 3, common_share: float = 2e-6, sequence_share: float = 1e-6) -> DataFrame:
    """Score every whole text by a model of the ``training`` rows.

    Returns ``key`` and

    * ``n_tokens``: the words and one end;
    * ``n_known``: those seen in training, where each text has an end;
    * ``train_tokens``: all training tokens;
    * ``base_score``: log10 probability under smoothed training frequencies (half a count
      is added to each token, and to one unseen token);
    * ``score``: log10 probability under the suffix tree.

    Null and empty texts are just an end. ``key`` names one text: rows that repeat it are
    taken for copies, and each gets a row. Other columns are left out.

    The longest context has ``depth`` words, at least one. Each further word costs another
    pass over the training texts and a table of the sequences that are there twice.

    Words that make up ``common_share`` of the training tokens are few at any size and go to
    every executor; the rarer words of each text are joined with their counts. The same goes
    for the tree's word sequences and ``sequence_share``.
    """
    counted = written(count_words(training, text))
    docs = training.count()
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + docs, distinct + (docs > 0)
    is_common = F.col("n") >= max(1.0, common_share * total)
    common = {r["word"].encode(): r["n"] for r in counted.where(is_common).orderBy(F.desc("n"), "word").collect()}
    unit = total + 0.5 * (distinct + 1)
    unseen = (_DISCOUNT * distinct + 1) / (total + 1)
    counts = np.array([*common.values(), docs], float)
    bases = np.log10((counts + 0.5) / unit)
    own = np.log10(np.where(counts > 0, (counts - _DISCOUNT) / (total + 1), unseen))
    numbers = {word: i for i, word in enumerate([*common, _END])}
    tokens = counted.where("n >= 2").select(F.xxhash64("word").alias("gram"), "n", F.log10((F.col("n") - _DISCOUNT) / (total + 1)).alias("score"))
    end = df.sparkSession.range(1).select(F.xxhash64(F.lit(_END.decode())), F.lit(docs).cast("long"), F.lit(float(own[-1])))
    weights = fit_weights(training, text, tokens.union(end), depth)
    in_tree = bitmap(weights)
    is_frequent = F.col("n") >= max(1.0, sequence_share * total)
    frequent = weights.where(is_frequent).select("gram", "weight").toArrow().sort_by("gram")
    held, held_weights = (np.append(frequent[c].to_numpy(), 0) for c in ("gram", "weight"))

    fields = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    sums_type = pa.struct([(f, pa.int64() if t == "long" else pa.float64()) for f, t in fields.items()])

    names = [key, "word", "gram", "times", "sums"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch, texts in _chunks(batches, 1):
            sizes = np.array([len(found) + 1 for found in texts])
            tokens = np.fromiter((numbers.get(w, -1) for found in texts for w in (*found, _END)), np.int64, sizes.sum())
            starts, owner, known = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes), tokens >= 0
            score = np.add.reduceat(np.where(known, own[tokens], 0), starts)
            place, found_grams = sequences(texts, hashes, depth + 1)
            for length, grams in enumerate(found_grams, 1):
                at = np.flatnonzero((place >= length - 1) & may_have(in_tree, grams))
                slot = np.searchsorted(held[:-1], grams[at])
                here = (held[slot] == grams[at]) & (slot < len(held) - 1)
                score += np.bincount(owner[at[here]], held_weights[slot[here]], len(texts))
                at = at[~here]
                yield pa.RecordBatch.from_arrays(
                    [batch[0].take(pa.array(owner[at])), pa.nulls(len(at), pa.string()), pa.array(grams[at]), pa.array(np.ones(len(at), np.int32)), pa.nulls(len(at), sums_type)],
                    names=names,
                )
            sums = [sizes, np.add.reduceat(known.astype(np.int64), starts) - (docs == 0), np.add.reduceat(np.where(known, bases[tokens], 0), starts), score]
            # A text's own row has a word with a space, which no word has.
            named = pa.array([f" {k}" for k in batch[0].to_pylist()], pa.string())
            zeros = np.zeros(len(batch), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch[0], named, pa.array(zeros), pa.array(zeros.astype(np.int32)), pa.StructArray.from_arrays(list(map(pa.array, sums)), fields=list(sums_type))],
                names=names,
            )
            rare = [Counter(w for w in found if w not in numbers) for found in texts]
            rows = batch[0].take(pa.array(np.repeat(np.arange(len(rare)), list(map(len, rare)))))
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array([w for found in rare for w in found], pa.binary()).cast(pa.string()), pa.array(np.zeros(len(rows), np.int64)),
                 pa.array([n for found in rare for n in found.values()], pa.int32()), pa.nulls(len(rows), sums_type)],
                names=names,
            )

    kind = df.schema[key].dataType.simpleString()
    scanned = df.select(key, F.col(text).cast("binary")).mapInArrow(
        scan, f"{key} {kind}, word string, gram long, times int, sums struct<{','.join(f'{f}:{t}' for f, t in fields.items())}>",
    ).alias("s")
    # Rows of words have gram 0, rows of sequences have no word.
    rarer = counted.where(~is_common).select("word", F.lit(0).cast("long").alias("gram"), "n", F.lit(None).cast("double").alias("weight")).union(
        weights.where(~is_frequent).select(F.lit(None).cast("string"), "gram", F.lit(None).cast("long"), "weight"),
    ).alias("r")
    same = (F.col("s.gram") == F.col("r.gram")) & F.col("s.word").eqNullSafe(F.col("r.word"))
    seen, is_word = F.coalesce("n", F.lit(0)), F.col("s.word").isNotNull()
    rare_score = F.when(seen > 0, (seen - _DISCOUNT) / (total + 1)).otherwise(unseen)
    joined = scanned.join(rarer, same, "left").groupBy(F.col(f"s.{key}").alias(key)).agg(
        F.count("sums").alias("copies"),
        F.sum("sums.n_tokens").alias("n_tokens"),
        (F.sum("sums.n_known") + F.sum(F.when(seen > 0, F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("sums.base_score") + F.sum(F.when(is_word, F.col("times") * F.log10((seen + 0.5) / unit)).otherwise(0))).alias("base_score"),
        (F.sum("sums.score") + F.sum(F.when(is_word, F.col("times") * F.log10(rare_score)).otherwise(F.coalesce("weight", F.lit(0.0))))).alias("score"),
    )
    return joined.select(
        key, *((F.col(f) / F.col("copies")).cast(t).alias(f) for f, t in fields.items()),
        F.lit(total).cast("long").alias("train_tokens"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")
