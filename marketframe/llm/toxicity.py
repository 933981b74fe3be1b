"""Toxicity scores by weak supervision.

1. Terms (whole words and word beginnings) that mark toxic texts are mined from labelled
   rows and dealt into many small lexicons. Each lexicon is a voter; simple patterns
   (shouting, exclamation marks, and so on) are voters too.
2. A generative label model takes each voter's vote as a noisy reading of the hidden
   label. It starts from the labelled rows and is refined by expectation maximisation on
   these and a sample of unlabelled rows, whose labels it has to infer from how the voters
   agree. Voters that agree more than their accuracies explain are correlated and share
   their weight.
3. A logistic regression over the single terms learns the model's posterior labels. It
   scores every text, and can weigh terms that the voters lump together.

Words are runs of letters in lower case; digits and marks part them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import durable

_LETTERS = re.compile(r"[^\W\d_]+")
_MEMO = 100_000
LEXICONS = 10
PATTERNS = {
    "shouting": re.compile(r"\b[A-Z]{4,}\b.*?\b[A-Z]{4,}\b", re.S),
    "exclamations": re.compile(r"!\s*!"),
    "symbol runs": re.compile(r"[#$%&*@]{3}"),
    "addressed": re.compile(r"\b(?:you|du|tu|vous)\b", re.I),
}


def word_terms(word: str) -> set[str]:
    """A word as a term, and its beginnings of four to six letters, marked by a hyphen."""
    return {word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)}


class TermFinder(dict):
    """Maps a word to the numbers of its known terms; words are remembered for a while."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.numbers = {term: i for i, term in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= _MEMO:
            self.clear()
        self[word] = found = tuple(self.numbers[t] for t in word_terms(word) if t in self.numbers)
        return found

    def find(self, text: str | None) -> list[int]:
        """Sorted numbers of the terms in a text."""
        known = set(map(self.__getitem__, set(_LETTERS.findall((text or "").lower()))))
        return sorted({number for numbers in known for number in numbers})


def mine_terms(rows: DataFrame, text: str, label: str, least_evidence: float = 30.0) -> list[str]:
    """The terms that tell toxic rows, strongest first.

    ``rows`` should have each text once. The evidence is the log-likelihood ratio of a term's
    split between toxic and other rows against the split of all rows. At 30, chance alone
    hardly yields a term among millions. A term must also be ten times likelier in toxic rows.
    Terms that pass are then judged again by the different pairs of words that they stand
    between, not by rows. So the words that near copies of a toxic text share count about
    once, and what other texts say of them still counts in full.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for x, toxic in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                seen[toxic].update({t for w in set(_LETTERS.findall((x or "").lower())) for t in word_terms(w)})
            terms = [t for t in seen[1]] + [t for t in seen[0] if t not in seen[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([seen[k][t] for t in terms], pa.int64()) for k in (1, 0))],
                names=["term", "toxic", "clean"],
            )

    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    share = {k: (sizes.get(k, 0) + 1) / (sum(sizes.values()) + 2) for k in (0, 1)}
    both = F.col("toxic") + F.col("clean")
    evidence = 2 * sum(F.col(c) * F.log(F.greatest(F.col(c), F.lit(1)) / (both * share[k])) for k, c in enumerate(("clean", "toxic")))

    def telling(counts: DataFrame) -> DataFrame:
        likelier = counts.where(F.col("toxic") * share[0] > 10 * F.col("clean") * share[1])
        return likelier.withColumn("evidence", evidence).where(F.col("evidence") >= least_evidence)

    likely = telling(
        rows.select(text, label).mapInArrow(tally, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ).orderBy(F.desc("evidence"), "term")
    ranked = [r["term"] for r in likely.collect()]

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(ranked)
        for batch in batches:
            for x, toxic in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                words = ["", *_LETTERS.findall((x or "").lower()), ""]
                first = {}
                for before, word, after in zip(words, words[1:], words[2:]):
                    for number in finder[word]:
                        first.setdefault(number, f"{before} {after}")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(first), pa.int32()), pa.array([toxic] * len(first), pa.int32()), pa.array(list(first.values()), pa.string())],
                    names=["number", "label", "around"],
                )

    varied = telling(
        rows.select(text, label).mapInArrow(surroundings, "number int, label int, around string").distinct()
        .groupBy("number").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    ).orderBy(F.desc("evidence"), "number")
    return [ranked[r["number"]] for r in varied.collect()]


def votes(text: str | None, terms: list[int]) -> int:
    """The voters that call a text toxic, as bits: the lexicons first, then the patterns."""
    bits = 0
    for number in terms:
        bits |= 1 << number % LEXICONS
    for i, pattern in enumerate(PATTERNS.values(), LEXICONS):
        if pattern.search(text or ""):
            bits |= 1 << i
    return bits


def label_model(patterns: np.ndarray, counts: np.ndarray, toxic: np.ndarray, clean: np.ndarray, passes: int = 20) -> np.ndarray:
    """Posterior probability that the label is toxic, for each distinct vote pattern.

    ``patterns`` is a 0/1 matrix with a row per pattern and a column per voter, ``counts``
    how many rows show it, ``toxic`` and ``clean`` how many of these are labelled so. The
    labelled rows keep their labels throughout.
    """
    unlabelled = counts - toxic - clean
    posterior = (toxic + 0.5 * toxic.sum() / max(1, (toxic + clean).sum())) / (toxic + clean + 0.5)
    for _ in range(passes):
        mass = [clean + unlabelled * (1 - posterior), toxic + unlabelled * posterior]
        prior = (mass[1].sum() + 1) / (counts.sum() + 2)
        # Accuracy: how often each voter votes under either label.
        rates = [(m @ patterns + 0.5) / (m.sum() + 1) for m in mass]
        # Correlation under a fixed label, beyond what the rates explain.
        shared = np.zeros((patterns.shape[1],) * 2)
        for m, rate in zip(mass, rates):
            off = patterns - rate
            spread = np.sqrt(rate * (1 - rate))
            shared += (off.T * m) @ off / np.outer(spread, spread) / max(1.0, counts.sum())
        weight = 1 / np.maximum(1, np.abs(shared).sum(1))
        voted = np.log(rates[1] / rates[0])
        silent = np.log((1 - rates[1]) / (1 - rates[0]))
        logit = np.log(prior / (1 - prior)) + (patterns * voted + (1 - patterns) * silent) @ weight
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


@dataclass
class ToxicityModel:
    """Terms with their weights, and the intercept, of the linear classifier."""

    terms: list[str]
    weights: np.ndarray
    intercept: float


def near_copy_key(text: str | None) -> int:
    """The smallest hash of three words in a row: near copies mostly share it, other texts hardly ever."""
    words = (text or "").lower().split()
    return min(xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))) >> 1


def sample_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, size: int) -> DataFrame:
    """Distinct texts with a label, about ``size`` at most, and half as many without one, where ``label`` is null.

    A hash of the text picks them, so copies of a text don't crowd out others. Only hashes
    and keys are shuffled; the texts are fetched for the rows picked.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias(label))
    texts = (
        docs.select(key, F.xxhash64(text).alias("_hash")).join(known, key, "left")
        .groupBy("_hash", label).agg(F.min(key).alias(key))
    )
    texts = durable(texts.where(F.col(key).isNotNull()))
    found = texts.agg(F.count(label), F.count_if(F.col(label).isNull())).first()
    share = F.when(F.col(label).isNull(), size / 2 / max(1, found[1])).otherwise(size / max(1, found[0]))
    picked = texts.where(F.pmod("_hash", F.lit(1_000_000)) < share * 1_000_000)
    # As many rows as the sample has, whatever the size of the corpus.
    return (
        docs.select(key, text, F.xxhash64(text).alias("_hash")).join(F.broadcast(picked), [key, "_hash"])
        .select(text, label)
    )


def merge_near_copies(rows: DataFrame, text: str, label: str) -> DataFrame:
    """One row for each label and group of near copies."""
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(list(map(near_copy_key, batch.to_pylist())), pa.int64())

    return rows.groupBy(label, F.arrow_udf(keys, "long")(F.col(text)).alias("near")).agg(F.min(text).alias(text)).select(text, label)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample: int = 20_000) -> ToxicityModel:
    """Fit on about ``sample`` labelled texts at most, and half as many unlabelled ones.

    ``labels`` names rows of ``docs`` by ``key``; ``label`` is 0 or 1, and other values count
    as no label. Copies and near copies of a text with the same label count once, so that no
    text outweighs the others. Rows without a key aren't learned from.
    Without a toxic or without a clean row, every score is the smoothed share of toxic rows.
    """
    rows = durable(merge_near_copies(sample_texts(docs, labels, key, text, label, sample), text, label))
    terms = mine_terms(rows.where(F.col(label).isNotNull()), text, label)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(terms)
        for batch in batches:
            texts = batch[0].to_pylist()
            found = [finder.find(x) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), pa.array(list(map(votes, texts, found)), pa.int32()), batch[1]],
                names=["terms", "votes", label],
            )

    voted = durable(rows.select(text, label).mapInArrow(vote, f"terms array<int>, votes int, {label} int"))
    # As many patterns as the voters allow at most.
    seen = voted.groupBy("votes").agg(
        F.count_if(F.col(label) == 1).alias("toxic"), F.count_if(F.col(label) == 0).alias("clean"), F.count("*").alias("n"),
    ).collect()
    toxic, clean, n = (np.array([r[c] for r in seen], float) for c in ("toxic", "clean", "n"))
    if not terms or not toxic.sum() or not clean.sum():
        share = (toxic.sum() + 0.5) / (toxic.sum() + clean.sum() + 1)
        return ToxicityModel([], np.zeros(0), float(np.log(share / (1 - share))))
    patterns = np.array([[r["votes"] >> i & 1 for i in range(LEXICONS + len(PATTERNS))] for r in seen], float)
    posterior = label_model(patterns, n, toxic, clean)
    belief = F.element_at(F.create_map(*(F.lit(x) for r, p in zip(seen, posterior) for x in (r["votes"], float(p)))), F.col("votes"))

    vector = F.udf(lambda found: Vectors.sparse(len(terms), found, [1.0] * len(found)), VectorUDT())
    # A soft label is two rows whose weights are the two probabilities.
    both = voted.select(vector("terms").alias("features"), F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), belief.alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - belief).alias("weight")),
    )).alias("v")).select("features", "v.*")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-5, standardization=False, maxIter=100).fit(both)
    return ToxicityModel(terms, fitted.coefficients.toArray(), float(fitted.intercept))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, for each whole text; null texts score like empty ones.

    A column that is already called ``toxicity`` is replaced.
    """
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = TermFinder(model.terms)
        for batch in batches:
            logits = [model.intercept + model.weights[finder.find(x)].sum() for x in batch.to_pylist()]
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))), pa.float64())

    return df.withColumn("toxicity", F.arrow_udf(scores, "double")(F.col(text)))
