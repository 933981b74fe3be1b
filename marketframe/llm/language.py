"""Language spans of mixed texts.

Each word is scored for each language by its letter n-grams. The scripts of the word's
letters narrow the candidates first: a language that does not use a script is out. A
Viterbi pass over the words, with a penalty for every switch, labels each word, so a
foreign name stays in its sentence's language and a foreign paragraph gets its own span.
The language with the most letters is the text's.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.common import durable, bounded_sample

UNKNOWN = "und"
_RUNS = re.compile(r"[^\W\d_]+")
_MEMO = 200_000
_NEW = 20_000  # words that are scored at once
_LONGEST = 3


def letter_words(text: str | None) -> list[str]:
    """Lower-case runs of letters. Signs such as ½ and ² may be among letters, but make no word alone."""
    words = _RUNS.findall((text or "").lower())
    return words if "".join(words).isalpha() else [w for w in words if any(map(str.isalpha, w))]


@lru_cache(100_000)
def script(letter: str) -> str:
    """A letter's script, such as LATIN or CYRILLIC: the first word of its Unicode name."""
    return unicodedata.name(letter, "OTHER").split()[0]


def ngrams(word: str) -> list[str]:
    """Letter n-grams of a word with its ends marked, one to three characters long."""
    marked = f" {word} "
    return [marked[i:i + n] for n in range(1, _LONGEST + 1) for i in range(len(marked) - n + 1) if marked[i:i + n] != " "]


@dataclass
class LanguageModel:
    """What a text's words are scored with.

    ``grams`` maps an n-gram to its row in ``scores``, which has a column of
    log-probabilities per language; ``scripts`` maps a script to the languages that use it.
    """

    languages: list[str]
    grams: dict[str, int]
    scores: np.ndarray
    scripts: dict[str, np.ndarray]


def fit_languages(rows: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  sample: int = 10_000, least_share: float = 2e-6) -> LanguageModel:
    """Fit on the rows, about ``sample`` of them at most, whose ``lang`` is not null.

    An n-gram is kept if it makes up ``least_share`` of some language's, which bounds the
    model's size whatever the input. A language uses a script that has a thousandth of its
    letters.
    """
    picked = bounded_sample(rows.where(F.col(lang).isNotNull()).select(key, text, lang), key, sample)
    counts = durable(
        picked.select(text, lang).mapInArrow(_tally, "kind string, language string, feature string, n long")
        .groupBy("kind", "language", "feature").agg(F.sum("n").alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("kind", "language")))
    )
    languages = sorted(r["language"] for r in counts.select("language").distinct().collect())
    grams = counts.where(F.col("kind") == "gram")
    often = grams.where(F.col("share") >= least_share).select("feature").distinct()
    kept = grams.join(often, "feature", "left_semi").select("feature", "language", "share").collect()
    numbers = {gram: i for i, gram in enumerate(sorted({r["feature"] for r in kept}))}
    scores = np.full((len(numbers), len(languages)), np.log(least_share / 4), np.float32)
    for r in kept:
        scores[numbers[r["feature"]], languages.index(r["language"])] = np.log(max(r["share"], least_share / 4))
    scripts: dict[str, np.ndarray] = {}
    for r in counts.where((F.col("kind") == "script") & (F.col("share") >= 0.001)).collect():
        scripts.setdefault(r["feature"], np.zeros(len(languages), bool))[languages.index(r["language"])] = True
    return LanguageModel(languages, numbers, scores, scripts)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each n-gram and script."""
    for batch in batches:
        words: dict[str, Counter] = {}
        for text, language in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            words.setdefault(language, Counter()).update(letter_words(text))
        found: Counter = Counter()
        for language, seen in words.items():
            for word, n in seen.items():
                for gram in ngrams(word):
                    found["gram", language, gram] += n
                for letter in word:
                    found["script", language, script(letter)] += n
        rows = [{"kind": k, "language": lang, "feature": f, "n": n} for (k, lang, f), n in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("language", pa.string()), ("feature", pa.string()), ("n", pa.int64())]))


class WordScorer(dict):
    """Numbers words as they come; ``table`` has a row of scores for each."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        # The last row stands for no n-gram at all.
        self.grams = np.vstack([model.scores, np.zeros((1, len(model.languages)), np.float32)])
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.new: list[str] = []
        self.rows = np.zeros((0, len(self.model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def unable(self, word: str) -> np.ndarray:
        """Languages that use none of the word's scripts, unless that rules out all."""
        none = np.zeros(len(self.model.languages), bool)
        able = np.logical_or.reduce([self.model.scripts.get(x, none) for x in {script(c) for c in word}])
        return ~able if able.any() else none

    def score(self, words: list[str]) -> np.ndarray:
        """Scores of words, the best language's being 0."""
        get, last = self.model.grams.get, len(self.grams) - 1
        found = [[last, *(get(g, last) for g in ngrams(word))] for word in words]
        starts = np.cumsum([0, *map(len, found[:-1])])
        # Each letter is in n-grams of every length, so the sum counts it that often.
        scores = np.add.reduceat(self.grams[list(chain.from_iterable(found))], starts) / _LONGEST
        ruled_out: dict[frozenset[str], np.ndarray] = {}
        kinds = [frozenset(map(script, word)) for word in words]
        for kind, word in zip(kinds, words):
            if kind not in ruled_out:
                ruled_out[kind] = self.unable(word)
        scores = np.where(np.array([ruled_out[kind] for kind in kinds]), scores.min(1, keepdims=True) - 50, scores)
        return (scores - scores.max(1, keepdims=True)).astype(np.float32)

    def table(self) -> np.ndarray:
        """Scores of all numbered words, the best language's being 0."""
        if self.new:
            parts = [self.score(self.new[i:i + _NEW]) for i in range(0, len(self.new), _NEW)]
            self.rows, self.new = np.vstack([self.rows, *parts]), []
        return self.rows


def viterbi(scores: np.ndarray, lengths: np.ndarray, switch: float) -> np.ndarray:
    """Best language of each word, for many texts at once.

    ``scores`` has a row per word, text after text, the longest text first; ``lengths`` are
    the texts' numbers of words, none of them 0. Ties go to no switch, then to the earlier
    language. Each step handles the words at one position of all texts that reach it.
    """
    starts = np.cumsum(lengths) - lengths
    reach = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    stays, source = np.ones(scores.shape, bool), np.zeros(len(scores), np.int32)
    best = scores[starts]
    for t in range(1, lengths[0]):
        now, at = best[:reach[t]], starts[:reach[t]] + t
        source[at] = top = now.argmax(1)
        switched = np.take_along_axis(now, top[:, None], 1) - switch
        stays[at] = stay = now >= switched
        best[:reach[t]] = np.where(stay, now, switched) + scores[at]
    labels, label = np.zeros(len(scores), np.int32), best.argmax(1)
    for t in range(lengths[0] - 1, -1, -1):
        at, own = starts[:reach[t]] + t, label[:reach[t]]
        labels[at] = own
        label[:reach[t]] = np.where(stays[at, own], own, source[at])
    return labels


def _describe(labels: np.ndarray, letters: np.ndarray, languages: list[str], spans: bool) -> dict:
    """A text's main language, its share of the letters, and the spans if asked for."""
    share = np.bincount(labels, letters, len(languages))
    found = {"lang": languages[share.argmax()], "score": float(share.max() / share.sum())}
    if spans:
        cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
        found["spans"] = [{"lang": languages[labels[a]], "start": a, "end": b} for a, b in zip(cuts, cuts[1:])]
    return found


def detect_languages(df: DataFrame, model: LanguageModel, text: str = "text", switch: float = 12.0, spans: bool = True) -> DataFrame:
    """Add ``language``: ``lang``, ``score`` (its share of the letters) and, unless left out, ``spans``.

    ``spans`` are runs of words in one language: ``lang``, ``start``, ``end``, counted in
    words of the text. A null text, one without letters, and any text where no language was
    learned get ``und``, score 0 and no spans. ``switch`` is the cost of changing language,
    in nats. A column that is already called ``language`` is replaced.
    """
    span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), *([("spans", pa.list_(span))] if spans else [])])
    declared = f"struct<lang:string,score:double{',spans:array<struct<lang:string,start:int,end:int>>' if spans else ''}>"
    most = 3_000_000 // max(1, len(model.languages))  # words whose scores are held at once

    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = WordScorer(model)
        for batch in batches:
            out = [{"lang": UNKNOWN, "score": 0.0, "spans": []}] * len(batch)
            held: list[tuple[int, np.ndarray, np.ndarray]] = []

            def flush() -> None:
                held.sort(key=lambda x: -len(x[1]))
                lengths = np.array([len(x[1]) for x in held])
                labels = viterbi(scorer.table()[np.concatenate([x[1] for x in held])], lengths, switch)
                for (i, _, letters), own in zip(held, np.split(labels, np.cumsum(lengths)[:-1])):
                    out[i] = _describe(own, letters, model.languages, spans)
                held.clear()
                if len(scorer) > _MEMO:
                    scorer.clear()

            waiting = 0
            for i, x in enumerate((x.as_py() for x in batch) if model.languages else []):
                if words := letter_words(x):
                    held.append((i, np.fromiter(map(scorer.__getitem__, words), np.int32, len(words)), np.fromiter(map(len, words), np.int32, len(words))))
                    waiting += len(words)
                    if waiting >= most:
                        flush()
                        waiting = 0
            if held:
                flush()
            yield pa.array(out, kind)

    return df.withColumn("language", F.arrow_udf(detect, declared)(F.col(text)))
