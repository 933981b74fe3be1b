"""Operators over all documents at once, against plain restatements on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from marketframe.llm import lexical_search, line_runs, spelling

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_texts(seed: int, n: int) -> list[str | None]:
    """Texts of few different lines, with odd ends, cases and lengths."""
    rng = random.Random(seed)
    lines = [f"{'Éé'[i % 2]}ine Zeile NUMMER {i // 2}" for i in range(40)] + ["short", "", "only nine", " exactly10 ", "\tEXACTLY10\r", " exactly10"]
    return [None, "", "\n\n", *("\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 9))) for _ in range(n))]


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_lines_go(spark, batches):
    """Rows that repeat a key or have none are among them."""
    texts = line_texts(1, 60)
    keys = [None if i % 17 == 5 else i // 2 * 3 if i % 10 == 1 else i * 3 for i in range(len(texts))]
    df = spark.createDataFrame([(k, x, i, "clash") for i, (k, x) in enumerate(zip(keys, texts))], "doc_id long, text string, row int, n_lines string")

    def plain(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(_LOWER)

    order = [math.inf if k is None else k for k in keys]
    owner: dict[str, float] = {}
    for k, x in zip(order, texts):
        for line in (x or "").split("\n"):
            owner[plain(line)] = min(k, owner.get(plain(line), math.inf))
    got = {r["row"]: r for r in line_runs.drop_repeated_lines(df, batches=batches).collect()}
    assert len(got) == len(texts)
    for i, (k, x) in enumerate(zip(order, texts)):
        lines = (x or "").split("\n")
        kept = [line for line in lines if len(plain(line)) < 10 or owner[plain(line)] == k]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_runs.drop_repeated_lines(df.limit(0)).count() == 0


def test_runs_are_compacted(spark):
    """Each batch adds what is new, and few runs are left of many batches."""
    runs, seen = line_runs.LineRuns(spark, fanout=3), set()
    for i in range(14):
        own = set(range(i * 5, i * 5 + 20))
        added = runs.add(spark.createDataFrame([(x, x % 7, i) for x in own], "line long, check long, owner long"))
        assert {r["line"] for r in added.collect()} == own - seen
        seen |= own
        runs.compact()
        assert all(len(level) < 3 for level in runs.levels)
    assert len(runs.levels) == 3
    assert sum(spark.table(name).count() for level in runs.levels for name in level) == len(seen)
    runs.drop()


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_variants_equal_all_pairs(spark):
    """Words of few letters, so that many are near and repeat bigrams."""
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randrange(6, 9))) for _ in range(350)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa"}
    counts = {w: rng.choice([5, 6, 30, 150, 800, 4000]) for w in words}
    near = {w: [x for x in words if abs(len(w) - len(x)) < 2 and plain_distance(w, x) == 1] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: r for r in spelling.variant_groups(df).collect()}
    assert len(got) == len(words)
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        assert (got[w]["n"], got[w]["n_near"], got[w]["form"], got[w]["form_n"], got[w]["root"]) == (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    assert spelling.variant_groups(df.limit(0)).count() == 0


def test_pivots_are_the_cheapest_apart():
    rng = random.Random(2)
    for _ in range(300):
        places = sorted(rng.sample(range(9), rng.randrange(3, 7)))
        cost = {at: rng.randrange(1, 20) for at in places}
        a, b = spelling.pick_pivots(list(cost.items()))
        assert b - a >= 2 and cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)


def test_words_with_slips_are_counted(spark):
    texts = [None, "", "Élan ÉLAN×vital, naïve_NAÏVE l'État 中文abcdefg " * 3, " ".join(f"Wörter{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600))]
    df = spark.createDataFrame([(None if i == 2 else i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, word int")
    for every in (0, 7):
        counts: Counter = Counter()
        for i, x in enumerate(texts):
            for word in re.findall("[A-Za-zÀ-ÿ]+", x or ""):
                word = word.translate(_LOWER)
                h = zlib.crc32(f"{'' if i == 2 else i}:{word}".encode())
                if every and h % every == 0:
                    word = word[:h % len(word)] + word[h % len(word) + 1:]
                counts[word] += 1
        got = {r["word"]: r["n"] for r in spelling.count_words(df, slip_every=every).collect()}
        assert got == {w: n for w, n in counts.items() if len(w) >= 6}


@pytest.mark.parametrize("block", [1000, 3])
def test_search_equals_scoring_all(spark, block):
    """Ties, copies in large groups, repeated keys and rows without a key, a text or a term."""
    rng = random.Random(3)
    vocabulary = ["wort", "Éa", "x1", "den", "rare", *(f"w{i}" for i in range(40))]
    texts = [None, "", "- - !", *(" ".join(rng.choices(vocabulary, k=rng.randrange(1, 30))) for _ in range(80))] + ["Wort, den rare."] * 45 + ["den " * 3000]
    keys = [None if i in (50, 90) else 7 if i in (7, 8) else 1000 - i for i in range(len(texts))]
    items = [(1, "WORT den den"), (2, None), (3, "unknown words"), (4, "rare x1 éa Éa"), (4, "w1 w2"), (None, "w3!w4"), (6, " ".join(vocabulary))]
    docs = spark.createDataFrame(list(zip(keys, texts, ["clash"] * len(texts))), "doc_id long, text string, score string")
    asked = spark.createDataFrame(items, "item_id long, text string")

    def terms(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))

    bags = [Counter(terms(x)) for x in texts]
    count, total = sum(map(bool, bags)), sum(b.total() for b in bags)
    holding = Counter(t for b in bags for t in b)
    expected = []
    for item, text in items:
        scores = []
        for key, bag in zip(keys, bags):
            m = 75 + 25 * bag.total() * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text)
            )
            scores.append((-score, math.inf if key is None else key, key))
        expected += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores, key=lambda s: s[:2])[:20], 1) if score]
    got = [tuple(r) for r in lexical_search.search(docs, asked, block=block).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert lexical_search.search(docs.limit(0), asked).count() == lexical_search.search(docs, asked.limit(0)).count() == 0
