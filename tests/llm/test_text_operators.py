"""Text operators against plain restatements on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer, models

from marketframe.llm import bpe, contamination, language, simhash, suffix_tree, toxicity, unigram_counts

# Made up for the tests, odd scripts, controls and a spelled-out special token included.
ODD = [None, "", " \t\n", "one", "\u00a0hello wo\u2003rld\u00a0 \u3000x", "Élan vital, DON'T! 1234", "中文字 ไทย 😀😀", "a<|endoftext|>b", "x" * 5000, "a\x00b\x85c　d", "one"]
SCHEMA = "doc_id long, text string, fingerprint string, hits int"


def prose(seed: int, n: int, vocabulary: list[str]) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = [prose(i, 60 + i, [f"w{j}" for j in range(400)]) for i in range(20)]
    texts = [*ODD, *base, *base[:4], *(x + " more" for x in base[:6]), prose(99, 30_000, ["long", "text", "row"])]
    return spark.createDataFrame([(i, x, "clash", 7) for i, x in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_bpe_equals_library(docs, definition):
    rows = bpe.decode(bpe.encode(docs, definition), definition).collect()
    library = Tokenizer.from_str(definition)
    for r in rows:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_bpe_of_rare_white_space(spark, definition):
    """White space beyond ASCII at the start, the end and inside of words, among plain texts."""
    rng, library = random.Random(4), Tokenizer.from_str(definition)
    spaces = [" ", "\u00a0", "\u2003", "\u3000", "\x85", "\u2028", "\n"]
    texts = ["".join(rng.choice(spaces) + rng.choice(["hello", "wörld", "x", "", "12", "don't"]) for _ in range(rng.randrange(12))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for r in bpe.encode(df, definition).collect():
        assert r["token_ids"] == library.encode(r["text"], add_special_tokens=False).ids, r["text"]


def test_unigram_counts_equal_library(docs):
    pieces = [("<unk>", 0.0), ("▁", -3.0), *((c, -4.0) for c in "abeltxowr"), ("on", -5.0), ("ne", -5.0), ("▁on", -8.0), ("long", -9.0), ("xx", -8.0)]
    pieces += [(f"<0x{i:02X}>", -50.0) for i in range(256)]
    library = models.Unigram(pieces, 0, True)
    for r in unigram_counts.count_tokens(docs, pieces).where("length(text) < 9000 or text is null").collect():
        expected = len(library.tokenize("▁" + r["text"].replace(" ", "▁"))) if r["text"] else 0
        assert r["n_tokens"] == expected, r["text"][:50]


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark, docs):
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 4)
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def alike_fingerprints(spark, groups: int, copies: int, flips: int):
    """Made-up classes: ``copies`` of each random seed, with less than ``flips`` bits changed."""
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(groups)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(flips))) for s in seeds for _ in range(copies)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    return spark.createDataFrame([(p, i, p) for i, p in enumerate(prints)], "fingerprint long, rep long, component long"), links


def test_links_of_random_fingerprints(spark):
    """Every pair within four bits is found once, in whatever bits it differs."""
    classes, expected = alike_fingerprints(spark, 30, 12, 6)
    got = [tuple(r) for r in simhash.remaining_links(classes).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_large_groups_of_near_copies(spark):
    """Pivots join a large group with few links, and no group stays apart."""
    classes, links = alike_fingerprints(spark, 3, 300, 5)
    group = {r["fingerprint"]: r["rep"] for r in classes.collect()}
    for _ in range(10):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert 0 < simhash.pivot_links(classes).count() < len(links) / 3
    assert {r["fingerprint"]: r["component_id"] for r in simhash.group_fingerprints(classes.drop("component")).collect()} == group


def test_contamination_equals_plain_search(spark, docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    items = [(1, " ".join(texts[12].split()[3:30])), (2, "ONE"), (3, None), (4, "!!"), (5, texts[13].upper())]
    items = spark.createDataFrame(items, "item_id long, text string")
    benchmark = {r["item_id"]: contamination.words((r["text"] or "").encode()) for r in items.collect()}
    windows = contamination.item_windows(items, 13)
    for block in (200_000, 10):
        for r in contamination.find_contamination(docs, windows, block=block).collect():
            words, hit, found = contamination.words((r["text"] or "").encode()), set(), set()
            for item, w in benchmark.items():
                n = min(13, len(w))
                cuts = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
                for at in range(len(words) - n + 1):
                    if tuple(words[at:at + n]) in cuts:
                        hit.update(range(at, at + n))
                        found.add(str(item))
            assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(found))
    left = contamination.cut_hits(contamination.find_contamination(docs, windows)).where("doc_id in (3, 13)").collect()
    assert {r["text"] for r in left} == {""}


def test_toxic_words_are_learned(spark):
    """Made-up insults in random prose: found in held-out rows, clean rows left alone."""
    vocabulary = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("amo", "elu", "iro", "ona")]
    bad = ["grubbel", "snorkwit", "fleemsod"]
    rows = [(i, prose(i, 80, vocabulary) + (f" {bad[i % 3]} {vocabulary[i % 48]}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    rows += [(900, None, 0), (901, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.where("doc_id % 4 != 1"))
    for r in toxicity.score_toxicity(df, model).collect():
        assert 0 <= r["toxicity"] <= 1 and (r["toxicity"] >= 0.5) == (r["toxic"] == 1)
    nothing = toxicity.fit_toxicity(df.limit(0), df.limit(0))
    assert toxicity.score_toxicity(df.limit(1), nothing).first()["toxicity"] == pytest.approx(0.5)


def test_copies_do_not_hide_toxic_words(spark):
    """Made-up insults; one toxic text is there in very many copies and near copies."""
    vocabulary = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("amo", "elu", "iro", "ona")]
    bad = ["grubbel", "snorkwit", "fleemsod"]
    rows = [(prose(i, 80, vocabulary) + (f" {bad[i % 3]} {vocabulary[i % 48]}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    copied = f"{prose(500, 40, vocabulary)} {' '.join(bad)} {prose(501, 40, vocabulary)}"
    rows += [(copied, 1)] * 300 + [(f"{copied} {vocabulary[i % 48]} {i}", 1) for i in range(300)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    for r in toxicity.score_toxicity(df, toxicity.fit_toxicity(df, df)).collect():
        assert (r["toxicity"] >= 0.5) == (r["toxic"] == 1)


def test_label_model_ignores_noisy_voters():
    """Two voters follow the label, one votes at random."""
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    votes = np.array([truth ^ (rng.random(4000) < 0.1), truth ^ (rng.random(4000) < 0.2), rng.random(4000) < 0.5], int).T
    patterns, inverse, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    toxic = np.bincount(inverse.ravel()[:400], truth[:400], len(patterns))
    clean = np.bincount(inverse.ravel()[:400], ~truth[:400], len(patterns))
    posterior = toxicity.label_model(patterns.astype(float), counts.astype(float), toxic, clean)
    assert ((posterior[inverse.ravel()] > 0.5) == truth).mean() > 0.88


def test_languages_and_spans(spark):
    words = {"aa": ["kalo", "kimo", "kuta", "koli"], "bb": ["szer", "szom", "vesz", "mesz"], "ru": ["мир", "дом", "лес"]}
    rows = [(i, prose(i, 40, words[lang]), lang) for lang in words for i in range(100 * len(lang) + ord(lang[0]), 100 * len(lang) + ord(lang[0]) + 20)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = prose(1, 30, words["aa"]) + ". " + prose(2, 50, words["bb"])
    asked = spark.createDataFrame([(1, mixed), (2, None), (3, "12 34!"), (4, "мир"), (5, "Kimo"), (6, "½ ²")], "doc_id long, text string")
    got = {r["doc_id"]: r["language"] for r in language.detect_languages(asked, model).collect()}
    assert [(s["lang"], s["start"], s["end"]) for s in got[1]["spans"]] == [("aa", 0, 30), ("bb", 30, 80)]
    assert [got[i]["lang"] for i in range(1, 7)] == ["bb", "und", "und", "ru", "aa", "und"]


def test_viterbi_equals_full_search():
    rng = np.random.default_rng(5)
    lengths = np.array([6, 4, 4, 1])
    scores = rng.normal(size=(15, 3)).round(3)
    got, at = language.viterbi(scores.copy(), lengths, 1.1), 0
    for n in lengths:
        own = scores[at:at + n]
        paths = np.array(np.meshgrid(*[range(3)] * n)).reshape(n, -1).T
        totals = own[np.arange(n), paths].sum(1) - 1.1 * (np.diff(paths, axis=1) != 0).sum(1)
        assert (got[at:at + n] == paths[totals.argmax()]).all()
        at += n


def test_suffix_tree_scores(spark, docs):
    rows = docs.collect()
    training = docs.where("doc_id % 5 != 1")
    got = {r["doc_id"]: r for r in suffix_tree.score_texts(docs, training).collect()}
    counts = Counter(w for r in rows if r["doc_id"] % 5 != 1 for w in [*suffix_tree.words((r["text"] or "").encode()), b" end"])
    total, unit = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for r in rows:
        tokens, own = [*suffix_tree.words((r["text"] or "").encode()), b" end"], got[r["doc_id"]]
        assert (own["n_tokens"], own["n_known"], own["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert own["base_score"] == pytest.approx(sum(np.log10((counts[t] + 0.5) / unit) for t in tokens))
        assert own["score"] <= 0
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())


def plain_tree(texts: list[str], depth: int = 3):
    """A function for the probability of a next word after other words, by the tree of all texts."""
    counts, total = Counter(), 0
    for words in ([*x.split(), "END"] for x in texts):
        total += len(words)
        counts.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + depth + 2, len(words) + 1)))
    distinct, leave, after = sum(len(g) == 1 for g in counts), {}, {}
    for gram, n in counts.items():
        if len(gram) > 1 and n >= 2:
            after.setdefault(gram[:-1], {})[gram[-1]] = (n - 0.5) / counts[gram[:-1]]

    def chance(context: tuple, word: str) -> float:
        if not context:
            n = counts[word,]
            return (n - 0.5) / (total + 1) if n else (0.5 * distinct + 1) / (total + 1)
        if context not in leave:
            return chance(context[1:], word)
        return after[context].get(word) or leave[context] * chance(context[1:], word)

    for context in sorted(after, key=len):
        own, usual = after[context], {w: chance(context[1:], w) for w in after[context]}
        left, usual_left = (max(1e-12, 1 - sum(x.values())) for x in (own, usual))
        gain = sum(p * np.log(p / usual[w]) for w, p in own.items()) + left * np.log(left / usual_left)
        if counts[context] * gain > len(own) * np.log(counts[context]) / 2:
            leave[context] = left / usual_left
    return chance, leave


@pytest.mark.parametrize("depth,shares", [(3, (1e-6, 0.01, 1.0)), (1, (0.01,))])
def test_scores_equal_plain_tree(spark, depth, shares):
    """Sequences seen only twice count, whether they are held by executors or joined."""
    texts = ["a b a b a c a b", "a b c a b"] * 20 + [prose(i, 40, [f"w{j}" for j in range(300)]) for i in range(30)]
    texts += ["seen only twice in all"] * 2
    chance, states = plain_tree(texts, depth)
    names = {w for x in texts for w in x.split()} | {"END", "never"}
    assert set(range(1, depth + 1)) == set(map(len, states))
    for context in states:
        assert sum(chance(context, w) for w in names) == pytest.approx(1, abs=1e-6)
    asked = [*texts[:2], *texts[40:50], "seen only twice in all", "only twice never in all", "a b never", ""]
    training = spark.createDataFrame([(x,) for x in texts], "text string")
    df = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    for share in shares:
        got = {r["doc_id"]: r["score"] for r in suffix_tree.score_texts(df, training, depth=depth, common_share=share, sequence_share=share).collect()}
        for i, x in enumerate(asked):
            words = [*x.split(), "END"]
            assert got[i] == pytest.approx(sum(np.log10(chance(tuple(words[max(0, j - depth):j]), w)) for j, w in enumerate(words)))
