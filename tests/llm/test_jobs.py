"""The jobs over a folder of small made-up tables, compared with plain Python down to the digests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from marketframe.llm import components, jobs
from marketframe.llm.common import durable

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

RNG = random.Random(11)
VOCABULARY = [f"{a}{b}" for a in ("mor", "tel", "Ka", "élo", "zu") for b in ("ra", "ND", "vik", "sho", "3", "lumen")]


def prose(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


PASSAGE = prose(30)
ITEMS = [PASSAGE, "Short item of five words", prose(13), PASSAGE, "", None, "?!"]
FOOTER = "  All rights reserved by nobody  "
TEXTS = [
    None, "", "\n", "?!", "one", "short ITEM of five words", f"{prose(9)}\n{FOOTER}\n{prose(5)}", f"{prose(400)} {PASSAGE.upper()}",
    f"{PASSAGE} {prose(700)}", f"{FOOTER.strip().upper()}\n{FOOTER}", *(f"{prose(20 + i)}\n{FOOTER}\ntiny\ntiny" for i in range(12)),
]
TEXTS += TEXTS[:9]
DOCS = [(3 * i + 1, text) for i, text in enumerate(TEXTS)]
PAGES = [None, "", "<p>é</p>", "<p>small</p>", "<p>small</p>", *["<p>copied</p>" * 90] * 4, "<p>alone</p>" * 90]


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    ids, texts = map(list, zip(*DOCS))
    tables = {
        "documents": {"doc_id": ids, "text": texts, "lang": ["en"] * len(ids), "source": ["web", None, "crawl-1"] * 10 + ["web"] * (len(ids) - 30)},
        "benchmark": {"item_id": [f"item-{i}" for i in range(len(ITEMS))], "text": ITEMS},
        "pages": {"page_id": list(range(len(PAGES))), "url": [f"http://pages.test/{i}" for i in range(len(PAGES))], "html": PAGES},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def lowered(text: str | None) -> str:
    """Text with only A-Z in lower case."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df, *columns: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_shards(spark, root):
    found = jobs.shard_documents(spark, root)
    bodies = [(i, (text or "").encode()) for i, text in DOCS]
    assert rows(found, "doc_id", "size", "text_crc32") == [(i, len(body) + 1, zlib.crc32(body)) for i, body in bodies]
    slots: dict[int, list[int]] = {}
    for shard, slot in rows(found, "shard", "slot"):
        slots.setdefault(shard, []).append(slot)
    assert sorted(slots) == list(range(8))
    assert all(held == list(range(len(held))) for held in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_contamination(spark, root):
    windows: dict[tuple, set[str]] = {}
    for i, item in enumerate(ITEMS):
        words = LETTERS.findall(lowered(item))
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at:at + 13]), set()).add(f"item-{i}")
    expected = []
    for doc_id, text in DOCS:
        words, hit, items = LETTERS.findall(lowered(text)), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    items |= owners
        expected.append((doc_id, len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words)))
    assert {row[-1] for row in expected if row[2]} == {True, False}  # hits on both sides of the rule
    assert rows(jobs.document_contamination(spark, root), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_tokens(spark, root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for doc_id, text in DOCS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert rows(jobs.document_tokens(spark, root), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_page_archives(spark, root):
    bodies = [(page or "").encode() for page in PAGES]
    expected = []
    for i, body in enumerate(bodies):
        last = max(j for j, other in enumerate(bodies) if other == body)
        revisit = len(body) >= 1000 and last != i
        expected.append((i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    assert rows(jobs.page_archives(spark, root), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_likelihoods(spark, root):
    tokens = {doc_id: [*SPACED.findall(lowered(text)), None] for doc_id, text in DOCS}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in tokens}
    counts = Counter(token for doc_id, found in tokens.items() if not held_out[doc_id] for token in found)
    unit = counts.total() + 0.5 * (len(counts) + 1)
    found = {r["doc_id"]: r for r in jobs.document_likelihoods(spark, root).collect()}
    assert found.keys() == tokens.keys()
    for doc_id, own in tokens.items():
        r = found[doc_id]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[doc_id], len(own), sum(t in counts for t in own), counts.total())
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / unit) for t in own))


def test_lines(spark, root):
    lines = {doc_id: (text or "").split("\n") for doc_id, text in DOCS}
    holders: dict[str, set[int]] = {}
    for doc_id, own in lines.items():
        for line in own:
            holders.setdefault(lowered(line.strip(" \t\n\v\f\r")), set()).add(doc_id)
    expected = []
    for doc_id, own in lines.items():
        keys = [lowered(line.strip(" \t\n\v\f\r")) for line in own]
        kept = [line for line, key in zip(own, keys) if len(key) < 10 or min(holders[key]) == doc_id]
        expected.append((doc_id, len(own), len(own) - len(kept), digest("\n".join(kept))))
    assert any(row[2] for row in expected)
    assert rows(jobs.document_lines(spark, root), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_benchmark_matches(spark, root):
    terms = {doc_id: Counter(TERMS.findall(lowered(text))) for doc_id, text in DOCS}
    docs, total = sum(map(bool, terms.values())), sum(own.total() for own in terms.values())
    held = Counter(term for own in terms.values() for term in own)
    expected = []
    for i, item in enumerate(ITEMS):
        scores = {}
        for doc_id, own in terms.items():
            m = 75 + 25 * own.total() * docs // total
            scores[doc_id] = sum(
                math.floor(1000 * math.log((2 * docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                for t in TERMS.findall(lowered(item)) if own[t]
            )
        best = sorted((-score, doc_id) for doc_id, score in scores.items() if score > 0)[:20]
        expected += [(f"item-{i}", rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    assert rows(jobs.benchmark_matches(spark, root), "item_id", "rank", "doc_id", "score") == expected


def test_links_are_not_gathered_on_the_driver(spark, monkeypatch, capsys):
    """Every pass over a graph joins its tables where they are, however small they are."""
    def explained(df):
        df.explain()
        return durable(df)

    monkeypatch.setattr(components, "durable", explained)
    links = spark.createDataFrame([(1, 2), (3, 2), (7, 8), (8, 9)], "src long, dst long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    plans = capsys.readouterr().out
    assert found == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7}
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
