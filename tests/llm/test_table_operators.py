"""Sharding, archives and vector search on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import hilbert_shards, neighbours, warc


def test_curve_visits_neighbours():
    for dims, bits in ((2, 3), (3, 2)):
        cells = list(itertools.product(range(1 << bits), repeat=dims))
        path = [cell for _, cell in sorted(zip(hilbert_shards.curve_positions(dims, bits), cells))]
        assert sorted(hilbert_shards.curve_positions(dims, bits)) == list(range(len(cells)))
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(None if i % 50 == 0 else i // 2, None if i % 7 == 0 else float(i % 13), "hot", i) for i in range(205)]
    df = spark.createDataFrame(rows, "id long, size double, source string, slot int")
    dims = [F.col("size"), hilbert_shards.text_rank("source"), F.col("id")]
    got = hilbert_shards.hilbert_shards(df, "id", dims, shards=8).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(8)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert sorted(map(len, slots.values())) == [25] * 3 + [26] * 5
    order = [r["curve"] for r in sorted(got, key=lambda r: (r["shard"], r["slot"]))]
    assert order == sorted(order)
    assert hilbert_shards.hilbert_shards(df.limit(0), "id", dims, shards=8).count() == 0


def test_shards_are_written_apart(spark, tmp_path):
    df = hilbert_shards.hilbert_shards(spark.range(100), "id", [F.col("id")], shards=4)
    hilbert_shards.write_shards(df, str(tmp_path / "shards"), files=4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.groupBy("shard").count().where("count = 25").count() == 4


@pytest.mark.parametrize("sent_rows", [0, 100])
def test_archives_round_trip(spark, tmp_path, sent_rows):
    same, tricky = "é" * 600, "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    pages = [(1, "http://a/1", same), (2, None, same), (3, "http://a b\r\nX: 1", same), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", ""), (8, "u", tricky)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.resolve_revisits(df, "page_id", "html", sent_rows=sent_rows), path, "page_id", "url", "html", file_records=3)
    got = {int(r["record_id"]): r for r in warc.captured_payloads(warc.read_archives(spark, path)).collect()}
    assert len(got) == 8
    for key, _, html in pages:
        body, own = (html or "").encode(), got[key]
        assert (own["payload_bytes"], own["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert (own["record_type"], own["refers_to"]) == (("revisit", "3") if key in (1, 2) else ("response", None))
    payloads = {r["record_id"]: bytes(r["payload"]).decode() for r in warc.read_archives(spark, path).collect()}
    assert payloads["8"] == tricky and payloads["3"] == same and payloads["1"] == ""


def test_responses_keep_their_own_payloads(spark, tmp_path):
    """Pages that share an id or have none, and a revisit of one that shares its id."""
    pages = [(5, "a" * 1500), (5, "b" * 1200), (5, "c"), (None, "dd"), (None, "eee"), (4, "b" * 1200), (3, "a" * 1500)]
    df = spark.createDataFrame([(k, "u", html) for k, html in pages], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.resolve_revisits(df, "page_id", "html"), path, "page_id", "url", "html")
    got = [(r["record_id"], r["payload_bytes"], r["payload_digest"]) for r in warc.captured_payloads(warc.read_archives(spark, path)).collect()]
    expected = [(None if k is None else str(k), len(html), hashlib.sha1(html.encode()).hexdigest()) for k, html in pages]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_nearest_rows_are_found(spark):
    """Recall against all distances, with copies, unusable vectors and other lengths among the rows."""
    rng = np.random.default_rng(2)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(1500, 16)).round(4).tolist())}
    vectors |= {i: vectors[0] for i in range(1500, 1520)}
    odd = {2000: None, 2001: [0.0] * 16, 2002: [float("nan")] * 16, 2003: [None] * 16, 2004: [1.0, 2.0]}
    df = spark.createDataFrame([(i, v, "clash") for i, v in (vectors | odd).items()], "vec_id long, embedding array<double>, score string")
    got: dict[int, list] = {}
    for r in neighbours.nearest(df, df.where("vec_id % 50 = 0"), shard_rows=400, block_rows=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == {i for i in vectors if i % 50 == 0}
    ids, table, found = np.array(list(vectors)), np.array(list(vectors.values())), 0
    for query, near in got.items():
        away = np.sqrt(((table - vectors[query]) ** 2).sum(1))
        best = [i for i in ids[np.lexsort((ids, away))] if i != query][:10]
        found += len({i for i, _ in near} & set(best))
        assert near == sorted(near, key=lambda x: (x[1], x[0])) and len(near) == 10
    assert found >= 0.9 * 10 * len(got)
    assert [i for i, _ in got[0]] == list(range(1500, 1510))
    assert neighbours.nearest(df, df.limit(0)).count() == 0


def test_missing_and_repeated_keys_in_a_search(spark):
    """Rows without a key take no part, and a query given twice is answered once."""
    rows = [(i, [float(i + 1), 1.0]) for i in range(30)] + [(None, [1.0, 1.0]), (3, [4.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id = 3 or vec_id is null"), k=4).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got] == [(3, 1, 2, 1.0), (3, 2, 4, 1.0), (3, 3, 1, 2.0), (3, 4, 5, 2.0)]
