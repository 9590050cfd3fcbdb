"""Packing, archives, vector search and token totals: exact round trips and brute force."""

from __future__ import annotations

import hashlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tablesync.llm import packing, token_totals, vector_search, warc
from tablesync.llm.tokens import WordTokenizer, tokenizer_file
from tablesync.sinks.scratch import scratch_dir

TEXTS = [None, "", " \n\t", "It's 12 o'clock.", "É é \u00a0x", "word, " * 9000, "<|endoftext|>a b", "<|ENDOFTEXT|>A b", "same text", "same text", "ΑΣ ΑΣ.", "a\x1cb"]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file("word_bpe_49k.json")


def test_pieces_are_handed_on_in_small_batches(monkeypatch, definition):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    pack = packing._packing(SimpleNamespace(value=definition), 4096, 2, 1.0, 1 / 1024, packing.WINDOW_TOKENS, pa.int64())
    batches = list(pack([pa.record_batch([pa.array(range(1200)), pa.array(["word"] * 1200)], ["id", "text"])]))
    assert len(set(x for b in batches for x in b.column(0).to_pylist())) == 1200
    assert max(b.num_rows for b in batches) <= packing.PIECES_AT_ONCE <= 500


def test_packed_pieces_give_back_every_token(spark, definition):
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, offset int")
    rows = packing.pack_documents(docs.coalesce(2), definition, capacity=512, window=5000).collect()
    plain = WordTokenizer(definition)._tokenizer
    for k, t in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["tokens"], "<u4") for r in own]).tolist()
        assert ids == plain.encode(t or "", add_special_tokens=False).ids + [2] and {r["doc_tokens"] for r in own} == {len(ids)}
    sizes = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sizes.get(r["sequence_id"], 0)
        sizes[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 512 and n & (n - 1) == 0 for n in sizes.values())
    assert packing.pack_documents(docs.limit(0), definition).count() == 0


def test_costs_are_even():
    lengths = np.random.default_rng(1).integers(1, 300, 2000)
    pieces, _ = packing.assign(lengths, 1024, 1.0, 0.01)
    full = [pieces[pieces[:, 3] == s][:, 2] for s in np.unique(pieces[:, 3])]
    costs = [float((n + 0.01 * n * n).sum()) for n in full if n.sum() == 1024]
    assert max(costs) < 1.35 * min(costs)


def test_archives_of_the_same_pages_are_alike_file_by_file(spark):
    pages = spark.range(40000).selectExpr("id * id as page_id", "concat('http://a/', id) as url", "repeat(sha1(string(id)), 1 + id % 40) as html")
    manifests, partitions = [], spark.conf.get("spark.sql.shuffle.partitions")
    for count, dealt in ((partitions, pages), ("5", pages.repartition(3, "url"))):
        spark.conf.set("spark.sql.shuffle.partitions", count)
        folder = scratch_dir(spark, "archive")
        manifests.append([r.asDict() for r in warc.write_archive(dealt, folder, file_bytes=1 << 20).orderBy("file").collect()])
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert manifests[0] == manifests[1] and len({m["file"][:11] for m in manifests[0]}) > 3
    assert sum(m["records"] for m in manifests[0]) == 40000


def test_archive_round_trip(spark):
    big = "x" * 1500
    pages = [(1, "http://a/", big), (2, "http://b/\r\n", big), (3, None, big), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (None, "n", "ä" * 800), (9, "n", "ä" * 800), (7, "u", ""), (7, "u", "")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    folder = scratch_dir(spark, "archive")
    assert warc.write_archive(df, folder, file_bytes=700).count() > 1
    rows = warc.read_archive(spark, folder).collect()
    assert len(rows) == len(pages)
    found = {r["page_id"]: r for r in rows}
    assert {k: r["refers_to"] for k, r in found.items()} == {1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None, 7: None, None: 9, 9: None}
    for k, _, html in pages:
        data = (html or "").encode()
        assert (found[k]["payload_bytes"], found[k]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[k]["payload"] == (data if found[k]["record_type"] == "response" else None)
    again = scratch_dir(spark, "archive")
    assert [r.asDict() for r in warc.write_archive(df, again, file_bytes=700).orderBy("file").collect()] == [
        r.asDict() for r in spark.read.parquet(f"{folder}/manifest").orderBy("file").collect()]
    empty = scratch_dir(spark, "archive")
    assert warc.write_archive(df.limit(0), empty).count() == 0 and warc.read_archive(spark, empty).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(k, (draw.normal(size=8) * (1 if k % 7 else 100)).tolist(), "x") for k in range(300)]
    rows += [(300, rows[0][1], "x"), (301, rows[0][1], "x")]
    odd = [(302, None, "x"), (303, [], "x"), (304, [1.0, None] * 4, "x"), (305, [float("nan")] * 8, "x"), (306, [float("inf")] * 8, "x"), (None, rows[0][1], "x"), (307, [1.0], "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    out = vector_search.top_vectors(df, df.where("vec_id % 20 = 0"), k=5).collect()
    cells = {k: np.floor(64 * np.array(v)).astype(int) for k, v, _ in rows}
    for q in range(0, 301, 20):
        want = sorted((-int(cells[q] @ cells[k]), k) for k in cells if k != q)[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted((r for r in out if r["query_id"] == q), key=lambda r: r["rank"])] == want
    assert vector_search.top_vectors(df.limit(0), df).count() == 0


def test_totals_follow_signed_changes_once(spark, definition):
    folder = scratch_dir(spark, "totals")
    schema = "op string, source string, lang string, tokenizer_version string, tokens long, old_tokens long"
    assert token_totals.read_totals(spark, folder).count() == 0
    first = spark.createDataFrame([("insert", "a", "en", "1", 10, None), ("insert", "a", "en", "1", 5, None), ("insert", None, None, "1", 7, None)], schema)
    second = spark.createDataFrame([("delete", "a", "en", "1", 5, None), ("revise", "a", "en", "1", 12, 10), ("delete", None, None, "1", 7, None)], schema)
    assert token_totals.commit_batch(first, folder, "first") and token_totals.commit_batch(second, folder, "second")
    assert not token_totals.commit_batch(first, folder, "first")
    assert [tuple(r) for r in token_totals.read_totals(spark, folder).collect()] == [("a", "en", "1", 1, 12)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, tokens string")
    counts = {r["doc_id"]: r["tokens"] for r in token_totals.count_tokens(docs, definition).collect()}
    plain = WordTokenizer(definition)._tokenizer
    assert counts == {k: len(plain.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(TEXTS)}
