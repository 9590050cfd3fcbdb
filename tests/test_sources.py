"""Parsing, decompressing and decrypting change files."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
import zstandard
from pyspark.sql import functions as F

from tablesync.sources import landing as L

COLS = ["id", "a", "b"]


def _files(spark, entries):
    return spark.createDataFrame(
        [(name, 1, i, bytearray(content), codec) for i, (name, content, codec) in enumerate(entries)],
        "file_name string, batch_id bigint, file_no int, content binary, codec string")


def test_csv_rules_and_header_binding(spark):
    text = ('id,b,a\n1,"x, ""quoted""\nline",\\\n2,,"" \n').encode()
    other = b"a,id\nq,3\n"
    out = L.parse_files(_files(spark, [("f1", text, "none"), ("f2", other, "none"), ("f3", b"", "none")]), COLS)
    rows = sorted((r["file_name"], r["line_no"], r["id"], r["a"], r["b"]) for r in out.collect())
    assert rows == [("f1", 1, "1", "\\", 'x, "quoted"\nline'), ("f1", 2, "2", " ", ""), ("f2", 1, "3", "q", None)]


def test_codecs_come_from_the_manifest(spark):
    text = b"id,a,b\n1,2,3\n"
    files = [("plain.csv.gz", text, "none"), ("g.csv", gzip.compress(text), "gzip"),
             ("z.csv", zstandard.ZstdCompressor().compress(text), "zstd")]
    out = L.parse_files(_files(spark, files), COLS)
    assert sorted(r["file_name"] for r in out.collect()) == ["g.csv", "plain.csv.gz", "z.csv"]


@pytest.mark.parametrize("content, codec", [(b"not gzip", "gzip"), (gzip.compress(b"id,a\n1,2\n")[:-6], "gzip"),
                                            (zstandard.ZstdCompressor().compress(b"id,a\n1,2\n")[:-3], "zstd"), (b"id,a\n1,2,3\n", "none")])
def test_unreadable_file_is_named(spark, content, codec):
    with pytest.raises(Exception, match="broken.gz"):
        L.parse_files(_files(spark, [("broken.gz", content, codec)]), COLS).collect()


@pytest.mark.parametrize("codec, pack", [("none", bytes), ("gzip", gzip.compress), ("zstd", zstandard.ZstdCompressor().compress)])
def test_records_across_blocks(codec, pack):
    # Every fifth record has a line break within quotes, and one is longer than a block.
    notes = [f"note\n{i}," if i % 5 == 0 else f"note {i}" for i in range(500)]
    notes[300] = "x\n" * 900
    text = "a,id\r\n" + "".join(f'"{n}",{i}\n' + "\n" * (i % 3) for i, n in enumerate(notes))
    batches = list(L.csv_batches(pack(text.encode()), codec, COLS, block=256))
    assert len(batches) > 10
    assert [(r["id"], r["a"], r["b"]) for b in batches for r in b.to_pylist()] == [(str(i), n, None) for i, n in enumerate(notes)]


def test_files_without_records():
    assert [list(L.csv_batches(data, "none", COLS)) for data in (b"", b"id,a\n", b"id,a")] == [[], [], []]


def _encrypt(spark, files):
    # Keys made up for the test.
    keys = spark.createDataFrame([(n, bytearray(os.urandom(32))) for n, _, _ in files], "file_name string, key binary")
    enc = _files(spark, files).join(keys, "file_name").withColumn(
        "content", F.expr("aes_encrypt(content, key, 'CBC', 'PKCS')")).drop("key")
    return enc, keys


def test_decrypt_then_decompress(spark):
    text = b"id,a,b\n1,2,3\n4,5,6\n"
    enc, keys = _encrypt(spark, [("g.csv", gzip.compress(text), "gzip"), ("p.csv", text, "none")])
    out = L.parse_files(L.decrypt(enc, keys), COLS)
    assert sorted((r["file_name"], r["id"]) for r in out.collect()) == [("g.csv", "1"), ("g.csv", "4"), ("p.csv", "1"), ("p.csv", "4")]
    plan = out._jdf.queryExecution().toString().lower()
    for k in keys.collect():
        assert bytes(k["key"]).hex() not in plan


def test_wrong_key_or_short_file_fails_naming_it(spark):
    enc, _ = _encrypt(spark, [("secret.csv", b"id\n1\n", "none")])
    # A different random key, made up for the test.
    wrong = spark.createDataFrame([("secret.csv", bytearray(os.urandom(32)))], "file_name string, key binary")
    with pytest.raises(Exception, match="secret.csv"):
        L.parse_files(L.decrypt(enc, wrong), COLS).collect()
    short = _files(spark, [("tiny.csv", b"0123456789", "none")])
    keys = spark.createDataFrame([("tiny.csv", bytearray(os.urandom(32)))], "file_name string, key binary")
    with pytest.raises(Exception, match="tiny.csv"):
        L.parse_files(L.decrypt(short, keys), COLS).collect()


def test_read_change_files_from_storage(spark):
    folder = tempfile.mkdtemp(prefix="tablesync-files-")
    paths = []
    for i, body in enumerate([b"id,a\n1,x\n", b"a,id\ny,2\n"]):
        p = os.path.join(folder, f"f{i}.csv.gz")
        with open(p, "wb") as fh:
            fh.write(gzip.compress(body))
        paths.append(p)
    out = L.read_change_files(spark, paths, codec="gzip", columns=COLS)
    assert sorted((r["file_no"], r["id"], r["a"]) for r in out.collect()) == [(0, "1", "x"), (1, "2", "y")]
