"""Writing pages as WARC archives from many tasks, and reading them back.

Records are sorted by page over all files, and a task starts a new file when the compressed size
reaches the limit. A file is written under a temporary name of its own and renamed when it is
complete. The archive consists of the files that its manifest lists, which is written last: what a
lost or repeated task leaves behind is never read. Names and contents depend on the pages alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.sinks.scratch import stored

#: A task writes about this many bytes of payload at least, and at most _FILES_A_TASK times the size of a file; in between, a _TASKS-th of all.
_LEAST_TASK_BYTES, _TASKS, _FILES_A_TASK = 4 << 20, 64, 8
_NO_PAGE = -(1 << 63)
_MANIFEST = "file string, records long, bytes long, sha1 string"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit holds the HTTP header only, which tells the payload's size."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += [f"WARC-Payload-Digest: {_digest(payload)}", f"WARC-Block-Digest: {_digest(block)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _writing(folder: str, most: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _place(folder)
        part = TaskContext.get().partitionId()
        system.create_dir(root, recursive=True)
        out, state, number = None, [0, 0, hashlib.sha1()], 0
        temporary = ""

        def close() -> pa.RecordBatch:
            nonlocal out, state, number
            out.close()
            name = f"part-{part:06d}-{number:05d}.warc.gz"
            system.move(temporary, f"{root}/{name}")
            done = pa.RecordBatch.from_pylist([{"file": name, "records": state[0], "bytes": state[1], "sha1": state[2].hexdigest()}])
            out, state, number = None, [0, 0, hashlib.sha1()], number + 1
            return done

        page, copies = None, {}
        for batch in batches:
            for own, url, html, digest, refers in zip(*(c for c in map(pa.Array.to_pylist, batch.columns))):
                if own != page:
                    page, copies = own, {}
                if refers is not None:  # comes before the page's own row
                    copies[digest] = refers
                    continue
                data = record(own, url, (html or "").encode(), copies.get(digest), date)
                if out is None:
                    temporary = f"{root}/.{uuid.uuid4().hex}.open"
                    out = system.open_output_stream(temporary, compression=None)
                out.write(data)
                state[0] += 1
                state[1] += len(data)
                state[2].update(data)
                if state[1] >= most:
                    yield close()
        if out is not None:
            yield close()
    return write


def _bounds(rows: DataFrame, file_bytes: int) -> np.ndarray:
    """The first page of each task, from exact sums of bytes, so that they depend on the pages alone.

    Pages are sorted over sampled ranges, but a page's place in the running sum is the same for any ranges."""
    sizes = rows.groupBy("page").agg(F.sum(F.octet_length("html") + 500).alias("bytes"))
    sizes = stored(sizes.repartitionByRange("page").withColumn("range", F.spark_partition_id()), "page-sizes")
    # One row per range.
    ranges = sizes.groupBy("range").agg(F.sum("bytes").alias("all")).withColumn("until", F.sum("all").over(Window.orderBy("range")))
    total = ranges.agg(F.max("until")).first()[0] or 0
    task = min(max(_LEAST_TASK_BYTES, total // _TASKS), _FILES_A_TASK * file_bytes)
    here = F.sum("bytes").over(Window.partitionBy("range").orderBy("page")) - F.col("bytes")
    placed = sizes.withColumn("here", here).join(ranges, "range").select("page", F.floor((F.col("until") - F.col("all") + F.col("here")) / task).alias("task"))
    return np.array(sorted(r["page"] for r in placed.groupBy("task").agg(F.min("page").alias("page")).where("page is not null").collect()), np.int64)


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  file_bytes: int = 64 << 20, revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page into a new folder; returns the manifest (file, records, bytes, sha1).

    The payload is the html in UTF-8, a null one being empty. Of the pages with equal payloads of at
    least `revisit_bytes`, that with the largest id is a response and the others are revisits of it;
    pages that share an id and payload are alike. A null id is allowed; a page without one that
    has a copy with an id is a revisit. `folder` must be one that all executors reach (file, hdfs, s3 or gs)
    and be new. An empty table gives a manifest without files.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"), F.lit(None).cast("long").alias("refers"))
    large = rows.where(F.octet_length("html") >= revisit_bytes).select("page", "digest")
    first = large.groupBy("digest").agg(F.max("page").alias("refers"), F.count("*").alias("n")).where("n > 1 and refers is not null")
    copies = large.join(first, "digest").where("not page <=> refers").select(
        "page", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "refers").distinct()
    spark = pages.sparkSession
    bounds = _bounds(rows, file_bytes)

    @F.pandas_udf("int")
    def task_of(page: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page.to_numpy(), "right"))

    # Rows without a page come first, in a task of their own. Which pages are revisits arrives in the same order as the pages, ahead of each, so that payloads move once.
    dealt = rows.union(copies).withColumn("task", task_of(F.coalesce("page", F.lit(_NO_PAGE)))).repartitionById(len(bounds) + 1, "task").drop("task")
    ordered = dealt.sortWithinPartitions("page", F.col("refers").isNull(), "digest", "url")
    ordered.mapInArrow(_writing(folder, file_bytes, date), _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an open compressed archive."""
    unpack, held, pending = zlib.decompressobj(31), [], b""
    while data := pending or stream.read(1 << 20):
        held.append(unpack.decompress(data))
        pending = unpack.unused_data
        if unpack.eof:
            head, _, rest = b"".join(held).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[: int(fields["Content-Length"])]
            unpack, held = zlib.decompressobj(31), []
    if held:
        raise ValueError("the archive ends within a record")


def _reading(folder: str, payloads: bool):
    def number(urn: str | None) -> int | None:
        return int(urn[10:-1]) if urn and len(urn) > 11 else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _place(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for fields, block in records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        full = fields["WARC-Type"] == "response"
                        if _digest(block) != fields["WARC-Block-Digest"] or full and _digest(payload) != fields["WARC-Payload-Digest"]:
                            raise ValueError(f"{name}: {fields['WARC-Record-ID']} doesn't match its digest")
                        rows.append({
                            "page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                            "payload_bytes": len(payload) if full else int(re.search(rb"Content-Length: (\d+)", http)[1]),
                            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(), "record_type": fields["WARC-Type"],
                            "refers_to": number(fields.get("WARC-Refers-To")), "payload": payload if full and payloads else None})
                        size += len(block) if payloads else 200
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return read


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """A row for each record of the files in the folder's manifest; digests are checked on the way.

    A revisit has no payload of its own but tells the size and digest of the one that it refers to.
    """
    files = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(_reading(folder, payloads), _RECORD)
