"""Raw change files: decompression, decryption and CSV parsing.

A change file is UTF-8 CSV with a header row: comma separated, double-quote quoting with
doubled quotes, line breaks allowed inside quotes, backslash literal, an empty cell the empty
string. Columns bind by the file's own header, in any order or subset.

Files arrive as rows of bytes, either from a landing table or from storage through Spark's
``binaryFile`` source. Spark distributes the files over tasks; each task decompresses and
parses its files with Arrow's CSV reader (``mapInArrow``), which is vectorised C++. One file
is the unit of work, as a file cannot be split before it is decompressed; a task holds it
compressed, and a block of its plain text.

The codec always comes from the manifest (or the caller), never from the file name.
Decryption is AES-CBC with PKCS padding and the IV in the first 16 bytes, done by Spark's
built-in ``try_aes_decrypt`` against keys joined in as data, so that no key ever appears as a
literal in a query plan or log.
"""

from __future__ import annotations

import csv
import gzip
import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.spec import ACCOUNT_LAYOUT

CHANGE_COLUMNS = ACCOUNT_LAYOUT.cell_names
CODECS = ("none", "gzip", "zstd")
#: Bytes of plain text that are parsed at a time, and the most for files with very long records.
BLOCK, LARGEST_BLOCK = 8 << 20, (1 << 31) - 1

# The per-file parsers run on executors; shipping this module with them by value means
# executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parsed_schema(columns=CHANGE_COLUMNS) -> str:
    return ("file_name string, batch_id bigint, file_no int, line_no int, "
            + ", ".join(f"{c} string" for c in columns))


class _Frames(io.RawIOBase):
    """The plain bytes of a zstd file. It may hold several frames, one after another; the last one must be whole."""

    def __init__(self, data: bytes):
        self._source, self._given, self._frame, self._plain = io.BytesIO(data), b"", None, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        import zstandard

        while not self._plain:
            given = self._given or self._source.read(1 << 16)
            if not given:
                if self._frame is not None:
                    raise ValueError("the file ends within a frame")
                return 0
            self._frame = self._frame or zstandard.ZstdDecompressor().decompressobj()
            self._plain, self._given = memoryview(self._frame.decompress(given)), b""
            if self._frame.eof:
                self._given, self._frame = self._frame.unused_data, None
        n = min(len(into), len(self._plain))
        into[:n] = self._plain[:n]
        self._plain = self._plain[n:]
        return n


def open_plain(data: bytes, codec: str | None):
    """A file's plain bytes to read from, decompressed as they are read. A file that ends too early fails when its end is reached."""
    if codec in (None, "none"):
        return io.BytesIO(data)
    if codec == "gzip":
        return gzip.GzipFile(fileobj=io.BytesIO(data))
    if codec == "zstd":
        return io.BufferedReader(_Frames(data), 1 << 20)
    raise ValueError(f"unknown codec {codec!r}")


def header_of(file) -> list[str]:
    """The first CSV record of a file, or an empty list for an empty file."""
    return next(csv.reader(io.TextIOWrapper(file, "utf-8", newline="")), [])


def csv_batches(data: bytes, codec: str | None, columns=CHANGE_COLUMNS, block: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """A file's records in order, in batches of all-text columns bound by header name; absent columns are NULL.

    Only about one block of the plain text is in memory at a time. A record that is longer than a block has the
    file read again in larger blocks. In a file of one column a blank line is a record with an empty cell."""
    from pyarrow import csv as pacsv

    first = open_plain(data, codec).read(block)
    in_one_block = len(first) < block
    if in_one_block and not re.search(rb"[\r\n]", first):
        return  # nothing, or a header alone
    header, done = header_of(open_plain(data, codec)), 0
    while header:
        seen = 0
        try:
            reader = pacsv.open_csv(
                open_plain(data, codec),
                read_options=pacsv.ReadOptions(use_threads=False, block_size=block),
                parse_options=pacsv.ParseOptions(delimiter=",", quote_char='"', double_quote=True,
                                                 escape_char=False, newlines_in_values=True,
                                                 ignore_empty_lines=len(header) > 1),
                convert_options=pacsv.ConvertOptions(column_types={h: pa.string() for h in header},
                                                     strings_can_be_null=False, quoted_strings_can_be_null=False,
                                                     null_values=[]))
            for batch in reader:
                new = batch.slice(min(batch.num_rows, max(0, done - seen)))
                seen += batch.num_rows
                if new.num_rows:
                    done = seen
                    yield pa.RecordBatch.from_arrays(
                        [new.column(c) if c in header else pa.nulls(new.num_rows, pa.string()) for c in columns], names=list(columns))
            return
        except pa.ArrowInvalid as e:
            if in_one_block or "increase block size" not in str(e) or block >= LARGEST_BLOCK:
                raise
            block = min(8 * block, LARGEST_BLOCK)


def _files(batches, columns):
    """The files of some Arrow batches, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield [batch.column(c)[i].as_py() for c in columns]


def _parse_batches(columns):
    names = ["file_name", "batch_id", "file_no", "line_no"] + list(columns)

    def run(batches):
        for name, batch_id, file_no, content, codec in _files(batches, ["file_name", "batch_id", "file_no", "content", "codec"]):
            line = 1
            try:
                for rows in csv_batches(content, codec, columns):
                    n = rows.num_rows
                    place = [pa.array([name] * n, pa.string()), pa.array([batch_id] * n, pa.int64()),
                             pa.array([file_no] * n, pa.int32()), pa.array(range(line, line + n), pa.int32())]
                    line += n
                    yield pa.RecordBatch.from_arrays(place + rows.columns, names=names)
            except Exception as e:  # a wrong key can give bytes that only fail here
                raise ValueError(f"cannot read {name} (codec {codec}): {e}") from e
    return run


def parse_files(files: DataFrame, columns=CHANGE_COLUMNS) -> DataFrame:
    """Rows of ``files`` (file_name, batch_id, file_no, content, codec) to text change rows:
    one row per data record with its 1-based ``line_no``."""
    src = files.select("file_name", F.col("batch_id").cast("bigint"), F.col("file_no").cast("int"),
                       "content", "codec")
    return src.mapInArrow(_parse_batches(list(columns)), parsed_schema(columns))


def _header_batches(batches):
    for name, content, codec in _files(batches, ["file_name", "content", "codec"]):
        try:
            header = header_of(open_plain(content, codec))
        except Exception as e:
            raise ValueError(f"cannot read {name} (codec {codec}): {e}") from e
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.string()), pa.array([header], pa.list_(pa.string()))], names=["file_name", "header"])


def file_headers(files: DataFrame) -> DataFrame:
    """Each file's header record (file_name, header array)."""
    return files.select("file_name", "content", "codec").mapInArrow(
        _header_batches, "file_name string, header array<string>")


def with_codec(landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landing files with their manifest entry (codec, kind, target, markers)."""
    m = manifest.select("batch_id", "file_no", "codec", "file_kind", "target_table").dropDuplicates(["batch_id", "file_no"])
    return landing.join(m, ["batch_id", "file_no"])


def read_landing(landing: DataFrame, manifest: DataFrame, codecs=CODECS) -> DataFrame:
    """Parse landing files whose manifest codec is in ``codecs``."""
    files = with_codec(landing, manifest).filter(F.col("codec").isin(*codecs))
    return parse_files(files)


def decrypt(files: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Replace ``content`` with its AES-CBC decryption under the file's own key.

    ``keys`` is a (file_name, key) table; without it, ``files`` has the keys as ``secret_key``. A file without a key, shorter than the 16-byte IV,
    or that does not decrypt under its key fails the job, naming the file.
    """
    plain = F.expr("try_aes_decrypt(content, __key, 'CBC', 'PKCS')")
    err = F.raise_error(F.concat(F.lit("cannot decrypt "), F.col("file_name")))
    keyed = (files.withColumnRenamed("secret_key", "__key") if keys is None
             else files.join(keys.select("file_name", F.col("key").alias("__key")), "file_name", "left"))
    return (keyed.withColumn("content", F.when(plain.isNull() | (F.length("content") < 16), err).otherwise(plain))
            .drop("__key"))


def read_encrypted_landing(landing: DataFrame, manifest: DataFrame, keys: DataFrame) -> DataFrame:
    """Decrypt, then decompress by the manifest codec, then parse."""
    return parse_files(decrypt(with_codec(landing, manifest), keys))


def _full_path(spark: SparkSession, path: str) -> str:
    """The path as Spark reports it for a file that it has read: with the file system it is on."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString()


def folder_files(spark: SparkSession, folder: str, names=None, stream: bool = False) -> DataFrame:
    """The files anywhere below `folder`, or those called `names`: file_name, relative to it, and content.

    As a stream each file comes once, when it has arrived. Files should be moved there whole."""
    root = _full_path(spark, folder).rstrip("/")
    reader = (spark.readStream if stream else spark.read).format("binaryFile").option("recursiveFileLookup", True)
    paths = root if names is None else [re.sub(r"([{}\[\]*?\\])", r"\\\1", f"{root}/{n}") for n in names]
    files = reader.schema("path string, modificationTime timestamp, length bigint, content binary").load(paths)
    return files.select(F.substring(F.col("path"), len(root) + 2, 2**31 - 1).alias("file_name"), "content")


def read_landing_folder(spark: SparkSession, folder: str, manifest: DataFrame, stream: bool = False) -> DataFrame:
    """The text change rows of a landing folder's files that the manifest knows, read once or as a stream."""
    known = manifest.select("file_name", "batch_id", "file_no", "codec").dropDuplicates(["file_name"])
    return parse_files(folder_files(spark, folder, stream=stream).join(known, "file_name"))


def read_change_files(spark: SparkSession, paths, codec: str = "none", batch_id: int = 0,
                      columns=CHANGE_COLUMNS) -> DataFrame:
    """Parse change files from storage, numbering files in the order of ``paths``."""
    paths = [_full_path(spark, p) for p in paths]
    order = spark.createDataFrame([(p, i) for i, p in enumerate(paths)], "path string, file_no int")
    raw = spark.read.format("binaryFile").load(paths).select("path", "content")
    files = (raw.join(order, "path")
             .select(F.col("path").alias("file_name"), F.lit(batch_id).alias("batch_id"), "file_no",
                     "content", F.lit(codec).alias("codec")))
    return parse_files(files, columns)
