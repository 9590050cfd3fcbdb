"""Packing documents into training sequences of even attention cost.

A piece of n tokens costs `linear * n + quadratic * n^2`, as attention within a document does. In
descending length, documents go to the cheapest sequence that still has room for them. Documents are
packed where they are read: a task packs a window of a bounded number of tokens at a time, so nothing
is shuffled and no window depends on another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.tokens import WordTokenizer, text_parts

#: Tokens that a task packs at a time.
WINDOW_TOKENS = 8 << 20
#: Pieces that a task hands on at a time. Python and the JVM each hold a copy of their tokens, 16 KB for a full sequence.
PIECES_AT_ONCE = 500

_PIECES = ("start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")


def assign(lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1 / 1024) -> tuple[np.ndarray, int]:
    """Place documents of the given lengths into sequences.

    Returns the pieces as rows (document, start, length, sequence, offset) and the number of
    sequences. Every token is in one piece. Sequences are full but for the last few, which hold the
    rest in lengths that are powers of two, so that no sequence needs padding. A document is cut
    where it is longer than a sequence, or where no sequence has room for all of it.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    number = 0
    for doc in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[doc]) - capacity + 1, capacity):
            pieces.append((doc, start, capacity, number, 0))
            number += 1
    left = lengths % capacity
    count = int(left.sum()) // capacity
    room, cost = np.full(count, capacity), np.zeros(count)
    rest = []
    for doc in np.argsort(-left, kind="stable").tolist():
        need, start = int(left[doc]), int(lengths[doc] - left[doc])
        while need:
            fits = room >= need
            if not fits.any():
                fits = room > 0
                if not fits.any():
                    rest.append((doc, start, need))
                    break
            at = int(np.argmin(np.where(fits, cost, np.inf)))
            n = min(need, int(room[at]))
            pieces.append((doc, start, n, number + at, capacity - int(room[at])))
            room[at] -= n
            cost[at] += linear * n + quadratic * n * n
            start, need = start + n, need - n
    number += count
    total = sum(n for _, _, n in rest)
    size, offset = 1 << max(0, total.bit_length() - 1), 0
    for doc, start, need in rest:
        while need:
            n = min(need, size - offset)
            pieces.append((doc, start, n, number, offset))
            start, need, offset, total = start + n, need - n, offset + n, total - n
            if offset == size:
                number, offset, size = number + 1, 0, 1 << max(0, total.bit_length() - 1)
    return np.array(pieces, np.int64).reshape(-1, 5), number


def _packing(definition, capacity: int, end_id: int, linear: float, quadratic: float, window: int, id_type: pa.DataType):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(definition.value)
        number = TaskContext.get().partitionId() << 32
        ids, tokens, lengths, held = [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            names = pa.concat_arrays(ids)
            flat, size = np.concatenate(tokens), np.concatenate(lengths)
            begins = np.cumsum(size) - size
            pieces, sequences = assign(size, capacity, linear, quadratic)
            pieces = pieces[np.lexsort((pieces[:, 4], pieces[:, 3]))]
            for k in range(0, len(pieces), PIECES_AT_ONCE):
                doc, start, length, sequence, offset = pieces[k : k + PIECES_AT_ONCE].T
                first = begins[doc] + start
                yield pa.RecordBatch.from_arrays([
                    names.take(pa.array(doc)), *map(pa.array, (start, length, size[doc], sequence + number, offset)),
                    pa.array([flat[a : a + n].tobytes() for a, n in zip(first.tolist(), length.tolist())], pa.binary())],
                    ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
            number += sequences

        for batch in batches:
            for part in text_parts(batch, 1):
                flat, size = encoder.encode(part.column(1))
                ids.append(part.column(0).cast(id_type))
                tokens.append(np.insert(flat, np.cumsum(size), end_id).astype("<u4"))
                lengths.append(size + 1)
                held += len(tokens[-1])
                if held >= window:
                    yield from packed()
                    ids, tokens, lengths, held = [], [], [], 0
        if ids:
            yield from packed()
    return pack


def pack_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 2,
                   linear: float = 1.0, quadratic: float = 1 / 1024, window: int = WINDOW_TOKENS) -> DataFrame:
    """Tokenize and pack every document; returns one row per piece of a document.

    `definition` is the text of a tokenizer file, `end_id` is put after each document. A piece holds
    `tokens`, the ids from `start` on as little-endian 32-bit integers, and stands at `offset` in
    `sequence_id`; `doc_tokens` counts all ids of its document. A null or empty text is its end id
    alone. Ids of documents are longs, may repeat or be null, and are only passed on. Other columns
    are not looked at. An empty table gives no sequences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    packed = rows.mapInArrow(_packing(shared, capacity, end_id, linear, quadratic, window, pa.int64()), f"id long, {_PIECES}")
    return packed.withColumnRenamed("id", id_col)
