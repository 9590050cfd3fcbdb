"""Similarity join of whole texts on word shingles, by T-occurrence search.

Two texts link when the Jaccard similarity of their sets of five-word shingles is 0.75 or more.
The join is exact: it neither samples nor caps.

1. Each task hashes its texts to sets and asks how many texts hold each shingle. The questions are
   shuffled by hash range, the answers go back to the asking chunk of texts. A shingle that is
   frequent within a chunk is asked for once, so that one in every third text weighs little.
2. In a set of n shingles ordered from rare to frequent, linked texts share one of the first
   n - ceil(0.75 n) + 1. A text whose first shingles are its own links with nothing and is done.
3. Texts with equal sets are represented by one of them. Those that share first shingles, directly or through others, form
   a cluster. Small clusters share a task; large ones are searched block against block.
4. Within a task, inverted lists are searched by the DivideSkip method: short lists are merged,
   the longest are probed by binary search, and texts that reach the needed overlap link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.graph import components
from tablesync.llm.shingles import mix, shingle_sets
from tablesync.sinks.scratch import checkpoint_root

#: Shingles are told apart by this many bits of their hashes.
_BITS = 48
#: A shingle in more than this share of a chunk's texts is counted before it is shuffled.
_FREQUENT = 0.01
#: Most texts that one search task holds.
BLOCK = 1024

_ASK = "bucket int, chunk long, first long, gaps binary, docs binary, counts binary"
_TOLD = "chunk long, hashes binary, docs binary, levels binary, ids binary, sizes binary, digests binary"
_SKETCH = "id long, n_shingles int, digest binary, shingles binary, first int"
_FREQUENT_DOC = 65535


def _pack(values: np.ndarray) -> tuple[int, bytes]:
    """Ascending integers as the first one and the steps between them, in four bytes if they fit."""
    steps = np.diff(values, prepend=values[:1])
    return int(values[0]), steps.astype(np.uint32 if int(steps.max()) < 1 << 32 else np.uint64).tobytes()


def _unpack(first: int, gaps: bytes, n: int) -> np.ndarray:
    return np.uint64(first) + np.cumsum(np.frombuffer(gaps, np.uint32 if len(gaps) == 4 * n else np.uint64), dtype=np.uint64)


def _asking(width: int, buckets: int):
    """Rows for the counts by hash range, and one row of its own (bucket -1) for each chunk."""
    low, last = np.uint64(64 - _BITS), np.uint64(_FREQUENT_DOC)

    def keys_of(texts: pa.Array, sizes: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """The sorted shingles of all texts, each with its text's number in the last bits. Fills in the
        sizes and digests of the sets."""
        keys = []
        for k, s in enumerate(shingle_sets(texts, width)):
            sizes[k] = len(s)
            digests[k] = mix(s + np.uint64(1)).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)
            s >>= low
            s <<= low
            s |= np.uint64(k)
            keys.append(s)
        whole = np.concatenate([np.zeros(0, np.uint64), *keys])
        whole.sort()
        return whole

    def chunk_rows(chunk: int, batch: pa.RecordBatch) -> Iterator[dict]:
        sizes, digests = np.zeros(batch.num_rows, np.int32), np.zeros((batch.num_rows, 2), np.uint64)
        keys = keys_of(batch.column(1), sizes, digests)
        hashes = keys >> low
        starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.zeros(0, np.int64)
        counts = np.diff(starts, append=len(hashes))
        often = counts > max(20, _FREQUENT * batch.num_rows)
        often_hashes, often_counts = hashes[starts[often]], counts[often].astype(np.uint32)
        del hashes
        many = np.zeros(len(keys), bool)
        for a, n in zip(starts[often].tolist(), often_counts.tolist()):
            many[a : a + n] = True
        del starts, counts
        yield {"bucket": -1, "chunk": chunk, "hashes": keys[many] >> low, "docs": (keys[many] & last).astype(np.uint16),
               "ids": np.array([-1 if x is None else x for x in batch.column(0).to_pylist()], np.int64), "sizes": sizes, "digests": digests}
        keys = np.concatenate((keys[~many], often_hashes << low | np.uint64(_FREQUENT_DOC)))
        keys.sort()
        edges = np.array([(k << _BITS) // buckets for k in range(1, buckets)], np.uint64)
        cuts = [0, *np.searchsorted(keys, edges << low).tolist(), len(keys)]
        often_cuts = [0, *np.searchsorted(often_hashes, edges).tolist(), len(often_hashes)]
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            part = keys[cuts[k] : cuts[k + 1]]
            yield {"bucket": k, "chunk": chunk, "hashes": part >> low, "docs": (part & last).astype(np.uint16),
                   "counts": often_counts[often_cuts[k] : often_cuts[k + 1]]}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        number = 0
        for batch in batches:
            for at in range(0, batch.num_rows, _FREQUENT_DOC):
                rows = []
                for r in chunk_rows(part + number, batch.slice(at, _FREQUENT_DOC)):
                    first, gaps = _pack(r["hashes"]) if len(r["hashes"]) else (0, b"")
                    own = [len(r["ids"]).to_bytes(8, "little"), r["ids"], r["sizes"], r["digests"]] if "ids" in r else []
                    rows.append({"bucket": r["bucket"], "chunk": r["chunk"], "first": first, "gaps": gaps, "docs": r["docs"].tobytes(),
                                 "counts": b"".join(x if isinstance(x, bytes) else x.tobytes() for x in own) if own else r["counts"].tobytes()})
                number += 1
                yield pa.RecordBatch.from_pylist(rows, schema=_arrow(_ASK))
    return ask


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _tell(table: pa.Table) -> pa.Table:
    """For one hash range: to each chunk, its shingles that several texts hold, with the level (the
    rounded logarithm) of their number."""
    rows = table.to_pylist()
    if rows[0]["bucket"] == -1:
        out = []
        for r in rows:
            docs, own = np.frombuffer(r["docs"], np.uint16), r["counts"]
            n = int.from_bytes(own[:8], "little")
            out.append({"chunk": r["chunk"], "docs": r["docs"], "hashes": _unpack(r["first"], r["gaps"], len(docs)).tobytes() if len(docs) else b"",
                        "levels": None, "ids": own[8 : 8 + 8 * n], "sizes": own[8 + 8 * n : 8 + 12 * n], "digests": own[8 + 12 * n :]})
        return pa.Table.from_pylist(out, schema=_arrow(_TOLD))
    docs = [np.frombuffer(r["docs"], np.uint16) for r in rows]
    hashes = [_unpack(r["first"], r["gaps"], len(d)) for r, d in zip(rows, docs)]
    weights = []
    for r, d in zip(rows, docs):
        w = np.ones(len(d))
        w[d == _FREQUENT_DOC] = np.frombuffer(r["counts"], np.uint32)
        weights.append(w)
    _, at = np.unique(np.concatenate(hashes), return_inverse=True)
    held = np.bincount(at, np.concatenate(weights))[at]
    levels = np.minimum(255, np.ceil(4 * np.log2(held))).astype(np.uint8)
    out, first = [], 0
    for r, d, h in zip(rows, docs, hashes):
        level = levels[first : first + len(d)]
        first += len(d)
        if (several := level > 0).any():
            out.append({"chunk": r["chunk"], "hashes": h[several].tobytes(), "docs": d[several].tobytes(), "levels": level[several].tobytes(),
                        "ids": None, "sizes": None, "digests": None})
    return pa.Table.from_pylist(out, schema=_arrow(_TOLD))


def _sketching(percent: int):
    def sketch(table: pa.Table) -> pa.Table:
        """For one chunk: each text's shared shingles from rare to frequent, if any of the first is shared."""
        rows = table.to_pylist()
        own = next(r for r in rows if r["ids"] is not None)
        told = [r for r in rows if r["ids"] is None]
        parts = [[np.frombuffer(r[k], kind) for r in told] for k, kind in (("hashes", np.uint64), ("docs", np.uint16), ("levels", np.uint8))]
        hashes, docs, levels = (np.concatenate(p) if p else np.zeros(0, kind) for p, kind in zip(parts, (np.uint64, np.uint16, np.uint8)))
        once = docs == _FREQUENT_DOC
        often, level = hashes[once], levels[once]
        order = np.argsort(often)
        many = np.frombuffer(own["hashes"], np.uint64)
        hashes = np.concatenate((hashes[~once], many))
        docs = np.concatenate((docs[~once], np.frombuffer(own["docs"], np.uint16)))
        levels = np.concatenate((levels[~once], level[order][np.searchsorted(often[order], many)] if len(many) else np.zeros(0, np.uint8)))
        order = np.lexsort((hashes, levels, docs))
        hashes, docs = hashes[order], docs[order]
        ids, sizes = np.frombuffer(own["ids"], np.int64), np.frombuffer(own["sizes"], np.int32)
        cuts = np.searchsorted(docs, np.arange(len(ids) + 1))
        first = np.diff(cuts) - (-(-percent * sizes.astype(np.int64) // 100)) + 1
        active = (first > 0) & (sizes > 0)
        return pa.Table.from_arrays([
            pa.array(ids), pa.array(sizes),
            pa.array([own["digests"][16 * k : 16 * k + 16] if a else None for k, a in enumerate(active)], pa.binary()),
            pa.array([hashes[cuts[k] : cuts[k + 1]].tobytes() if a else None for k, a in enumerate(active)], pa.binary()),
            pa.array(np.where(active, first, 0).astype(np.int32))], schema=_arrow(_SKETCH))
    return sketch


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """One row per text: the size of its set and, if it may link, its shingles that other texts hold
    from rare to frequent, with the number of them that a linked text must share one of."""
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = rows.mapInArrow(_asking(width, buckets), _ASK)
    group = F.when(F.col("bucket") >= 0, F.col("bucket").cast("long")).otherwise(-1 - F.col("chunk"))
    told = asked.withColumn("group", group).groupBy("group").applyInArrow(_tell, _TOLD)
    return told.groupBy("chunk").applyInArrow(_sketching(percent), _SKETCH)


def divide_skip(sets: list[np.ndarray], sizes: np.ndarray, percent: int, blocks: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Links between sets of integers that connect all linked ones, as pairs of places in the list.

    `sizes` counts all members of a set, also those that no other set holds and that are left out of
    `sets`. With `blocks`, only pairs of different blocks are looked at. Pairs that earlier links
    already connect are passed over.
    """
    lengths = np.array([len(s) for s in sets])
    members = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), lengths)
    order = np.argsort(members, kind="stable")
    tokens, place = np.unique(members, return_inverse=True)
    lists = owner[order]
    bounds = np.searchsorted(members[order], tokens).tolist() + [len(members)]
    place = np.split(place, np.cumsum(lengths)[:-1])
    group = np.arange(len(sets))
    for x in range(len(sets)):
        need = -(-percent * int(sizes[x]) // 100)
        mine = sorted(place[x].tolist(), key=lambda t: bounds[t] - bounds[t + 1])
        if len(mine) < need:
            continue
        # The longest lists are probed; a set must occur often enough in the others to be a candidate.
        longest = min(need - 1, int(need / (0.01 * np.log2(max(2, bounds[mine[0] + 1] - bounds[mine[0]])) + 1) / 2)) if mine else 0
        short = [lists[bounds[t] : bounds[t + 1]] for t in mine[longest:]]
        found = np.bincount(np.concatenate(short), minlength=len(sets))
        may = (found >= need - longest) & (group != group[x])
        may[: x + 1] = False
        if blocks is not None:
            may &= blocks != blocks[x]
        may = np.flatnonzero(may)
        shared = found[may]
        for t in mine[:longest]:
            if not len(may):
                break
            long = lists[bounds[t] : bounds[t + 1]]
            at = np.minimum(np.searchsorted(long, may), len(long) - 1)
            shared = shared + (long[at] == may)
        for y in may[100 * shared >= percent * (sizes[x] + sizes[may] - shared)].tolist():
            if group[x] != group[y]:
                group[group == group[y]] = group[x]
                yield x, y


def _searching(percent: int):
    def search(table: pa.Table) -> pa.Table:
        # Each set is compared with later ones only, whose size may be smaller: the needed overlap
        # is a share of the larger set, so sets go from large to small.
        table = table.sort_by([("n_shingles", "descending"), ("id", "ascending")])
        ids, sizes = table["id"].to_numpy(), table["n_shingles"].to_numpy().astype(np.int64)
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        apart = table["across"][0].as_py()
        links = list(divide_skip(sets, sizes, percent, table["block"].to_numpy() if apart else None))
        return pa.table({"a": pa.array([int(ids[x]) for x, _ in links], pa.int64()), "b": pa.array([int(ids[y]) for _, y in links], pa.int64())})
    return search


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75,
                  block: int = BLOCK) -> DataFrame:
    """Label every text with the near-duplicate component it belongs to.

    Returns (`id_col`, n_shingles, component_id), a row per row of `docs`; component_id is the least
    id that links lead to, itself included. Other columns of `docs` are not looked at. A null or empty
    text has no shingles and links with nothing. Ids are integers; rows with one id count as copies
    of one document if their texts are equal. A null id gives nulls and links nothing.
    `docs` must give its rows in the same order when read again, as stored tables do.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    every = sketches(docs.where(F.col(id_col).isNotNull()), id_col, text_col, width, percent).checkpoint()
    active = every.where("first > 0")
    copies = active.groupBy("digest", "n_shingles").agg(F.min("id").alias("least")).checkpoint()
    kept = (active.join(copies.select(F.col("least").alias("id"), "digest"), ["id", "digest"])
            .dropDuplicates(["id", "digest"]).select("id", "n_shingles", "shingles", "first").checkpoint())
    # Clusters: texts and their first shared shingles as a graph, each text tied to the shingle's least.
    firsts = kept.select("id", F.explode(F.expr(
        "transform(sequence(0, least(first, length(shingles) div 8) - 1), i -> substring(shingles, 8 * i + 1, 8))")).alias("shingle"))
    least = firsts.groupBy("shingle").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = components(firsts.join(least, "shingle").select(F.col("id").alias("a"), "b")).checkpoint()
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    total = clusters.count()
    bins = max(1, 2 * total // block)
    member = (kept.join(clusters, kept["id"] == clusters["node"]).join(sizes, "component")
              .withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
              .withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)")))
    # A large cluster is searched in pairs of blocks: block i meets every block j, itself included.
    tasks = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "n_shingles", "shingles", "block",
        F.when(F.col("blocks") == 1, -1 - F.expr(f"pmod(xxhash64(component), {bins})")).otherwise(F.col("component")).alias("bin"),
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") != F.col("other")).alias("across"))
    tasks = tasks.withColumn("across", F.col("i") != F.col("j"))
    links = tasks.groupBy("bin", "i", "j").applyInArrow(_searching(percent), "a long, b long")
    joined = components(links)
    # Copies follow the text that stands for them. One text's copies may be a third of all rows: both
    # sides are stored, so that Spark can split a large key between tasks.
    same = active.select("id", "digest", "n_shingles").join(copies, ["digest", "n_shingles"]).select("id", "least")
    label = (same.join(joined, same["least"] == joined["node"], "left")
             .select("id", F.coalesce("component", "least").alias("component")).groupBy("id").agg(F.min("component").alias("component")))
    with_ids = every.select("id", "n_shingles").join(label, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    nameless = docs.where(F.col(id_col).isNull()).select(F.lit(None).cast("long"), F.lit(None).cast("int"), F.lit(None).cast("long"))
    return with_ids.union(nameless)


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of `docs` but for near duplicates: of each component the document with the least id stays.
    Of repeated rows with the same id and text one stays. Rows with a null id stay."""
    gone = similar_texts(docs, id_col, text_col, **options).where(F.col(id_col) != F.col("component_id")).select(id_col)
    kept = docs.join(gone, id_col, "left_anti")
    # Only rows whose id is repeated are compared by their text.
    repeated = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col).checkpoint()
    return kept.join(repeated, id_col, "left_anti").unionByName(kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col]))
