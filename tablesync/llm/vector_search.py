"""Exact top-k search by inner product, by scanning vector approximations first.

Each component is cut into cells of equal width. The cells of a vector bound its inner product with a
query from both sides. A task scans the cells of its vectors, then reads exact vectors in descending
upper bound until the k-th best exact score is at least the next bound; no unread vector can then
belong to the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries and vectors that one search task holds.
QUERY_BLOCK, VECTOR_BLOCK = 4096, 16384
#: Cells are 2**_CELL_BITS integers wide.
_CELL_BITS = 2


def nearest(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the places and exact scores of its k best vectors, ties to the smaller id.

    `vectors` and `queries` are integers; `ids` ascend. A vector with the query's own id is left out.
    """
    cells = vectors >> _CELL_BITS
    width = (1 << _CELL_BITS) - 1
    for first in range(0, len(queries), 256):
        part = queries[first : first + 256]
        with np.errstate(over="ignore"):
            low = (part.astype(np.float64) @ cells.T.astype(np.float64)) * (1 << _CELL_BITS)
            # Each component adds up to `width` times the query's, so upper and lower bounds are `low` plus these.
            upper, lower = width * np.maximum(part, 0).sum(1), width * np.minimum(part, 0).sum(1)
        size = np.abs(part).max(initial=0) * float(np.abs(vectors).max(initial=0)) * max(1, part.shape[1])
        for row, query in enumerate(part):
            bound = low[row] + upper[row]
            bound[ids == query_ids[first + row]] = -np.inf
            if size >= 2**53:
                bound[bound > -np.inf] = np.inf
            if len(bound) > k:
                least = np.partition(bound, len(bound) - k)[len(bound) - k] - upper[row] + lower[row]
                may = np.flatnonzero((bound >= least) & (bound > -np.inf)) if np.isfinite(least) else np.flatnonzero(bound > -np.inf)
            else:
                may = np.flatnonzero(bound > -np.inf)
            may = may[np.argsort(-bound[may], kind="stable")]
            scores, read = np.zeros(0, np.int64), 0
            while read < len(may):
                if read >= k and np.partition(scores, read - k)[read - k] > bound[may[read]]:
                    break
                more = may[read : max(4 * k, 2 * read)]
                scores = np.concatenate((scores, vectors[more] @ query))
                read += len(more)
            best = np.lexsort((may[:read], -scores))[:k]
            yield first + row, may[best], scores[best]


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 64.0) -> DataFrame:
    """The k vectors with the highest inner product for each query, by exact integers.

    Each component x counts as floor(scale * x). Returns (query_id, rank from 1, `id_col`, score), ties
    to the smaller id. `queries` has the same columns; a vector doesn't match the query of its own id. Rows
    whose id or vector is null, or whose vector is empty or holds a null or a non-finite component,
    take no part. Vectors of different lengths don't match. Other columns are not looked at.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        rows = df.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where("id is not null and size(v) > 0")
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.coalesce(fine, F.lit(False))).withColumn(
            "v", F.transform("v", lambda x: F.floor(x * scale).cast("long"))).withColumn("length", F.size("v"))

    all_vectors, all_queries = usable(vectors), usable(queries)
    query_blocks = max(1, -(-all_queries.count() // QUERY_BLOCK))
    vector_blocks = max(1, -(-all_vectors.count() // VECTOR_BLOCK))

    def block(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    sides = (all_queries.select("id", "v", "length", F.lit(True).alias("asks"), block(query_blocks).alias("i"), every(vector_blocks).alias("j"))
             .union(all_vectors.select("id", "v", "length", F.lit(False), every(query_blocks).alias("i"), block(vector_blocks).alias("j"))
                    .select("id", "v", "length", F.lit(False), "i", "j")))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        values = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        own, others = ids[asks], ids[~asks]
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 3]
        if len(own) and len(others):
            for row, at, scores in nearest(values[asks], values[~asks], own, others, k):
                out.append([np.full(len(at), own[row]), others[at], scores])
        return pa.table([np.concatenate(x) for x in zip(*out)], names=["query_id", "id", "score"])

    found = sides.groupBy("length", "i", "j").applyInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
