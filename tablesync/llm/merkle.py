"""A Merkle manifest: one digest for a whole dataset, and for each row a proof that it belongs to it.

The rows of a group are the leaves of a tree, and the groups' roots are the leaves of a last one. The trees
are worked through in the order of their nodes' labels, (level, place): a priority queue hands each node's
digest forward to its parent. A task does that for a block of neighbouring leaves, and Spark's shuffle hands
the blocks' digests on to the next pass. A reversed sweep then hands each node the rest of its proof, from the
root down to the leaves. No task holds more than a block, however large a group is.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.sinks.scratch import stored

#: Leaves that a task works on at a time.
BLOCK = 1024
#: Columns that `prove` adds.
ADDED = ("leaf", "subroot", "root", "proof")
_PROOF = "array<struct<before: string, after: string>>"
_NODES = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("n", pa.int64()), ("digest", pa.string())])


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: its values as text, each with its length in bytes before it, so that no two rows
    read the same. Null is `-`."""
    texts = [v.cast("string") for v in values]
    return _sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: _sha256(F.concat(step["before"], digest, step["after"])))


def proof_digest(proof: Column) -> Column:
    """One digest over all digests of a proof, from the leaf's siblings to those of its group's root."""
    return _sha256(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def grow(digests: list[str], levels: int, fanout: int) -> list[list[str]]:
    """The digests of a subtree's nodes, level by level. The queue is ordered by (level, place), so a parent's
    children leave it one after another, and the parent's own digest enters it for the level above."""
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    nodes: list[list[str]] = [[] for _ in range(levels + 1)]
    while queue:
        level, place, digest = heapq.heappop(queue)
        children = [digest]
        if level < levels:
            while queue and queue[0][0] == level and queue[0][1] // fanout == place // fanout:
                children.append(heapq.heappop(queue)[2])
            heapq.heappush(queue, (level + 1, place // fanout, hashlib.sha256("".join(children).encode()).hexdigest()))
        nodes[level] += children
    return nodes


def _levels(nodes: int, block: int, fanout: int) -> int:
    """How many levels a block is reduced by: to one node, and in a tree of one block no further than that."""
    size, levels = 1, 0
    while size < min(nodes, block):
        size, levels = size * fanout, levels + 1
    return levels


def _placed(leaves: DataFrame) -> DataFrame:
    """`leaves` (tree, id, digest, ...) with `place`, the number within the tree by id and digest, and `n`, the tree's size.

    Ranges of all trees are numbered side by side; only their sizes are summed up over a tree.
    """
    leaves = leaves.repartitionByRange("tree", "id", "digest").sortWithinPartitions("tree", "id", "digest")
    leaves = stored(leaves.withColumns({"at": F.monotonically_increasing_id(), "part": F.spark_partition_id()}), "manifest")
    ranges = leaves.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    ranges = ranges.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return leaves.join(ranges, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _prove(nodes: DataFrame, fanout: int, block: int, whole: bool) -> DataFrame:
    """`nodes` (tree, place, n, digest, row) as (row, digest, subroot, root, proof). The trees' roots are joined to one root
    unless `whole` says that there is only one tree."""

    def forward(key: tuple, part: pa.Table) -> pa.Table:
        n = part.column("n")[0].as_py()
        digests = part.sort_by("place").column("digest").to_pylist()
        top = grow(digests, _levels(n, block, fanout), fanout)[-1]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "n": [-(-n // block)], "digest": top}, _NODES)

    def backward(part: pa.Table, above: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        levels = _levels(part.column("n")[0].as_py(), block, fanout)
        tree = grow(part.column("digest").to_pylist(), levels, fanout)
        rest = above.column("proof")[0].as_py()
        proofs = [[(step["before"], step["after"]) for step in rest]]
        for level in reversed(range(levels)):
            own = tree[level]
            proofs = [[("".join(own[k - k % fanout : k]), "".join(own[k + 1 : k - k % fanout + fanout])), *proofs[k // fanout]] for k in range(len(own))]
        steps = [step for proof in proofs for step in proof]
        ends = [0]
        for proof in proofs:
            ends.append(ends[-1] + len(proof))
        pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], ["before", "after"])
        count = part.num_rows
        return pa.table({"row": part.column("row"), "digest": part.column("digest"),
                         **{c: pa.array(above.column(c).to_pylist() * count, pa.string()) for c in ("subroot", "root")},
                         "proof": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)})

    nodes = nodes.withColumn("block", F.floor(F.col("place") / block))
    blocks = stored(nodes.select("tree", "block", "place", "n", "digest").groupBy("tree", "block").applyInArrow(forward, "tree string, place long, n long, digest string"), "manifest")
    here = F.struct("tree", "place").alias("row")
    if (blocks.agg(F.max("n")).first()[0] or 0) > 1:
        above = _prove(blocks.withColumn("row", here), fanout, block, whole)
    elif whole:
        above = blocks.select(here, F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    else:
        roots = _placed(blocks.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", here))
        above = _prove(roots, fanout, block, True).withColumn("subroot", F.col("digest"))
    above = above.select(F.col("row.tree").alias("tree"), F.col("row.place").alias("block"), "subroot", "root", "proof")
    kind = nodes.schema["row"].dataType.simpleString()
    return nodes.select("tree", "block", "place", "n", "digest", "row").groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        backward, f"row {kind}, digest string, subroot string, root string, proof {_PROOF}")


def prove(docs: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang", fanout: int = 2, block: int = BLOCK) -> DataFrame:
    """`docs` with the digests of its Merkle tree: `leaf` of the row, `subroot` of its group, `root` of all, and the row's `proof`.

    A group's leaves stand in the order of `id_col`, nulls first; rows with one id stand in the order of their digests, and equal
    rows are leaves of their own. While a tree has several nodes, every `fanout` neighbours become one, whose digest is that of theirs
    written one after another; the last ones may be fewer, even one. The groups' roots, in the order of `group_col` as UTF-8 bytes,
    null first, become the root in the same way. A proof holds for each level the siblings' digests before and after the
    node. All columns are shuffled, so leave long ones out; those named like an added one are replaced. An empty table gives no rows.
    """
    levels = 1
    while fanout ** (levels + 1) <= block:
        levels += 1
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    kept = [c for c in docs.columns if c not in ADDED]
    leaves = docs.select(group.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), F.struct(*kept).alias("row"))
    proved = _prove(_placed(leaves), fanout, fanout**levels, False)
    return proved.select(*[F.col("row")[c].alias(c) for c in kept], F.col("digest").alias("leaf"), "subroot", "root", "proof")
