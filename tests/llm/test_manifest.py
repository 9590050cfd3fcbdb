"""The Merkle manifest against trees built in one place."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tablesync.llm import jobs, merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root of the leaves, and for each leaf its siblings, level by level."""
    nodes, below, siblings = leaves, [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    siblings[leaf] += [nodes[j] for j in run if j != k]
        nodes, below = [sha(*[nodes[k] for k in run]) for run in runs], [[leaf for k in run for leaf in below[k]] for run in runs]
    return nodes[0], siblings


ROWS = [(k, lang, f"text {k}") for lang, n in (("en", 37), ("de", 8), ("fr", 1), (None, 5), ("", 2)) for k in range(n)]
ROWS += [(None, "en", "without an id"), (3, "en", "another text"), (3, "en", "another text"), (90, "en", None)]


def test_proofs_equal_those_of_a_small_tree(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "doc_id long, lang string, text string, root string, place int")
    for fanout, block in ((2, 4), (3, 9), (2, 1024)):
        out = merkle.prove(docs, merkle.row_digest(F.col("doc_id"), F.col("text")), fanout=fanout, block=block)
        assert out.columns == ["doc_id", "lang", "text", "place", "leaf", "subroot", "root", "proof"]
        found = out.select("*", merkle.fold(F.col("leaf"), F.col("proof")).alias("folded"), merkle.proof_digest(F.col("proof")).alias("digest")).collect()

        def leaf(row):
            return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])])

        groups = {}
        for row in sorted(ROWS, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
            groups.setdefault(row[1], []).append(leaf(row))
        trees = {lang: tree(leaves, fanout) for lang, leaves in groups.items()}
        root, tops = tree([subroot for subroot, _ in trees.values()], fanout)
        want = sorted((leaf_, trees[lang][0], root, sha(*own, *top)) for (lang, leaves), top in zip(groups.items(), tops) for leaf_, own in zip(leaves, trees[lang][1]))
        assert sorted((r["leaf"], r["subroot"], r["root"], r["digest"]) for r in found) == want
        assert all(r["folded"] == root for r in found)
    assert merkle.prove(docs.limit(0), F.col("text")).count() == 0


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame([(k, "s", "en", None if k == 2 else k, "t") for k in range(20)], "doc_id long, source string, lang string, n_chars long, text string")
    out = jobs.document_manifest(docs, {"n_chars": F.col("n_chars") + F.when(F.col("doc_id") < 4, 1).otherwise(0)}).collect()
    assert sorted(r["doc_id"] for r in out if not r["verified"]) == [0, 1, 3]
