"""Near duplicates, benchmark passages and shared lines, against brute force on texts made up here."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tablesync.llm import boilerplate, decontaminate, graph, jaccard_join

WORDS = [a + b + c for a in ("ka", "to", "mi", "re") for b in ("lo", "ne", "su", "va") for c in ("n", "s", "r", "t", "l")]


def text(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def shingles(t: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def least_linked(texts: dict[int, str | None]) -> dict[int, int]:
    sets, label = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def corpus() -> dict[int, str | None]:
    out: dict[int, str | None] = {1: None, 2: "", 3: " \t\n", 4: "One two", 5: "one  TWO", 6: "one two three", 7: "É a", 8: "é a"}
    shared = text(99, 60)
    for group in range(6):
        base = text(group, 80) + (shared if group % 2 else [])
        for copy in range(5):
            words = list(base)
            for at in random.Random(10 * group + copy).sample(range(len(words)), copy):
                words[at] = "changed"
            out[100 + 10 * group + copy] = " ".join(words)
    out[200] = " ".join(text(50, 5000))
    out[201] = out[200] + " more"
    return out


@pytest.mark.parametrize("block", [1024, 2])
def test_components_equal_brute_force(spark, block):
    texts = corpus()
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, component_id string").repartition(3)
    out = {r["doc_id"]: r for r in jaccard_join.similar_texts(docs.checkpoint(), block=block).collect()}
    assert {k: r["component_id"] for k, r in out.items()} == least_linked(texts)
    assert {k: r["n_shingles"] for k, r in out.items()} == {k: len(shingles(t)) for k, t in texts.items()}


def test_no_texts_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    assert jaccard_join.similar_texts(docs.limit(0)).count() == 0
    kept = jaccard_join.drop_similar(docs)
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 0, 1]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (7, 7)], "a long, b long")
    out = {r["node"]: r["component"] for r in graph.components(edges).collect()}
    assert out == {**{k: 0 for k in range(41)}, 80: 80, 90: 80}


def test_benchmark_passages_survive_replaced_words(spark):
    item, other = text(1, 30), text(2, 120)
    changed = [w if k % 8 else "other" for k, w in enumerate(item)]
    docs = {1: text(3, 50) + item + text(4, 50), 2: text(5, 20) + changed + text(6, 5), 3: item[:10] + text(7, 80), 4: text(8, 200),
            5: other[40:110] + text(9, 10), 6: ["short", "item"], 7: ["a", "short", "item"]}
    rows = [(k, "; ".join(w).upper(), "x") for k, w in docs.items()] + [(8, None, "x"), (9, "", "x"), (None, " ".join(item), "x"), (1, " ".join(item), "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, " ".join(other)), (3, "Short item!"), (4, None), (5, "")], "item_id long, text string")
    found = decontaminate.find_passages(table, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (2, 1), (5, 2), (6, 3)}
    assert found.count() == 4
    assert decontaminate.find_passages(table, items.limit(0)).count() == 0
    # A clean text may share its id with a contaminated one.
    clean = spark.createDataFrame([(2, "nothing here", "x")], table.schema)
    assert sorted(r["doc_id"] or 0 for r in decontaminate.drop_contaminated(table.union(clean), items).collect()) == [2, 3, 4, 7, 8, 9]


def test_short_benchmark_items_within_longer_texts(spark):
    asked = "What is the capital city of France?"
    texts = [f"{' '.join(text(1, 30))} {asked} {' '.join(text(2, 30))}", asked, asked.replace("city", "town"), "of France"]
    items = spark.createDataFrame([(1, asked), (2, "of France")], "item_id long, text string")
    found = decontaminate.find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 1), (1, 1), (3, 2)]


def test_short_items_with_a_quarter_of_the_words_replaced(spark):
    items, docs = {}, []
    for n in (9, 12, 15, 16, 20, 45):
        items[n] = text(100 + n, n)
        for k in range(60):
            words = list(items[n])
            for at in random.Random(k).sample(range(n), n // 4):
                words[at] = "replaced"
            docs.append((1000 * n + k, " ".join(text(k, 5) + words + text(k + 1, 5))))
    part = [(1, " ".join(items[45][-30:])), (2, " ".join(items[45][:30]))]
    found = decontaminate.find_passages(spark.createDataFrame(docs + part, "doc_id long, text string"), spark.createDataFrame(
        [(n, " ".join(words)) for n, words in items.items()], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, k // 1000) for k, _ in docs}


@pytest.mark.parametrize("n", [9, 12, 16, 20])
def test_a_mask_fits_wherever_words_are_replaced(n):
    places = [{at + k for k, counts in enumerate(mask) if counts == "1"} for mask in decontaminate.MASKS for at in range(n - len(mask) + 1)]
    assert all(any(place.isdisjoint(gone) for place in places) for gone in itertools.combinations(range(n), n // 4))


def test_shared_lines_go_and_copies_stay(spark):
    notice = "All rights reserved here."
    own = [(k, f"own text number {k} with enough words to keep\n {notice} \n\nlast {k}", f"site{k % 12}") for k in range(24)]
    few = [(100 + k, f"another text {k} that is long enough\nonly on three sites", f"site{k % 3}") for k in range(9)]
    copies = [(200 + k, "a copied text\nthat is the same on all sites", f"site{k}") for k in range(12)]
    odd = [(300, None, "site1"), (301, "", None), (302, notice, "site1"), (None, f"kept as it is\n{notice}", "site2")]
    docs = spark.createDataFrame([(*r, 1) for r in own + few + copies + odd], "doc_id long, text string, source string, line int")
    out = {r["doc_id"]: r for r in boilerplate.remove_boilerplate(docs).collect()}
    assert len(out) == docs.count()
    assert all(out[k]["text"] == f"own text number {k} with enough words to keep\n\nlast {k}" for k in range(24))
    assert all(out[k]["text"] == t for k, t, _ in few + copies + odd)
    assert boilerplate.remove_boilerplate(docs.limit(0)).count() == 0


def test_notices_go_from_short_pages(spark):
    notice = "This notice is far longer than what the page itself has to say, and it stands on every site."
    menu = ["Start page of this site", "All articles by date", "Write to the editors"]
    article = [f"line {k} of an article that all sites print" for k in range(6)]
    pages = [(k, f"page {k}\n{notice}", f"page {k}") for k in range(12)]
    pages += [(100 + k, "\n".join([*menu, "", f"news {k}"]), f"\nnews {k}") for k in range(12)]
    copies = [[f"edited {k}" if at == k % 6 else line for at, line in enumerate(article)] for k in range(12)]
    pages += [(200 + k, "\n".join(copy), "\n".join(copy)) for k, copy in enumerate(copies)]
    pages += [(300 + k, "\n".join([*article, notice]), "\n".join(article)) for k in range(3)]
    docs = spark.createDataFrame([(k, before, f"site{k % 100}") for k, before, _ in pages], "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in boilerplate.remove_boilerplate(docs).collect()} == {k: after for k, _, after in pages}


def test_equal_texts_have_one_digest_wherever_they_stand(spark):
    words = " ".join(f"w{k}" for k in range(60))
    rows = [(k, words if k % 3 == 0 else f"{words} and {k} more words of its own {k}") for k in range(90)]
    found = jaccard_join.sketches(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 5, 75).collect()
    assert len({bytes(r["digest"]) for r in found if r["id"] % 3 == 0}) == 1
    assert len({bytes(r["digest"]) for r in found}) == 61


def test_benchmark_passages_anywhere_in_long_documents(spark):
    """Made-up words. The item stands across every place where a document might be cut, and in one document it comes again and again."""
    item = [f"w{k}" for k in range(60)]
    docs = [(n, " ".join([f"a{k}" for k in range(n)] + item + [f"b{k}" for k in range(300)])) for n in range(190, 262, 3)]
    docs.append((1, " ".join(item * 1000)))
    found = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(5, " ".join(item))], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted((n, 5, 60, 1.0) for n, _ in docs)
