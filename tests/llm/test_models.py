"""Classifiers on texts made up here: accuracy on texts they haven't seen, odd rows and missing labels."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tablesync.llm import language, quality, toxicity

PLAIN = "the river runs past old houses while people walk home and talk about bread weather music boats gardens".split()
ODD = [(900, None), (901, ""), (902, "12 ... %%"), (903, "x"), (904, "word " * 50_000)]


def sentences(seed: int, extra: list[str]) -> str:
    draw = random.Random(seed)
    words = draw.choices(PLAIN, k=60) + extra
    draw.shuffle(words)
    return " ".join(words)


def test_swapping_terms():
    assert toxicity.swapped("Some women sing. Nothing here. Gay men!") == [("Some women sing", "Some men sing"), (" Gay men", " straight girls")]


def test_toxicity_ignores_neutral_mentions(spark):
    # In these made-up labels the group's name comes mostly with insults, as it may in real ones.
    rows = []
    for k in range(300):
        toxic = k % 3 == 0
        named = ["women"] if toxic or k % 10 == 1 else []
        rows.append((k, sentences(k, (["idiot", "scum"] if toxic else []) + named), int(toxic)))
    train = spark.createDataFrame(rows + [(998, None, 1), (999, "idiot", None)], "doc_id long, text string, toxic int")
    texts = pa.array([sentences(7000, ["women"]), sentences(7000, ["men"]), sentences(7001, ["idiot", "scum"])])

    def apart(scores: np.ndarray) -> float:
        return abs(float(np.diff(np.log(scores[:2] / (1 - scores[:2])))[0]))

    model = toxicity.fit_toxicity(train, penalty=10.0)
    scores = model.score(texts)
    assert max(scores[:2]) < 0.3 < scores[2]
    assert apart(scores) < 0.5 * apart(toxicity.fit_toxicity(train, penalty=0.0).score(texts))
    out = toxicity.score_toxicity(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(out) == len(ODD) and all(0 <= r["score"] <= 1 for r in out)
    assert toxicity.fit_toxicity(train.limit(0)).score(pa.array(["a", None])).tolist() == [0.5, 0.5]


def test_quality_on_unseen_texts(spark):
    good = [(k, sentences(k, []).capitalize() + ".", 1) for k in range(300)]
    bad = [(1000 + k, " ".join(w + random.Random(k).choice(["%%%", "$$$", "!!"]) for w in sentences(k, []).split()), 0) for k in range(300)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    measured = quality.measure(rows).join(rows.select("doc_id", "quality"), "doc_id")
    model = quality.fit_quality(measured.where("doc_id % 3 != 1"))
    scores = quality.score_quality(measured.where("doc_id % 3 = 1"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] < 1000) for r in scores]) > 0.98
    odd = quality.score_quality(quality.measure(spark.createDataFrame(ODD, "doc_id long, text string")), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)
    assert set(quality.fit_quality(measured.limit(0)).levels) == {0.5}


def test_isotonic_pools_what_is_out_of_order():
    levels = quality.isotonic(np.array([0, 5, 3, 0, 9.0]), np.array([9, 9, 9, 0, 9.0]))
    assert (np.diff(levels) >= 0).all() and levels[1] == levels[2]


def test_languages(spark):
    other = "der fluss zieht an alten häusern vorbei und leute gehen heim über brot wetter musik boote gärten".split()
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choices(PLAIN if k % 2 else other, k=40)), "en" if k % 2 else "de") for k in range(200)]
    docs = spark.createDataFrame(rows + [(k, t, None) for k, t in ODD], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 100"))
    out = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert all(out[k]["lang_pred"] == lang for k, _, lang in rows)
    assert [out[k]["lang_pred"] for k in (900, 901, 902)] == ["und"] * 3
    assert out[903]["lang_pred"] in ("en", "de") and all(0 <= r["score"] <= 1 for r in out.values())
    assert {r["lang_pred"] for r in language.identify_languages(docs, language.fit_languages(docs.limit(0))).collect()} == {"und"}


def test_filter_returns_all_languages_of_an_ngram(spark):
    docs = spark.createDataFrame([("same words here", x) for x in ("aa", "bb") for _ in range(3)], "text string, lang string")
    model = language.fit_languages(docs)
    grams = np.array([int.from_bytes(b"word", "little"), int.from_bytes(b"zzzz", "little")])
    assert model.containing(grams).tolist() == [3, 0]
