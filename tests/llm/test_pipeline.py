"""Stages of the corpus pipeline, on texts made up here."""

from __future__ import annotations

import os
import random

import corpus_pipeline

WORDS = {"en": "the river runs past old houses and people walk home with bread".split(),
         "de": "der fluss zieht an alten häusern vorbei und leute gehen heim".split()}


def test_language_stage_judges_rows_without_an_id(spark):
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choices(WORDS[lang], k=40)), lang) for k, lang in enumerate(["en", "de"] * 50)]
    rows += [(None, rows[0][1], "en"), (None, "12345 67890", "en"), (100, "12345", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.limit(101).collect()))


def test_language_stage_names_the_language_found(spark):
    draw = random.Random(2)
    rows = [(k, " ".join(draw.choices(WORDS[lang], k=40)), lang) for k, lang in enumerate(["en", "de"] * 50)]
    rows += [(100, rows[0][1], None), (101, rows[1][1], "en")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    found = {r["doc_id"]: r["lang"] for r in kept.collect()}
    assert (found[100], found[101]) == ("en", "de")


def test_extra_columns_and_a_language_with_one_text(spark):
    draw = random.Random(3)
    rows = [(k, " ".join(draw.choices(WORDS["en"], k=40)), "en", "mine", k) for k in range(50)] + [(50, " ".join(WORDS["de"] * 4), "de", "mine", 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, row long")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, docs, "").collect())) == rows


def test_whole_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept <= {r["doc_id"] for r in docs.select("doc_id").collect()} and len(kept) > 0.6 * docs.count()
    lengths = {}
    for r in pieces:
        assert len(r["tokens"]) == 4 * r["length"]
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
    assert all(lengths[r["doc_id"]] == r["doc_tokens"] for r in pieces)
