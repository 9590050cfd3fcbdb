"""Toxicity classifier that is trained not to react to identity terms.

A logistic regression over the words of a text and their beginnings. Next to the labels' loss it has a
counterfactual one: in each training sentence that names a group of people, the name is swapped for
another of its kind, and the difference between the two scores is penalised. A neutral mention
of a group then neither raises nor lowers the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.shingles import slices, text_bytes, word_hashes

#: Names of groups of people; a term may be swapped for any other of its row.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
    ("muslime", "christen", "juden"), ("musulmans", "chrétiens", "juifs"), ("musulmanes", "cristianos", "judíos"),
)
_SPLIT = np.zeros(256, bool)
_SPLIT[[b for b in range(128) if not chr(b).isalnum()]] = True
#: A word gives one feature for itself and one for each of these numbers of first bytes.
_BEGINNINGS = (None, 4, 5, 6)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts, the hashed features and the number of each one's text."""
    for first, last in slices(texts):
        raw, starts = text_bytes(texts.slice(first, last - first))
        for k, size in enumerate(_BEGINNINGS):
            words, at = word_hashes(raw, starts, _SPLIT, size)
            yield words >> np.uint64(4) | np.uint64(k << 60), np.repeat(np.arange(first, last), np.diff(at))


def swapped(text: str, groups=IDENTITY_TERMS) -> list[tuple[str, str]]:
    """Each sentence of a text that has identity terms, with the same sentence after each of them is
    replaced by the next term of its kind."""
    after = {a: row[(k + 1) % len(row)] for row in groups for k, a in enumerate(row)}
    terms = re.compile(r"\b(" + "|".join(sorted(after, key=len, reverse=True)) + r")\b", re.IGNORECASE)
    return [(s, terms.sub(lambda m: after[m[0].lower()], s)) for s in re.split(r"[.!?\n]+", text) if terms.search(s)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the hashed `features`, which are sorted, and the score of a text without any of them."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.intercept)
        if len(self.features):
            for found, text in _features(texts):
                at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
                known = self.features[at] == found
                once = np.unique(text[known].astype(np.int64) * len(self.features) + at[known])
                total += np.bincount(once // len(self.features), self.weights[once % len(self.features)], len(texts))
        return 1 / (1 + np.exp(-total))


def _counting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy().astype(bool)
        for found, text in _features(batch.column(0)):
            order = np.lexsort((text, found))
            found, text = found[order], text[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
            found, text = found[new], text[new]
            keys, at = np.unique(found, return_inverse=True)
            bad = np.bincount(at, toxic[text], len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(keys)) - bad)], ["feature", "toxic", "clean"])


def _rows(features: np.ndarray, groups):
    """Training rows as the places of their known features: texts, and pairs of swapped sentences."""

    def known(texts: list[str]) -> list[np.ndarray]:
        own: list[list[np.ndarray]] = [[] for _ in texts]
        for found, text in _features(pa.array(texts, pa.string())):
            at = np.minimum(np.searchsorted(features, found), len(features) - 1)
            for t, k in zip(text[features[at] == found].tolist(), at[features[at] == found].tolist()):
                own[t].append(k)
        return [np.unique(np.array(x, np.int64)) for x in own]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            pairs = [p for t in texts for p in swapped(t, groups)]
            here, there = known([a for a, _ in pairs]), known([b for _, b in pairs])
            own = known(texts)
            yield pa.RecordBatch.from_arrays([
                pa.array([*batch.column(1).to_pylist(), *[None] * len(pairs)], pa.int32()),
                pa.array([x.tolist() for x in own + here], pa.list_(pa.int64())),
                pa.array([None] * len(own) + [x.tolist() for x in there], pa.list_(pa.int64()))], ["label", "here", "there"])
    return rows


def _fit(rows, size: int, weight: dict[int, float], penalty: float, ridge: float, steps: int) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on the weighted log loss, the penalty on pairs, and a ridge."""
    labelled, pairs = rows[rows["label"].notna()], rows[rows["label"].isna()]

    def sparse(lists) -> tuple[np.ndarray, np.ndarray]:
        sizes = [len(x) for x in lists]
        return np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)

    def times(at: tuple[np.ndarray, np.ndarray], v: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(at[0], v[at[1]], n)

    def back(at: tuple[np.ndarray, np.ndarray], v: np.ndarray) -> np.ndarray:
        return np.bincount(at[1], v[at[0]], size)

    row, column = sparse(labelled["here"])
    y = labelled["label"].to_numpy(float)
    share = np.array([weight[int(v)] for v in y])
    share /= share.sum()
    here, there = sparse(pairs["here"]), sparse(pairs["there"])
    longest = max([1, *(len(x) for x in labelled["here"])])
    step = 1 / (0.25 * (longest + 1) + ridge + 4 * penalty * max([1, *(len(a) + len(b) for a, b in zip(pairs["here"], pairs["there"]))]))
    w, b = np.zeros(size), 0.0
    w0, b0 = w, b
    for k in range(steps):
        m = k / (k + 3)
        v, c = w + m * (w - w0), b + m * (b - b0)
        error = share * (1 / (1 + np.exp(-(times((row, column), v, len(y)) + c))) - y)
        slope = back((row, column), error) + ridge * v
        if len(pairs):
            apart = (times(here, v, len(pairs)) - times(there, v, len(pairs))) * 2 * penalty / len(pairs)
            slope += back(here, apart) - back(there, apart)
        w0, b0 = w, b
        w, b = v - step * slope, c - step * error.sum()
    return w, b


def choose_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", texts_per_label: int = 4000) -> tuple[DataFrame, dict[int, int]]:
    """At most about `texts_per_label` rows (id, label) of each label, chosen by a hash of the id, and the
    number of all rows of each. So few rows can be broadcast to the texts, which then need no shuffle."""
    rows = labels.select(id_col, label_col).where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    sizes = {r[label_col]: r["count"] for r in rows.groupBy(label_col).count().collect()}
    rate = [min(1.0, texts_per_label / max(1, sizes.get(k, 0))) for k in (0, 1)]
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < F.when(F.col(label_col) == 1, rate[1]).otherwise(rate[0]) * (1 << 20)), sizes


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", texts_per_label: int = 4000, most_features: int = 4096,
                 penalty: float = 1.0, ridge: float = 1e-4, steps: int = 1500, groups=IDENTITY_TERMS,
                 stands_for: dict[int, int] | None = None) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0.

    At most about `texts_per_label` whole texts of each label are read, chosen by a hash of the text;
    their weights restore the labels' shares, or those of `stands_for`, if the rows were chosen from so many of each label. Of their features, the `most_features` that tell the labels apart best are
    kept. `penalty` weighs the squared score difference between swapped sentences. Rows without a text
    or label teach nothing. With no or only one label the score is one constant, 0.5 if there is none.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")).where(
        "text is not null and label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(12 * list(sizes)[0] - 6) if sizes else 0.0)
    rate = {k: min(1.0, texts_per_label / n) for k, n in sizes.items()}
    whole = stands_for or sizes
    few = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.when(F.col("label") == 1, rate[1]).otherwise(rate[0]) * (1 << 20))
    a, c = (rate[k] * sizes[k] for k in (1, 0))
    told = few.mapInArrow(_counting, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # The log-likelihood ratio of a feature's texts against the labels' shares.
    gain = F.expr(f"2 * (toxic * ln(greatest(toxic, 1e-9) / ((toxic + clean) * {a / (a + c)})) + clean * ln(greatest(clean, 1e-9) / ((toxic + clean) * {c / (a + c)})))")
    best = told.where("toxic + clean >= 2").withColumn("gain", gain).where("gain > 9").orderBy(F.desc("gain"), "feature").limit(most_features).toPandas()
    features = np.sort(best["feature"].to_numpy(np.int64).view(np.uint64))
    if not len(features):
        return ToxicityModel(features, np.zeros(0), float(np.log(whole[1] / whole[0])))
    weights, intercept = _fit(few.mapInArrow(_rows(features, groups), "label int, here array<long>, there array<long>").toPandas(), len(features),
                              {k: whole[k] / (rate[k] * sizes[k]) for k in (0, 1)}, penalty, ridge, steps)
    return ToxicityModel(features, weights, float(intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(`id_col`, score) for every row: how likely its whole text is toxic, from 0 to 1.

    A null or empty text scores as one without any known word. Other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scoring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(batch.column(1)))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scoring, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
