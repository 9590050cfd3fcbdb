"""Quality classifier on document statistics: random Fourier features, ridge regression, isotonic calibration.

A Gaussian kernel over a dozen statistics of a text is approximated by random cosines, so that the
kernel regression becomes a linear one whose normal equations are sums over rows. Every task adds up
its own part of them; no training row leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.shingles import slices, text_bytes, word_hashes

#: What is measured of each text.
STATISTICS = ("log_bytes", "word_bytes", "upper", "lower", "digit", "blank", "newline", "stop", "sign", "beyond_ascii",
              "distinct_words", "most_frequent_word", "signs_per_word", "short_words")
_KINDS = np.array([next((k for k, test in enumerate((
    lambda b: 65 <= b <= 90, lambda b: 97 <= b <= 122, lambda b: 48 <= b <= 57, lambda b: b in b" \t\r", lambda b: b == 10,
    lambda b: b in b".,;:?'\"", lambda b: b < 128)) if test(b)), 7) for b in range(256)])


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; a null text counts as empty, whose statistics are all 0."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for first, last in slices(texts):
        raw, starts = text_bytes(texts.slice(first, last - first))
        size = np.diff(starts)
        text = np.repeat(np.arange(last - first), size)
        kinds = np.bincount(text * 8 + _KINDS[raw], minlength=8 * (last - first)).reshape(-1, 8)
        words, at = word_hashes(raw, starts)
        count = np.diff(at)
        for k in np.flatnonzero(count):
            own = np.sort(words[at[k] : at[k + 1]])
            runs = np.diff(np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True]))))
            out[first + k, 10:12] = len(runs) / len(own), runs.max() / len(own)
        some, word = np.maximum(1, size), np.maximum(1, count)
        letters = size - kinds[:, 3] - kinds[:, 4]
        out[first:last, 0] = np.log1p(size)
        out[first:last, 1] = np.log1p(letters / word)
        out[first:last, 2:10] = kinds / some[:, None]
        out[first:last, 12] = np.log1p(kinds[:, 6] / word)
        out[first:last, 13] = np.log1p(count) / np.log1p(some)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Statistics are centred and scaled, mapped to cosines and weighted; `levels` gives the calibrated
    score of each of equally wide ranges of the outcome."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def cosines(self, stats: np.ndarray) -> np.ndarray:
        near = np.clip((stats - self.centre) / self.scale, -6, 6)
        return np.column_stack([np.cos(near @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts)), np.ones(len(stats))])

    def place(self, stats: np.ndarray) -> np.ndarray:
        raw = self.cosines(stats) @ self.weights
        return np.clip((raw + 0.5) / 2 * len(self.levels), 0, len(self.levels) - 1).astype(np.int64)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return self.levels[self.place(stats)]


def isotonic(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to good / total, by pooling neighbours that are out of order.
    Ranges without rows take the value between their neighbours."""
    pools: list[list[float]] = []
    for k in np.flatnonzero(total):
        pools.append([good[k], total[k], k])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g, t, k = pools.pop()
            pools[-1] = [pools[-1][0] + g, pools[-1][1] + t, k]
    seen = np.flatnonzero(total)
    at = np.searchsorted([k for _, _, k in pools], seen)
    # Each pool is drawn a little to the overall share, so that few rows don't give certainty.
    overall = good.sum() / total.sum()
    shares = np.array([(g + overall) / (t + 1) for g, t, _ in pools])
    return np.interp(np.arange(len(total)), seen, np.maximum.accumulate(shares[at]))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(`id_col`, stats array<double>) for every row: the STATISTICS of its whole text."""

    def measuring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = statistics(batch.column(1))
            ends = pa.array(np.arange(0, found.size + 1, len(STATISTICS)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], ["id", "stats"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(measuring, f"id {rows.schema['id'].dataType.simpleString()}, stats array<double>").withColumnRenamed("id", id_col)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, len(STATISTICS))


def fit_quality(measured: DataFrame, label_col: str = "quality", cosines: int = 192, width: float = 3.0, ridge: float = 1e-3,
                levels: int = 256, seed: int = 0) -> QualityModel:
    """Learn from measured rows (stats, label 0 or 1), all of them; others teach nothing.

    `width` is the kernel's width in standard deviations. A fifth of the rows, chosen by a hash of
    their statistics, is kept from the regression and calibrates it. With fewer than two labels the score is one constant.
    """
    rows = measured.select("stats", F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and stats is not null")
    size = len(STATISTICS)
    told = rows.agg(F.count("*"), F.avg("label"), *[f(F.col("stats")[k]) for k in range(size) for f in (F.avg, F.stddev_pop)]).first()
    draw = np.random.default_rng(seed)
    waves, shifts = draw.normal(0, 1 / width, (size, cosines)), draw.uniform(0, 2 * np.pi, cosines)
    if not told[0] or told[1] in (0, 1):
        flat = np.full(levels, 0.5 if not told[0] else float(told[1]))
        return QualityModel(np.zeros(size), np.ones(size), waves, shifts, np.zeros(cosines + 1), flat)
    centre, scale = np.array(told[2::2], float), np.array(told[3::2], float)
    model = QualityModel(centre, np.where(scale > 1e-9, scale, 1), waves, shifts, np.zeros(cosines + 1), np.zeros(levels))
    kept = F.pmod(F.xxhash64("stats"), F.lit(5)) == 0

    def summing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((cosines + 1, cosines + 2))
        for batch in batches:
            x = model.cosines(_matrix(batch.column(0)))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "value"])

    sums = rows.where(~kept).mapInArrow(summing, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((cosines + 1) * (cosines + 2))
    total[sums["at"]] = sums["value"]
    total = total.reshape(cosines + 1, -1)
    count = max(1.0, total[-1, -2])
    model = QualityModel(model.centre, model.scale, waves, shifts, np.linalg.solve(total[:, :-1] / count + ridge * np.eye(cosines + 1), total[:, -1] / count), model.levels)

    def placing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.place(_matrix(batch.column(0)))), batch.column(1)], ["at", "label"])

    told = rows.where(kept).mapInArrow(placing, "at long, label int").groupBy("at").agg(F.sum("label").alias("good"), F.count("*").alias("total")).toPandas()
    good, seen = np.zeros(levels), np.zeros(levels)
    good[told["at"]], seen[told["at"]] = told["good"], told["total"]
    flat = isotonic(good, seen) if seen.any() else np.linspace(-0.5, 1.5, levels).clip(0, 1)
    return QualityModel(model.centre, model.scale, waves, shifts, model.weights, flat)


def score_quality(measured: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """(`id_col`, score) for every measured row: how likely its text is of good quality, from 0 to 1."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def scoring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(_matrix(batch.column(1))))], ["id", "score"])

    rows = measured.select(F.col(id_col).alias("id"), "stats")
    return rows.mapInArrow(scoring, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
