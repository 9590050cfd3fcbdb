"""Language identification with a bit-sliced Bloom filter of n-grams.

A slot of the filter holds one bit per language. The slots of an n-gram, combined by AND, give all the
languages that contain it at once. A text's language is the one that contains most of its n-grams,
after subtracting what false positives would give at the filter's density.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.shingles import mix, slices, text_bytes

#: The answer for a text that is null or has no letter.
UNDETERMINED = "und"
_HASHES = 3
_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


@dataclass(frozen=True)
class LanguageFilter:
    """`slots` holds a bit for each of `languages`, which are in order of their number of texts."""

    languages: tuple[str, ...]
    slots: np.ndarray

    def false_positives(self) -> np.ndarray:
        """The chance, by language, that an n-gram it lacks seems contained."""
        return np.array([np.mean(self.slots >> np.uint64(k) & np.uint64(1)) ** _HASHES for k in range(len(self.languages))])

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the bits of the languages that contain it."""
        return np.bitwise_and.reduce([self.slots[at] for at in _places(grams, len(self.slots))])


def _places(grams: np.ndarray, slots: int) -> list[np.ndarray]:
    spread = mix(grams.astype(np.uint64) + np.uint64(1))
    return [(spread >> np.uint64(21 * k) & np.uint64(slots - 1)).astype(np.int64) for k in range(_HASHES)]


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts: the four-byte n-grams of the lower-cased letters, and the number of
    each one's text within all texts. White space and other signs are blanks; texts begin and end with one."""
    none, blanks = (pa.scalar(x, pa.large_string()) for x in ("", "  "))
    texts = texts.cast(pa.large_string())
    for first, last in slices(texts):
        part = pc.fill_null(texts.slice(first, last - first), "")
        raw, starts = text_bytes(pc.utf8_lower(pc.binary_join_element_wise(none, part, none, blanks)))
        raw = _CLEAN[raw].astype(np.uint32)
        grams = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
        owner = np.repeat(np.arange(first, last), np.diff(starts))[: len(grams)]
        inside = (owner == np.repeat(np.arange(first, last), np.diff(starts))[3:]) & (raw[1:-2] != 0x20) & (raw[2:-1] != 0x20)
        yield grams[inside], owner[inside]


def _counting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coded = batch.column(1).dictionary_encode()
        own = coded.indices.to_numpy()
        found: list[np.ndarray] = []
        for grams, text in _grams(batch.column(0)):
            once = np.unique(text.astype(np.uint64) << np.uint64(32) | grams)
            found.append(own[(once >> np.uint64(32)).astype(np.int64)].astype(np.uint64) << np.uint64(32) | once & np.uint64(0xFFFFFFFF))
        pairs, texts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([
            coded.dictionary.take(pa.array((pairs >> np.uint64(32)).astype(np.int64))),
            pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(texts.astype(np.int64))], ["lang", "gram", "texts"])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 2000,
                  share: float = 0.25, bits: int = 20) -> LanguageFilter:
    """Learn a filter from labelled texts.

    At most about `texts_per_language` whole texts of each language are read, chosen by a hash of the
    text. An n-gram belongs to a language if several of its texts hold it, and at least `share` as
    many, in proportion, as of the language that holds it most. The filter has 2**`bits` slots. Rows
    without a text or language teach nothing; more than 64 languages raise ValueError.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if len(sizes) > 64:
        raise ValueError(f"{len(sizes)} languages; a filter holds 64")
    languages = tuple(sorted(sizes, key=lambda x: (-sizes[x], x)))
    slots = np.zeros(1 << bits, np.uint64)
    if languages:
        chance = F.create_map(*[F.lit(v) for x in languages for v in (x, min(1.0, texts_per_language / sizes[x]))])
        few = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < chance[F.col("lang")] * (1 << 20))
        grams = few.mapInArrow(_counting, "lang string, gram long, texts long").groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
        # Of a language with one text, that text's n-grams are all there is.
        found = grams.where((F.col("texts") >= 2) | F.col("lang").isin([x for x in languages if sizes[x] == 1])).toPandas()
        code = found["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(np.int64)
        read = np.array([min(texts_per_language, sizes[x]) for x in languages])
        often = found["texts"].to_numpy() / read[code]
        gram, at = np.unique(found["gram"].to_numpy(), return_inverse=True)
        most = np.zeros(len(gram))
        np.maximum.at(most, at, often)
        kept = often >= share * most[at]
        for place in _places(gram[at[kept]], len(slots)):
            np.bitwise_or.at(slots, place, np.uint64(1) << code[kept].astype(np.uint64))
    return LanguageFilter(languages, slots)


def _name(known: LanguageFilter, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The language and score of each text."""
    wrong = known.false_positives()
    held = np.zeros((len(known.languages), len(texts)))
    total = np.zeros(len(texts))
    for grams, text in _grams(texts):
        bits = known.containing(grams)
        total += np.bincount(text, minlength=len(texts))
        for k in range(len(held)):
            held[k] += np.bincount(text[bits >> np.uint64(k) & np.uint64(1) > 0], minlength=len(texts))
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if len(held):
        held = np.maximum(0, held - total * wrong[:, None]) / (1 - np.minimum(wrong, 0.999))[:, None]
        best, score = held.argmax(0), held.max(0) / np.maximum(1, total)
        names = pa.array(known.languages).take(pa.array(best))
        score = np.where(letters, np.minimum(1, score), 0.0)
    else:
        names, score, letters = pa.nulls(len(texts), pa.string()), np.zeros(len(texts)), np.zeros(len(texts), bool)
    return pc.if_else(pa.array(letters), names, UNDETERMINED), pa.array(score)


def language_of(spark: SparkSession, text: Column, model: LanguageFilter) -> Column:
    """The (lang_pred, score) of a text as a column, see `identify_languages`. Only the text leaves the JVM."""
    shared = spark.sparkContext.broadcast(model)

    def name(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(_name(shared.value, texts)), ["lang_pred", "score"])

    name.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(name, "lang_pred string, score double").asNondeterministic()(text.cast("string"))


def identify_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(`id_col`, lang_pred, score) for every row of `docs`.

    The score is the share of the text's n-grams that its language contains. A text that is null or
    has no letter gives "und" and 0, as all do if no language was learned; a text in a script that no
    language has gives the language of most texts and 0. Other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def naming(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_name(shared.value, batch.column(1))], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(naming, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
