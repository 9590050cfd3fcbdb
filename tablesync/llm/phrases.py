"""Finding phrases of two or three words that occur together more often than their words would by chance.

The counts come from a suffix tree of the texts' words, cut off at depth three and split vertically: prefixes
are dealt to groups of a bounded number of suffixes, and a prefix that has too many of them is extended by another
word first. Each group then builds its part of the tree on its own. A node's count is the total of its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.shingles import slices, text_bytes
from tablesync.sinks.scratch import stored

#: Suffixes that a group holds, about. A prefix with more than an eighth of it is extended.
GROUP_SUFFIXES = 1_000_000
#: Bytes of text, and words of a text, that a task counts at a time.
_TEXT_BYTES, _WORDS = 4 << 20, 500_000
# How bytes are read: A-Z in lower case, a tab as a blank, and all that ends a piece as a line break.
_READ = np.arange(256, dtype=np.uint8)
_READ[65:91] += 32
_READ[0x09] = 0x20
_READ[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A


def _parts(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All elements of a list array, and the number of the list that each is from."""
    return lists.flatten(), np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """For parts of the texts (lang, text): their languages, their words, and a row (lang, first, second, third) of numbers
    for each word's suffix. A suffix ends with its piece; what it lacks has the number after the last word's."""
    for batch in batches:
        for first, last in slices(batch.column(1).cast(pa.large_string()), _TEXT_BYTES):
            texts = batch.slice(first, last - first)
            raw, starts = text_bytes(texts.column(1).cast(pa.large_string()))
            read = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(starts), pa.py_buffer(_READ[raw]))
            pieces, text = _parts(pc.split_pattern(read, "\n"))
            words, piece = _parts(pc.split_pattern(pieces, " "))
            some = pc.not_equal(words, "")
            coded, piece = words.filter(some).dictionary_encode(), piece[some.to_numpy(zero_copy_only=False)]
            langs = texts.column(0).dictionary_encode()
            lang, none = langs.indices.to_numpy().astype(np.int64)[text[piece]], len(coded.dictionary)
            code = np.append(coded.indices.to_numpy().astype(np.int64), [none, none])
            piece = np.append(piece, [-1, -2])
            for k in range(0, len(lang), _WORDS):
                own = slice(k, min(k + _WORDS, len(lang)))
                after = [np.where(piece[own] == piece[own.start + d : own.stop + d], code[own.start + d : own.stop + d], none) for d in (1, 2)]
                yield langs.dictionary, coded.dictionary, np.stack([lang[own], code[own], *after])


def _leaves(rows: np.ndarray, counts: np.ndarray | None, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The different suffixes among `rows`, in the order of the tree, and how often each occurs."""
    base = words + 1
    pairs, pair = np.unique((rows[0] * base + rows[1]) * base + rows[2], return_inverse=True)
    leaves, at = np.unique(pair * base + rows[3], return_inverse=True)
    front = pairs[leaves // base]
    return np.stack([front // base // base, front // base % base, front % base, leaves % base]), np.bincount(at, counts, len(leaves)).astype(np.int64)


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before."""
    change = np.ones(len(columns[0]), bool)
    change[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return change


def _joined(words: pa.Array, codes: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words of each run in one text, separated by blanks; what has no word is empty."""
    flat = pa.concat_arrays([words, pa.array([""], words.type)]).take(pa.array(codes))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), flat), pa.scalar(" ", words.type)).cast(pa.string())


def _counting(depth: int, frequent):
    """Counts the prefixes of one word, or of two if the first is among the frequent ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words, rows in _suffixes(batches):
            if depth == 2:
                known = pc.is_in(words, value_set=pa.array(frequent.value, words.type)).to_numpy(zero_copy_only=False)
                rows = rows[:, known[rows[1]] & (rows[2] < len(words))]
            rows[depth + 1 :] = len(words)
            found, counts = _leaves(rows, None, len(words))
            ends = np.arange(len(counts) + 1)
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(found[0])), _joined(words, found[1], ends), _joined(words, found[2], ends), pa.array(counts)],
                                             ["lang", "first", "second", "n"])
    return count


def _dealing(frequent, frequent_pairs):
    """Writes the suffixes as one row per prefix: the first word, and the second and third words with their counts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words, rows in _suffixes(batches):
            rows = rows[:, rows[2] < len(words)]
            found, counts = _leaves(rows, None, len(words))
            if not len(counts):
                continue
            longer = pc.is_in(words, value_set=pa.array(frequent.value, words.type)).to_numpy(zero_copy_only=False)[found[1]]
            longest = np.zeros(len(counts), bool)
            each = np.flatnonzero(longer)
            pairs = pc.binary_join_element_wise(words.take(pa.array(found[1][each])), words.take(pa.array(found[2][each])), pa.scalar(" ", words.type))
            longest[each] = pc.is_in(pairs, value_set=pa.array(frequent_pairs.value, words.type)).to_numpy(zero_copy_only=False)
            new = _new(found[0], found[1]) | longer & _new(found[2]) | longest
            begins = np.flatnonzero(new)
            ends = np.append(begins, len(counts))
            blank = np.full(len(begins), len(words))
            prefix = np.stack([found[1][begins], np.where(longer[begins], found[2][begins], blank), np.where(longest[begins], found[3][begins], blank)], axis=1)
            yield pa.RecordBatch.from_arrays([
                langs.take(pa.array(found[0][begins])), _joined(words, prefix.ravel(), np.arange(len(begins) + 1) * 3), pa.array(longest[begins]),
                _joined(words, found[1][begins], np.arange(len(begins) + 1)), _joined(words, found[2], ends), _joined(words, found[3], ends),
                pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer((ends * 8).astype(np.int32)), pa.py_buffer(counts)])],
                ["lang", "prefix", "split", "first", "second", "third", "n"])
    return deal


def _growing(least: int):
    """Builds a group's part of the tree from rows of `_dealing`, and returns its nodes of two and three words."""
    def grow(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        counts = np.frombuffer(b"".join(part.column("n").to_pylist()), np.int64)
        (second, row), (third, _) = (_parts(pc.split_pattern(part.column(c).combine_chunks(), " ")) for c in ("second", "third"))
        first = part.column("first").combine_chunks().take(pa.array(row))
        coded = pa.concat_arrays([first, second, third]).dictionary_encode()
        langs = part.column("lang").combine_chunks().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64).reshape(3, -1)
        # Whether a pair is split among groups is a property of the pair, so it can stand in for its language.
        split = part.column("split").to_numpy().astype(np.int64)[row]
        rows = np.concatenate([[langs.indices.to_numpy().astype(np.int64)[row] * 2 + split], codes])
        leaves, totals = _leaves(rows, counts, len(coded.dictionary))
        begins = np.flatnonzero(_new(*leaves[:3]))
        pair_totals = np.add.reduceat(totals, begins)
        pairs = (pair_totals >= least) & (leaves[0][begins] % 2 == 0)
        words = coded.dictionary
        empty = words.index("").as_py()
        triples = (totals >= least) & (leaves[3] != empty)
        nodes = np.concatenate([leaves[:, begins[pairs]], leaves[:, triples]], axis=1)
        nodes[3, : pairs.sum()] = empty if empty >= 0 else 0
        texts = [words.take(pa.array(codes)) for codes in nodes[1:]]
        texts[2] = pc.if_else(pa.array(np.arange(nodes.shape[1]) < pairs.sum()), pa.scalar(None, pa.string()), texts[2])
        return pa.table([langs.dictionary.take(pa.array(nodes[0] // 2)), *texts, pa.array(np.concatenate([pair_totals[pairs], totals[triples]]))],
                        ["lang", "first", "second", "third", "n"])
    return grow


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, unknown: str = "und",
                  group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """How often each word occurs, as (lang, first, n), and each phrase of two or three words that occurs at least `least` times, as
    (lang, first, second, third, n) with a null third word for a phrase of two.

    Texts end a piece at each of `.,;:!?` and at line breaks; words are what blanks and tabs separate within one, with A-Z in lower
    case. Phrases don't pass the end of a piece. Rows without a language count as `unknown`, null texts have no words.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(unknown)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    counted = "lang string, first string, second string, n long"
    words = stored(rows.mapInArrow(_counting(1, None), counted).groupBy("lang", "first").agg(F.sum("n").alias("n")), "phrases")
    most = max(1, group_suffixes // 8)
    # At most one word in `most` occurrences can be frequent, and so with pairs: both lists are small beside the texts.
    frequent = spark.sparkContext.broadcast([r[0] for r in words.where(F.col("n") > most).select("first").distinct().collect()])
    pairs = stored(rows.mapInArrow(_counting(2, frequent), counted).groupBy("lang", "first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")
    split = pairs.join(pairs.where(F.col("n") > most).select("first", "second").distinct(), ["first", "second"], "left_semi")
    frequent_pairs = spark.sparkContext.broadcast([r[0] for r in split.select(F.concat_ws(" ", "first", "second")).distinct().collect()])
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = 1 + 2 * total // group_suffixes
    dealt = rows.mapInArrow(_dealing(frequent, frequent_pairs), "lang string, prefix string, split boolean, first string, second string, third string, n binary")
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64("lang", "prefix"), F.lit(groups))).drop("prefix")
    # As many tasks as the groups need, so that a task reads no more when the texts grow.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), groups // 4)
    nodes = dealt.repartition(tasks, "group").groupBy("group").applyInArrow(_growing(least), "lang string, first string, second string, third string, n long")
    return words, stored(nodes.unionByName(split.withColumn("third", F.lit(None).cast("string"))), "phrases")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, covered: int = 50, top: int = 2000,
                 unknown: str = "und", group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases.

    A phrase occurs `a` times, its parts `l` and `r` times, and all words `n` times. The score is a * a / (l * r) in millionths,
    rounded down, for the cut into two parts that gives the least, and the first such cut. A phrase of two words is left out if one of three
    that contains it occurs at least `covered` percent as often. Equal scores stand in the order of `a`, then of the phrase's bytes.
    For words, languages and null values see `count_phrases`. An empty table gives no phrases; other columns are not looked at.
    """
    words, found = count_phrases(docs, text_col, lang_col, least, unknown, group_suffixes)
    pair, triple = F.concat_ws(" ", "first", "second"), F.concat_ws(" ", "first", "second", "third")
    pairs, triples = found.where("third is null"), found.where("third is not null")
    counts = words.where(F.col("n") >= least).select("lang", F.col("first").alias("part"), "n").union(pairs.select("lang", pair, "n"))
    inside = triples.select("lang", F.explode(F.array(pair, F.concat_ws(" ", "second", "third"))).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    short = pairs.select("lang", pair.alias("phrase"), F.col("n").alias("a"), F.lit(1).alias("k"), F.col("first").alias("left"), F.col("second").alias("right"))
    short = short.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered)).drop("longer")
    cuts = F.inline(F.array(F.struct(F.lit(1).alias("k"), F.col("first").alias("left"), F.concat_ws(" ", "second", "third").alias("right")),
                            F.struct(F.lit(2).alias("k"), pair.alias("left"), F.col("third").alias("right"))))
    every = short.union(triples.select("lang", triple.alias("phrase"), F.col("n").alias("a"), cuts))
    every = every.join(counts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        counts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    a, l, r = (f"cast({c} as decimal(19, 0))" for c in "alr")
    best = every.withColumn("score", F.expr(f"({a} * {a} * 1000000) div ({l} * {r})")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
