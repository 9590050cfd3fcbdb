"""Finding benchmark passages in training documents, also when some of their words were replaced.

A mask picks some words of a window and ignores the others, so a window keeps its hash when an ignored
word changes. Every window of every document is hashed under each mask and looked up among the hashes
of the benchmark. Around a hit, the two texts are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that count (1) and that are ignored (0). Wherever a quarter of a passage's words are replaced, one
#: of the masks still fits somewhere, from passages of 9 words on. This holds for 9, 12, 16 and 20 words, and a
#: longer passage has a part of 12 to 23 words of which at most a quarter are replaced.
MASKS = ("10111", "111001")
#: Of a shorter item, every word must be there.
SHORTEST = 9
_SPAN = max(map(len, MASKS))
#: Windows of the benchmark that are looked up in one pass over the documents. They are broadcast at some 40 bytes each,
#: and the items' words beside them at 8 bytes. A larger benchmark takes several passes.
SEEDS_PER_PASS = 1_000_000
#: Words of a document that are looked up at a time. Each hit carries its surroundings, and Spark holds all hits of a row at once,
#: so with whole documents memory would grow with the square of their length.
BLOCK = 256


def _words(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits."""
    found = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(found, lambda w: w != ""), lambda w: F.xxhash64(w))


def _blocks(texts: DataFrame, window: int) -> DataFrame:
    """`texts` cut into blocks of BLOCK words. `words` also has the words around a block that comparisons reach, `skip` of them before it."""
    around = window + _SPAN

    def block(start: Column) -> Column:
        skip = F.least(start, F.lit(around))
        return F.struct(F.slice("words", start - skip + 1, skip + BLOCK + around).alias("words"), skip.alias("skip"))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK))
    return texts.select("doc", F.explode(F.transform(starts, block)).alias("block")).select("doc", "block.words", "block.skip")


def _windows(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """A row for each window of `words` under each mask that starts from word `first` to `last`, with the window's place `at`. A text
    of fewer words than the shortest mask is one window as a whole."""
    at = df.withColumn("at", F.explode(F.sequence(first, F.greatest(F.least(last, F.size("words") - 1), first))))
    seeds = [F.when(F.col("at") + len(mask) <= F.size("words"), F.xxhash64(F.lit(number), *[
        F.get("words", F.col("at") + k) for k, counts in enumerate(mask) if counts == "1"])) for number, mask in enumerate(MASKS)]
    whole = F.when((F.col("at") == 0) & F.size("words").between(1, min(map(len, MASKS)) - 1), F.xxhash64("words"))
    return at.withColumn("seed", F.explode(F.array(*seeds, whole))).where("seed is not null")


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = 60, share: float = 0.75) -> DataFrame:
    """(`id_col`, `item_col`, matched, share): the documents that hold a benchmark item, and which.

    `matched` counts the words that agree, `share` is their part of the words compared. A document holds an item if at
    least `share` of the item's words stand at their places in it. Of an item of more than `window` words, a part of that length
    around a shared window is enough; of one of fewer than SHORTEST words, all must agree. Words are runs of letters and digits
    without regard to case. An item of fewer than five words, which any text may contain, is held only by a document of the same words. Null and empty texts hold nothing and are held by
    nothing; rows without an id are left out. Repeated rows give one row; other columns are not looked at.
    """
    texts = docs.select(F.col(id_col).alias("doc"), _words(F.col(text_col)).alias("words")).where("doc is not null")
    items = benchmark.select(F.col(item_col).alias("item"), _words(F.col(item_text_col)).alias("words")).where(
        "item is not null and size(words) > 0").distinct()
    total = items.agg(F.sum(F.size("words") * len(MASKS))).first()[0] or 0
    passes = -(-total // SEEDS_PER_PASS)
    # An item of up to `window` words is compared from its start, and a longer one never past its end.
    start = F.greatest(F.lit(0), F.least(F.col("at") - (window - _SPAN) // 2, F.size("words") - window))
    blocks = _windows(_blocks(texts, window), F.col("skip"), F.col("skip") + BLOCK - 1)
    found = []
    for number in range(passes):
        now = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).withColumn("text", F.xxhash64("item", "words"))
        seeds = _windows(now, F.lit(0), F.size("words") - 1).select("seed", "text", F.col("at").alias("place"), start.alias("first"))
        parts = now.select("text", "item", F.col("words").alias("whole"))
        hits = blocks.join(F.broadcast(seeds), "seed").join(F.broadcast(parts), "text")
        hits = hits.withColumns({"part": F.slice("whole", F.col("first") + 1, F.lit(window)), "inner": F.col("place") - F.col("first")})
        there = F.col("at") - F.col("inner")
        aligned = F.slice("words", F.greatest(there, F.lit(0)) + 1, F.size("part") + F.least(there, F.lit(0)))
        part = F.slice("part", F.greatest(-there, F.lit(0)) + 1, F.size("part"))
        same = F.size(F.filter(F.zip_with(aligned, part, lambda a, b: a == b), lambda x: x))
        found.append(hits.select("doc", "item", same.alias("matched"), (same / F.size("part")).alias("share"), F.size("part").alias("words")))
    if not found:
        found.append(texts.join(items, F.lit(False)).select("doc", "item", F.lit(0).alias("matched"), F.lit(0.0).alias("share"), F.lit(0).alias("words")))
    # The condition stands behind the sums: within the join it would keep Spark from compiling the scan of all windows.
    best = reduce(DataFrame.union, found).groupBy("doc", "item").agg(F.max("matched").alias("matched"), F.max("share").alias("share"), F.max("words").alias("words"))
    return best.where(F.col("share") >= F.when(F.col("words") < SHORTEST, 1.0).otherwise(share)).select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "matched", "share")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, each judged by its own text, whatever its id.

    Rows are told apart by where they are read, so `docs` must be a stored table."""
    rows = docs.select(F.monotonically_increasing_id().alias("at"), F.struct(*docs.columns).alias("row"))
    texts = docs.select(F.monotonically_increasing_id().alias("at"), F.col(text_col).alias("text"))
    return rows.join(find_passages(texts, benchmark, "at", **options).select("at").distinct(), "at", "left_anti").select("row.*")
