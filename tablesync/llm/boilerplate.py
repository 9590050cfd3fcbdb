"""Removing lines that many sites share: notices, menus, calls to subscribe.

How many sites a line is on is estimated from HyperLogLog sketches, which merge as the line's rows do.
Only for lines whose estimate is close to the limit are the sites counted exactly.

Lines of copied documents are on many sites too. What tells a notice from them is that the text next to
it changes from page to page, while a copied line keeps its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.graph import components
from tablesync.sinks.scratch import checkpoint_root

#: Sketches of 2**_SKETCH_BITS registers are off by about 5 %; estimates within _MARGIN of the limit are checked.
_SKETCH_BITS = 9
_MARGIN = 0.25
#: A line has a steady neighbour on a side if the same one is there in this share of its places. In a group
#: of near copies many neighbours are edited, so it is well below a half.
_STEADY = 0.25
_SPREAD = 32


def _line(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _of_lines(places: DataFrame, lines: DataFrame, how: str = "inner") -> DataFrame:
    """Join `places` to a short list of lines. A line that is nearly everywhere is dealt to _SPREAD tasks."""
    spread = places.withColumn("part", F.pmod(F.xxhash64(*places.columns), F.lit(_SPREAD)))
    return spread.join(lines.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SPREAD - 1).cast("long")))), ["line", "part"], how).drop("part")


def shared_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text", min_sites: int = 8) -> DataFrame:
    """(line): the hashes of the lines that are on at least `min_sites` sites.

    White space around a line doesn't count, and blank lines are not looked at. Rows without a site or text tell nothing.
    """
    lines = docs.select(F.col(site_col).cast("string").alias("site"), F.explode(F.split(F.col(text_col).cast("string"), "\n")).alias("text")).where(
        "site is not null and trim(text) != ''").select("site", _line(F.col("text")).alias("line"))
    sketched = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS)).alias("sites")).where(
        F.col("sites") >= min_sites * (1 - _MARGIN)).checkpoint()
    sure = sketched.where(F.col("sites") > min_sites * (1 + _MARGIN)).select("line")
    close = sketched.where(F.col("sites") <= min_sites * (1 + _MARGIN)).select("line")
    exact = _of_lines(lines, close, "left_semi").distinct().groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    return sure.union(exact)


def _notices(places: DataFrame, longest: int) -> DataFrame:
    """(line): the lines of `places` (line, before, after) that belong to notices.

    Lines that are steady neighbours of each other form a block. A block is a notice if the text before or
    after it changes, and if it has at most `longest` lines. A notice may be first on some pages and last on
    others; a side on which nearly all places are the edge of the document tells nothing.
    """
    side = F.explode(F.array(F.struct(F.lit("before").alias("side"), F.col("before").alias("other")),
                             F.struct(F.lit("after").alias("side"), F.col("after").alias("other"))))
    beside = F.col("other").isNotNull()
    most, repeated = F.col("most.count"), F.coalesce(F.col("most.count") > 1, F.lit(False))
    usual = (places.select("line", side.alias("next")).select("line", "next.*").groupBy("line", "side", "other").count()
             .groupBy("line", "side").agg(F.max(F.when(beside, F.struct("count", "other"))).alias("most"), F.sum("count").alias("places"),
                                          F.coalesce(F.sum(F.when(beside, F.col("count"))), F.lit(0)).alias("beside"))
             .select("line", "side", "most.other", (repeated & (most >= _STEADY * F.col("places"))).alias("steady"),
                     ((F.col("beside") >= _STEADY * F.col("places")) & ~(repeated & (most >= _STEADY * F.col("beside")))).alias("open"))
             .checkpoint())
    down = usual.where("steady and side = 'after'").select(F.col("line").alias("a"), F.col("other").alias("b"))
    up = usual.where("steady and side = 'before'").select(F.col("other").alias("a"), F.col("line").alias("b"))
    blocks = components(down.join(up, ["a", "b"]))
    member = usual.groupBy("line").agg(F.bool_or("open").alias("open")).join(blocks, F.col("line") == F.col("node"), "left").select(
        "line", "open", F.coalesce("component", "line").alias("block")).checkpoint()
    notices = member.groupBy("block").agg(F.bool_or("open").alias("open"), F.count("*").alias("lines")).where(F.col("open") & (F.col("lines") <= longest))
    return member.join(notices, "block", "left_semi").select("line")


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text",
                       min_sites: int = 8, most: float = 0.5, longest: int = 20) -> DataFrame:
    """`docs` with the lines removed that at least `min_sites` sites share; all rows and columns stay.

    A document with more than the share `most` of its characters in such lines may itself be a copy, which
    is for near-duplicate removal to judge. It loses only notices: blocks of up to `longest` shared lines that
    stand next to changing text. A longer block may be an article that sites print under headings of their own.
    Documents of which nothing would be left, null texts and rows without an id stay as they are. Blank lines stay.
    """
    checkpoint_root(docs.sparkSession)
    shared = shared_lines(docs, site_col, text_col, min_sites).checkpoint()
    every = F.split(F.col(text_col).cast("string"), "\n")
    hashed = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.transform(F.filter(every, lambda x: F.trim(x) != ""), _line).alias("line"))
    edge = F.array(F.lit(None).cast("long"))
    lines = hashed.select("doc", F.explode(F.arrays_zip("line", F.concat(edge, "line").alias("before"), F.concat(
        F.slice("line", 2, F.size("line")), edge).alias("after"))).alias("place")).select("doc", "place.*").where("line is not null")
    places = _of_lines(lines, shared).checkpoint()
    notices = _notices(places, longest).withColumn("notice", F.col("line"))
    found = _of_lines(places.select("doc", "line"), notices, "left").groupBy("doc").agg(
        F.collect_set("line").alias("lines"), F.collect_set("notice").alias("notices"))

    rows = docs.select(F.col(id_col).alias("doc"), F.struct(*docs.columns).alias("row"), F.col(text_col).cast("string").alias("text")).join(found, "doc", "left")

    def without(lines: str) -> Column:
        kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(lines, _line(x)))
        return F.when(F.col("lines").isNotNull(), F.array_join(kept, "\n"))

    rows = rows.select("row", "text", without("lines").alias("rest"), without("notices").alias("own"))
    text = (F.when(F.length("rest") >= (1 - most) * F.length("text"), F.col("rest"))
            .when(F.col("own").rlike(r"\S"), F.col("own")).otherwise(F.col("text")))
    return rows.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
