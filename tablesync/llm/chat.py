"""Formatting conversations as training texts of a bounded number of tokens.

A conversation is cut between turns into windows. Where it is cut follows from the running sum of its turns'
tokens alone. Each window begins with the system turn in force and with a bounded part of the turns before it;
what a window repeats is left out of its loss, so every answer is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is TURN, its role, a line break, its text and END.
TURN, END = "<|im_start|>", "<|im_end|>\n"
#: What common chat templates read as control strings: the first sign, and what follows it.
_FIRST, _REST = r"([<\[])", r"(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
_MARKUP_TOKENS = 5


def escape(text: Column) -> Column:
    """`text` with a backslash within each control string, one more if there are some already."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that was given to `escape`."""
    return F.regexp_replace(text, _FIRST + r"(\\*)\\" + _REST, "$1$2")


def count_signs(text: Column) -> Column:
    """An upper estimate of a text's tokens: a token for every four letters of a word or part of them, and one for any other visible sign."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|[^\p{L}\s]"))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512, learned: str = "assistant", id_col: str = "conv_id",
                   turn_col: str = "turn", role_col: str = "role", text_col: str = "text", tokens=count_signs) -> DataFrame:
    """(`id_col`, window, text, repeated, loss, tokens): the windows of every conversation.

    The first `repeated` characters of a window stand in earlier ones too: the last system turn before it, and the turns right
    before it, up to `history` tokens. `loss` lists the spans (start, length) of the texts to learn, those of the role
    `learned`, as characters from 0 on. A window has at most `budget` tokens, as `tokens` counts them from a text, unless
    a single turn with its system turn and history has more: turns are never cut.

    Turns stand in the order of their number, nulls first; those with one number in that of role and text. Repeated rows are turns of
    their own. A null role or text is empty, and a line break in a role becomes a blank. Rows with a null id are one
    conversation. Other columns are not looked at. An empty table gives no windows.
    """
    conv = Window.partitionBy("id")
    inorder = conv.orderBy("turn", "role", "said")
    sofar = inorder.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    role = F.regexp_replace(F.coalesce(F.col(role_col).cast("string"), F.lit("")), r"\n", " ")
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("said"))
    rows = rows.withColumn("size", (tokens(F.col("said")) + _MARKUP_TOKENS).cast("long"))
    system = F.col("role") == "system"
    rows = rows.select("*", F.row_number().over(inorder).alias("place"), F.sum("size").over(sofar).alias("end"),
                       F.max("size").over(conv).alias("longest"), F.coalesce(F.max(F.when(system, F.col("size"))).over(conv), F.lit(0)).alias("reserved"))
    # Windows begin at multiples of `room` tokens. The turn that passes the next multiple still fits, whichever it is.
    room = F.greatest(F.lit(1), F.lit(budget - history) - F.col("reserved") - F.col("longest"))
    rows = rows.withColumn("window", F.floor((F.col("end") - F.col("size")) / room))
    # Numbers without gaps: a long turn may pass several multiples.
    rows = rows.withColumn("window", F.dense_rank().over(conv.orderBy("window")) - 1)
    within = Window.partitionBy("id", "window")
    rows = rows.select("*", (F.max("end").over(within) - F.col("end") + F.col("size")).alias("left"), (F.col("place") == F.min("place").over(within)).alias("opens"))
    # A system turn holds until the next one; a window that begins with the next one doesn't need it.
    ends = F.when(system, F.col("window") - F.col("opens").cast("int"))
    following = F.coalesce(F.lead(ends).over(conv.orderBy(F.when(system, 0).otherwise(1), "place")), F.max("window").over(conv))
    repeated = F.when(F.col("left") <= history, F.least(F.col("window") + 1, F.max("window").over(conv)))
    rows = rows.withColumn("until", F.greatest(F.col("window"), repeated, F.when(system, following)))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit("\n"))
    body = escape(F.col("said"))
    shown = rows.select("id", "place", "size", F.col("window").alias("own"), F.explode(F.sequence("window", "until")).alias("window"), (F.col("role") == learned).alias("learned"),
                        F.length(head).alias("head"), F.length(body).alias("body"), F.concat(head, body, F.lit(END)).alias("piece"))
    before = F.sum(F.length("piece")).over(Window.partitionBy("id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.length("piece")
    new = F.col("own") == F.col("window")
    span = F.when(new & F.col("learned"), F.struct((before + F.col("head")).cast("int").alias("start"), F.col("body").alias("length")))
    shown = shown.select("id", "window", "place", "piece", "size", new.alias("new"), span.alias("span"))
    pieces = F.array_sort(F.collect_list(F.struct("place", "piece", "span")))
    return shown.groupBy("id", "window").agg(pieces.alias("pieces"), F.sum(F.when(F.col("new"), 0).otherwise(F.length("piece"))).alias("repeated"), F.sum("size").alias("tokens")).select(
        F.col("id").alias(id_col), "window", F.array_join("pieces.piece", "").alias("text"), "repeated", F.array_compact("pieces.span").alias("loss"), "tokens")


def read_windows(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(`id_col`, turns, learned, formatted_chars): what windows say, each turn once.

    `turns` lists (role, text) in order, `learned` the texts under the loss, and `formatted_chars` counts all characters of the windows.
    """
    fresh = F.expr("substring(text, repeated + 1)")
    taken = F.transform("loss", lambda s: F.substring(F.col("text"), s["start"] + 1, s["length"]))
    whole = windows.select(id_col, F.struct("window", fresh.alias("fresh"), taken.alias("taken")).alias("part"), F.length("text").alias("chars")).groupBy(id_col).agg(
        F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    pieces = F.filter(F.split(F.array_join("parts.fresh", ""), r"\Q" + END + r"\E"), lambda p: p != "")
    turns = F.transform(pieces, lambda p: F.struct(unescape(F.substring_index(F.substring(p, len(TURN) + 1, F.length(p)), "\n", 1)).alias("role"),
                                                   unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text")))
    return whole.select(id_col, turns.alias("turns"), F.transform(F.flatten("parts.taken"), unescape).alias("learned"), "formatted_chars")
