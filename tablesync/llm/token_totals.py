"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is summed by key before it is stored, so the totals are sums over small tables and
no document is counted again. A batch counts once, however often it is committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.tokens import WordTokenizer, text_parts

KEYS = ("source", "lang", "tokenizer_version")
_COMMITS = "batch_id string, attempt string"
_SUMS = "attempt string, source string, lang string, tokenizer_version string, documents long, tokens long"


def count_tokens(docs: DataFrame, definition: str, texts: dict[str, str] | None = None) -> DataFrame:
    """`docs` with the number of tokens in place of each text, 0 for a null one. `texts` names the columns and their counts; it is `text` and `tokens` unless given."""
    texts = texts or {"text": "tokens"}
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    others = [c for c in docs.columns if c not in (*texts, *texts.values())]

    def counting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(shared.value)
        for batch in batches:
            for part in text_parts(batch, len(others)):
                counts = [pa.array(encoder.count(c)) for c in part.columns[len(others) :]]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(others)], *counts], [*others, *texts.values()])

    rows = docs.select(*others, *[F.col(c).cast("string").alias(c) for c in texts])
    return rows.mapInArrow(counting, docs.select(*others, *[F.lit(0).cast("long").alias(c) for c in texts.values()]).schema)


def commit_batch(changes: DataFrame, folder: str, batch_id: str) -> bool:
    """Add a batch of changes to the totals in `folder`; False if the batch was committed before.

    `changes` has the KEYS, `op` and `tokens`, and for revisions `old_tokens`. An "insert" adds a
    document and its tokens, a "delete" takes them away, and a "revise" adds the difference between
    its two counts. Null keys are keys of their own; a null count is 0; another op fails the job. The
    batch counts from the moment its commit is written, and a run that stops before leaves no trace in the totals.
    """
    spark = changes.sparkSession
    if _commits(spark, folder).where(F.col("batch_id") == batch_id).count():
        return False
    tokens, old = (F.coalesce(F.col(c), F.lit(0)) if c in changes.columns else F.lit(0) for c in ("tokens", "old_tokens"))
    wrong = F.raise_error(F.concat(F.lit("unknown op: "), F.coalesce("op", F.lit("null"))))
    sign = F.when(F.col("op") == "insert", 1).when(F.col("op") == "delete", -1).when(F.col("op") == "revise", 0).otherwise(wrong.cast("int"))
    attempt = uuid.uuid4().hex
    sums = changes.select(*KEYS, sign.alias("sign"), F.when(F.col("op") == "revise", tokens - old).otherwise(tokens * sign).alias("tokens")).groupBy(*KEYS).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens"))
    sums.select(F.lit(attempt).alias("attempt"), "*").write.mode("append").parquet(f"{folder}/sums")
    spark.createDataFrame([(batch_id, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{folder}/commits")
    return True


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    """The attempt that counts for each batch: if two runs committed one batch at once, one of them."""
    spark.createDataFrame([], _COMMITS).write.mode("append").parquet(f"{folder}/commits")
    return spark.read.schema(_COMMITS).parquet(f"{folder}/commits").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(source, lang, tokenizer_version, documents, tokens) over all committed batches, without keys that have come to nothing."""
    commits = _commits(spark, folder)
    spark.createDataFrame([], _SUMS).write.mode("append").parquet(f"{folder}/sums")
    return (spark.read.schema(_SUMS).parquet(f"{folder}/sums").join(commits.select("attempt"), "attempt", "left_semi").groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0"))
