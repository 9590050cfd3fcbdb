"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on all that the one before kept, and returns documents
again; the last returns the packed pieces. `folder` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import boilerplate, decontaminate, jaccard_join, language, packing
from tablesync.llm.jobs import TOKENIZER, table
from tablesync.llm.tokens import tokenizer_file
from tablesync.sinks.scratch import scratch_dir

#: A document of which a language contains a smaller share of n-grams is in none of the known ones.
LEAST_LANGUAGE_SCORE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in one of the corpus's languages, under the language found. Each row is judged by its own text, also without an id."""
    found = language.language_of(spark, F.col("row.text"), language.fit_languages(docs))
    rows = docs.select(F.struct(*docs.columns).alias("row")).withColumn("found", found)
    known = (F.col("found.lang_pred") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return rows.where(known).select(*[F.col("found.lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many sources share."""
    return boilerplate.remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    return jaccard_join.drop_similar(docs).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack what is left."""
    return packing.pack_documents(docs, tokenizer_file(f"{TOKENIZER}.json"))


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage reads it."""
    docs = table(spark, folder, "documents")
    results = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
