"""Ready jobs over a folder of corpus tables: `documents`, `labels`, `pages`, `embeddings` and `benchmark`.

Each takes (spark, folder), or the rows to work on, and returns a DataFrame. Jobs that learn from labels leave out the documents
whose `held_out` is true, so that their results can be measured on those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import (boilerplate, chat, decontaminate, jaccard_join, language, merkle, packing, phrases, quality, token_totals, toxicity,
                           vector_search, warc)
from tablesync.llm.tokens import tokenizer_file
from tablesync.sinks.scratch import checkpoint_root, scratch_dir

TOKENIZER = "word_bpe_49k"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and whether it counts as toxic (from 0.3)."""
    docs, held = table(spark, folder, "documents"), _held_out(4, 2)
    labels, sizes = toxicity.choose_labels(table(spark, folder, "labels").where(~held))
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), stands_for=sizes)
    return toxicity.score_toxicity(docs, model).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, with the number of matching words."""
    return decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with a checksum of its tokens."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(f"{TOKENIZER}.json"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, and tell of each what its record says when read back."""
    archive = scratch_dir(spark, "archive")
    warc.write_archive(table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return jaccard_join.similar_texts(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, and whether it counts as good (from 0.5)."""
    held = _held_out(3, 1)
    checkpoint_root(spark)
    measured = quality.measure(table(spark, folder, "documents")).checkpoint()
    labels = table(spark, folder, "labels").where(~held).select("doc_id", "quality")
    model = quality.fit_quality(measured.join(labels, "doc_id"))
    return quality.score_quality(measured, model).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    return boilerplate.remove_boilerplate(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.top_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs, held = table(spark, folder, "documents"), _held_out(4, 2)
    model = language.fit_languages(docs.where(~held))
    return language.identify_languages(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def token_totals_by_source(spark: SparkSession, batches: dict[str, DataFrame], folder: str | None = None) -> DataFrame:
    """Documents and tokens by source and language after the batches of changes, in their order.

    Each batch has `source`, `lang`, `op` and `text`, and for revisions `old_text`. A batch whose id the totals in `folder` already
    hold changes nothing; without a folder the totals start empty.
    """
    definition = tokenizer_file(f"{TOKENIZER}.json")
    folder = folder or scratch_dir(spark, "token-totals")
    for batch_id, changes in batches.items():
        texts = {"text": "tokens"} | ({"old_text": "old_tokens"} if "old_text" in changes.columns else {})
        counted = token_totals.count_tokens(changes, definition, texts)
        token_totals.commit_batch(counted.withColumn("tokenizer_version", F.lit(TOKENIZER)), folder, batch_id)
    return token_totals.read_totals(spark, folder)


def document_manifest(docs: DataFrame, found: dict[str, Column]) -> DataFrame:
    """The documents' digests in a Merkle manifest, and whether a copy of them still belongs to it.

    The copy has the same values but for the columns in `found`, which gives theirs.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    digests = docs.select("doc_id", "lang", merkle.row_digest(*map(F.col, fields)).alias("own"), merkle.row_digest(*[found.get(c, F.col(c)) for c in fields]).alias("copy"))
    proved = merkle.prove(digests, F.col("own")).withColumn("folded_root", merkle.fold(F.col("copy"), F.col("proof")))
    return proved.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows, and tell of each what the windows say when read back."""
    read = chat.read_windows(chat.format_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(table(spark, folder, "documents"))
