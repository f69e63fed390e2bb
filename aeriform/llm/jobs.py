"""Corpus jobs over a folder of stored tables.

Each job takes the session and a folder that holds ``documents.parquet``
(``doc_id``, ``text``, ``lang``, ``source``), ``labels.parquet`` (``doc_id``,
``quality``, ``toxic``), ``pages.parquet`` (``page_id``, ``url``, ``html``)
and ``embeddings.parquet`` (``vec_id``, ``embedding``), as far as it needs
them.  Tokenizers come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriform.llm import embeddings, langid, lines, minhash, mixing, packing, quality, syncmers, tokenstore, toxicity, warc, whitening
from aeriform.llm.common import small_batches, stored
from aeriform.llm.tokens import read_tokenizer
from aeriform.storage import run_dir

#: The id that ends each document.
END_ID = 1
SEQUENCE = 4096


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus kept for testing, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def documents(spark: SparkSession, tables: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{tables}/documents.parquet")


def labels(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """``doc_id`` and ``label`` of the documents that have the named label and aren't held out."""
    marks = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col(name).alias("label"))
    return marks.where(~held_out(5, 0) & F.col("label").isNotNull())


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, tables)
    tests = held_out(3, 1)
    model = langid.train(docs.where(~tests))
    found = docs.select("doc_id", tests.alias("held_out"), langid.language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.coalesce("found.lang", F.lit(langid.UNKNOWN)).alias("lang_pred"), F.coalesce("found.score", F.lit(0.0)).alias("score"))


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in a token store, with a checksum of the ids read back from it."""
    store = run_dir(spark, "tokens")
    tokenstore.write_tokens(documents(spark, tables), store, read_tokenizer(tokenizer_file()), END_ID)
    return tokenstore.read_tokens(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones that aren't held out."""
    measured = stored(documents(spark, tables).select("doc_id", quality.statistics("text").alias("statistics")), "statistics")
    model = quality.fit(measured.join(labels(spark, tables, "quality"), "doc_id"))
    scored = measured.select("doc_id", held_out(5, 0).alias("held_out"), quality.quality_of(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's record after a round trip through WARC archives."""
    small_batches(spark)
    path = run_dir(spark, "archive")
    warc.write_archive(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return warc.read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of the tokens there."""
    packed = packing.pack_documents(documents(spark, tables), read_tokenizer(tokenizer_file()), END_ID, SEQUENCE, keep_ids=True)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def edited_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay when half of the text is replaced."""
    found = syncmers.half_replaced(documents(spark, tables))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        syncmers.as_text(F.col("own")).alias("fingerprint"),
        syncmers.as_text(F.col("edited")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        "near_next",
    )


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's number of near copies and its group, of which the smallest id is kept."""
    found = embeddings.near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, learned from the labelled ones that aren't held out."""
    docs = documents(spark, tables)
    machine = toxicity.fit(*toxicity.training_sample(docs, labels(spark, tables, "toxic")))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity.toxicity_of(machine, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Write a mixture of the sources and return how many words of every document it holds."""
    docs = documents(spark, tables).select("doc_id", "text", "source")
    mixture = mixing.draw_mixture(docs)
    mixed = stored(mixing.mix_documents(docs, mixture), "mixture")
    plan = mixing.planned(mixture)
    # Rows with the same id and text share their place in the source, and what is taken of it.
    held = mixed.select(mixing.place_in_source("doc_id", "text", mixture.seed).alias("order"), mixing.text_size().alias("words"), F.lit(0).alias("rows"))
    listed = plan.select("order", F.lit(0).cast("long").alias("words"), F.lit(1).alias("rows"))
    taken = held.unionByName(listed).groupBy("order").agg((F.sum("words") / F.sum("rows")).cast("long").alias("taken"))
    return plan.join(taken, "order").select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near copies, of which the smallest id is kept."""
    found = minhash.near_duplicates(documents(spark, tables))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines every document loses because an earlier one holds them, and a digest of the text that stays."""
    found = lines.without_repeated_lines(documents(spark, tables).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's place along the principal components of all, in standard deviations."""
    return whitening.whitened(spark.read.parquet(f"{tables}/embeddings.parquet"))
