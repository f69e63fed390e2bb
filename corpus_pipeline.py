"""From raw documents to packed training sequences, in five stages.

``run(spark, tables)`` takes ``documents.parquet`` of a table folder through
the ``STAGES`` in turn.  Each stage works on what the one before it kept,
which is stored and read back in between, so a lost executor costs no more
than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriform.llm import jobs, langid, minhash, mixing, packing, quality
from aeriform.llm.common import fresh_name, small_batches, stored
from aeriform.llm.tokens import read_tokenizer


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the corpus knows; those without a letter go."""
    small_batches(spark)
    model = langid.train(docs)
    return docs.where(F.coalesce(langid.language_of(model, F.col("text"))["lang"], F.lit(langid.UNKNOWN)) != langid.UNKNOWN)


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that aren't like those labelled as poor."""
    measured = stored(docs.select("doc_id", quality.statistics("text").alias("statistics")), "statistics")
    model = quality.fit(measured.join(jobs.labels(spark, tables, "quality"), "doc_id"))
    return docs.where(quality.quality_of(model, quality.statistics("text")) >= 0.3)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, null ids last.

    Rows are told apart by a stored number of their own, since ids can be
    null or repeated.
    """
    row = fresh_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    found = minhash.near_duplicates(numbered, doc_id=row).select(F.col("doc_id").alias(row), "class_id")
    ranked = numbered.select(row, F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("rank")).join(found, row)
    kept = ranked.groupBy("class_id").agg(F.min("rank").alias("least")).select(F.col("least")[row].alias(row))
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mixture takes them, shuffled within its shards."""
    return mixing.mix_documents(docs).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens, placed in as few training sequences as possible."""
    return packing.pack_documents(docs, read_tokenizer(jobs.tokenizer_file()), jobs.END_ID, jobs.SEQUENCE, keep_ids=True)


STAGES = [
    ("language_id", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_copies),
    ("source_mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a table folder; returns the packed pieces with their tokens."""
    docs = jobs.documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
