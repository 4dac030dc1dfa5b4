"""Prepare a training corpus: filter, clean, deduplicate, mix and tokenise documents.

Each stage takes (spark, docs, data_dir) and returns the documents for the next one, which reads
them from Parquet. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.llm import bpe, lines, minhash, mixing, quality, queries
from cyclelens.session import materialize


TEXTS_PER_BATCH = 1000


def keep_batches_small(spark: SparkSession) -> None:
    """Send Python workers a tenth of the usual rows at once: whole texts, and their tokens, are large."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    keep_batches_small(spark)
    return quality.keep_good(docs, queries.quality_model(spark, data_dir, docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that many sources print around different text."""
    boilerplate = materialize(lines.boilerplate_lines(docs), "boilerplate")
    cleaned = lines.drop_boilerplate_lines(docs, boilerplate)
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: 80 % of five-word shingles in common."""
    keep_batches_small(spark)
    return minhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, laid out so that each stretch holds the sources at their target weights."""
    return mixing.in_mixed_order(docs)


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    keep_batches_small(spark)
    encoded = bpe.encode_text(F.col("text"), queries.tokenizer_file())
    return docs.select("doc_id", "source", encoded.alias("e")).select("doc_id", "source", "e.ids", F.col("e.text").alias("decoded"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near dedup", one_of_each_group),
    ("source mixture", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written once and read by the next."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
