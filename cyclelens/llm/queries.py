"""Corpus jobs over a data folder: each reads its whole table and returns one row per record."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.llm import bpe, divergence, language, lines, minhash, mixing, neighbours, pages, quality, secrets, vectors
from cyclelens.session import materialize

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's cross-validation fold, from its key alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what the site prints around it."""
    rows = table(spark, data_dir, "pages")
    templates = materialize(pages.site_templates(rows), "templates")
    return pages.main_text(rows, templates).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> tuple:
    """Quality model learned from the labelled documents of four folds in five."""
    labels = table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return quality.fit_quality_model(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the fold that was held out of training marked."""
    docs = table(spark, data_dir, "documents")
    score = quality.quality_score(F.col("text"), quality_model(spark, data_dir, docs))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding and of what it decodes to."""
    digests = bpe.encoding_digests(F.col("text"), tokenizer_file())
    return table(spark, data_dir, "documents").select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document: 85 % of three-word shingles in common."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), minhash.Scheme(words=3, percent=85))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources print around different text."""
    docs = table(spark, data_dir, "documents")
    boilerplate = materialize(lines.boilerplate_lines(docs), "boilerplate")
    return lines.drop_boilerplate_lines(docs, boilerplate).select("doc_id", "text", "lines_removed")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a reading order that keeps the sources at their target weights."""
    return mixing.mix_sources(table(spark, data_dir, "documents").select("doc_id", "source"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with the fold that was held out of training marked."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    found = language.identify_language(F.col("text"), language.fit_dictionaries(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("f")).select(
        "doc_id", "held_out", F.coalesce("f.closest", F.lit("und")).alias("lang_pred"), F.col("f.lang").isNotNull().alias("sure"), "f.score"
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings with the same label: link counts and groups."""
    return vectors.linked_vectors(table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials, keys and random-looking strings in every document, by position."""
    found = secrets.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda x: x["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.span_list(known).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"),
    )


def vocabulary_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their vocabulary, and by which terms."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    return neighbours.nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
