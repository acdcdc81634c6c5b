"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.filter_audit import audit_filters
from skyledger.llm.language import identify_languages, train_languages
from skyledger.llm.leaks import find_leaks
from skyledger.llm.licences import find_licences
from skyledger.llm.nearest import top_inner_products, whole_components
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import score_quality, train_quality
from skyledger.llm.repeated_bytes import remove_repeated_strings
from skyledger.llm.repeated_words import remove_repeated_passages
from skyledger.llm.rules import apply_quality_rules
from skyledger.llm.samples import fold, labelled_sample, sample_weights
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.toxicity import score_toxicity, train_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words that occur earlier are
    gone, as counts and a digest of the remaining words."""
    cut = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once every string of 200 bytes that occurs more than
    once is gone, as counts and a digest of the remaining bytes."""
    cut = remove_repeated_strings(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 1024 tokens. The
    tokenizer's folder is named by TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of highest integer inner product for every twentieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", whole_components("embedding").alias("v"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints four bits apart."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public licences whose notices stand in each document."""
    return find_licences(_table(spark, tables_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document repeats, small changes included."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _scored(scores: DataFrame, held_out) -> DataFrame:
    """``score`` with the decision at 0.7, and whether a document's label was withheld
    from training."""
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    )


def document_quality(spark: SparkSession, tables_dir: str, most: int = 2000) -> DataFrame:
    """Quality score of every document, learnt from at most ``most`` labelled documents of
    either kind; a quarter of the labels is withheld for evaluation."""
    docs, held_out = _table(spark, tables_dir, "documents"), fold(4) == 2
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    model = train_quality(labelled_sample(docs, labels, "quality", most), stands_for=sample_weights(labels, "quality", most))
    return _scored(score_quality(docs, model), held_out)


def document_toxicity(spark: SparkSession, tables_dir: str, most: int = 6000) -> DataFrame:
    """Toxicity score of every document, learnt from at most ``most`` labelled documents of
    either kind; a third of the labels is withheld for evaluation."""
    docs, held_out = _table(spark, tables_dir, "documents"), fold(3) == 1
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    model = train_toxicity(labelled_sample(docs, labels, "toxic", most), stands_for=sample_weights(labels, "toxic", most))
    return _scored(score_toxicity(docs, model), held_out)


def document_languages(spark: SparkSession, tables_dir: str, most: int = 500) -> DataFrame:
    """Language of every document, learnt from at most ``most`` documents of each declared
    language; a fifth of the documents is withheld for evaluation."""
    docs, held_out = _table(spark, tables_dir, "documents"), fold(5) == 0
    model = train_languages(labelled_sample(docs, docs.where(~held_out), "lang", most))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def documents_by_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document, and whether it stays: it passes the rules and reads
    like the documents labelled as good."""
    good = _table(spark, tables_dir, "labels").where("quality = 1")
    return apply_quality_rules(_table(spark, tables_dir, "documents"), good)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order of them."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
