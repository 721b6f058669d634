"""Corpus jobs: each takes the session and a folder of corpus tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.contamination import contained_items
from funnelkit.llm.divergence import source_divergence
from funnelkit.llm.language import identify_language
from funnelkit.llm.licences import find_licences
from funnelkit.llm.near_duplicates import near_duplicates
from funnelkit.llm.near_vectors import near_duplicate_vectors
from funnelkit.llm.neighbours import nearest_neighbours
from funnelkit.llm.packing import pack_documents
from funnelkit.llm.pseudonyms import pseudonymize
from funnelkit.llm.quality import score_quality
from funnelkit.llm.repeats import remove_repeats
from funnelkit.llm.secrets import find_secrets
from funnelkit.llm.storage import table
from funnelkit.llm.whitening import whiten

#: Spark setting with the secret that pseudonyms depend on.
PSEUDONYM_KEY = "spark.funnelkit.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the session's settings.

    Where none is set, the session gets a random one.  Its pseudonyms can't be
    undone later, and they link documents within this session only.
    """
    if not spark.conf.get(PSEUDONYM_KEY, ""):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and their number."""
    docs = pseudonymize(table(spark, data_dir, "documents"), pseudonym_key(spark))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id and the share contained."""
    return contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    scored = score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenised and packed into training sequences."""
    return pack_documents(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by known form and by randomness."""
    return find_secrets(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_language(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licences(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier in the corpus."""
    return remove_repeats(table(spark, data_dir, "documents")).drop("kept")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to variance one."""
    return whiten(table(spark, data_dir, "embeddings"))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and its most typical terms."""
    return source_divergence(table(spark, data_dir, "documents"))


def vector_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group and the number of links of every embedding."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
