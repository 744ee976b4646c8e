"""From raw documents to training batches: the stages of the corpus pipeline, in order.

Each stage takes ``(spark, docs, base)`` and returns a DataFrame. It is stored as Parquet and read
back as the input of the next stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm import length_batches, mixing, near_duplicates, pseudonyms, toxicity
from wattsight.llm.tables import store
from wattsight.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that the toxicity network rejects; it learns from ``labels``."""
    network = toxicity.fit_toxicity(docs, read_table(spark, base, "labels").where(toxicity.learnable()))
    scored = toxicity.with_toxicity(docs.select(F.struct(*docs.columns).alias("row"), "text"), network)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put pseudonyms in place of personal data; pseudonyms can differ in length."""
    return pseudonyms.with_pseudonyms(docs, pseudonyms.session_key(spark)).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or cut the sources so that they share the words by weight."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put every document, with its text, into a batch of documents of like length."""
    return length_batches.length_batches(docs, keep=["text"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_duplicates),
    ("personal data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
