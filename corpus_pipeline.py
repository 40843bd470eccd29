"""From raw documents to training tokens, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import mixing, quality, simhash, toxicity
from changelake.llm.byte_bpe import BpeColumns
from changelake.llm.queries import held_out
from changelake.session import work_dir
from changelake.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no rule of the current quality policy."""
    return quality.kept_documents(docs, quality.POLICIES["v1"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not call toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id"))
    model = toxicity.learn_toxicity(docs, labels)
    return docs.where(model.score(toxicity.find_terms("text", model.terms)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = docs.select("doc_id", "source", "lang", BpeColumns(spark).encode_checked("text").alias("tokens"))
    return encoded.select("doc_id", "source", "lang", F.size("tokens.token_ids").alias("n_tokens"), "tokens.*")


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
