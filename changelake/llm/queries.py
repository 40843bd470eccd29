"""The operators applied to whole tables of a folder, with digests of their output."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import embeddings, licenses, mixing, passages, quality, sharding, simhash, toxicity
from changelake.llm.alignment import align_tokens
from changelake.llm.byte_bpe import BpeColumns
from changelake.llm.vector_codes import compress_vectors
from changelake.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the tokens, and of the text they decode to."""
    bpe = BpeColumns(spark)
    encoded = read_table(spark, base_dir, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode("ids").alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule ledger of every document with the verdicts of two policies."""
    ledger = quality.rule_ledger(read_table(spark, base_dir, "documents"))
    return (ledger.withColumn("base_failed", quality.fails_policy(quality.POLICIES["base"]))
            .withColumn("kept", ~quality.fails_policy(quality.POLICIES["v1"])))


def held_out(doc_id: str | Column) -> Column:
    """The fifth of all documents whose labels are kept for measuring a model."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out labels."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id"))
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                         model.score(toxicity.find_terms("text", model.terms)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each document gives to the mix of sources at target weights."""
    mixed = mixing.mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document, each shard with the mixture of all."""
    dealt = sharding.interleaved_shards(read_table(spark, base_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.find_licenses(read_table(spark, base_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors; the first of each group is kept."""
    groups = embeddings.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def unrepeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    kept = passages.without_repeated_passages(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all vectors, their errors, and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, base_dir, "embeddings"), keep=["label"])
    errors = codes.select("row.vec_id", "row.label", "error", F.array_join(F.transform(
        "codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"))
    by_label = errors.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return errors.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between the tokens of two tokenizers in every document."""
    return align_tokens(read_table(spark, base_dir, "documents"))[0]
