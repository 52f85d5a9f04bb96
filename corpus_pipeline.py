"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
it to the shared folder and reads it back as the next stage's documents, so a
lost executor never reaches further back than one stage.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillspark.llm import decontamination, language, near_duplicates, packing, secret_scan, staging

#: A text whose best language has a lower mean probability is in none of them.
LEAST_LANGUAGE_SCORE = 0.3

#: Texts that share this part of their shingles are copies to a model, which needs only one.
COPY_PERCENT = 80


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a recognisable language; fill in the languages that are missing."""
    model, languages = language.train_model(docs)
    found = language.identify(docs, model, languages)
    if model is not None:
        found = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document."""
    copies = near_duplicates.near_duplicates(docs, percent=COPY_PERCENT).where(~F.col("kept")).select("doc_id").distinct().hint("merge")
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti") \
        .withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials that look live; every document stays."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack(docs, with_ids=False)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staging.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
