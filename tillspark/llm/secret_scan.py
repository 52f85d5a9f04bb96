"""Credentials in texts, told apart from copied examples by who else has them.

Patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings; a fourth kind, ``mixed``, takes long strings that mix
upper case, lower case and digits.  Every candidate value is hashed and counted over
the distinct repositories and owners that hold it.  A value that more than
``FEW_OWNERS`` owners share is an example from documentation; one that stays
with its owner looks live.  Pattern spans are always reported; ``mixed`` spans only
if they look live.  ``redact`` removes what looks live.

A null text counts as empty; a null owner or repository counts as one of its
own.  Every row is judged by its own text, also if its id is null or repeated.
Only Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import expressions as E
from . import staging

FEW_OWNERS = 2
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""")
ASSIGNED_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{16,}"  # shorter runs are no keys, and a run has no longer part
HEX = r"[0-9a-f]{24,}"
MIXED = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+"
KINDS = ("assign", "access", "hex")


def _value(span: Column) -> Column:
    """What is secret in a span: the assigned value, or all of it."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGNED_VALUE, 1)).otherwise(span["value"])


def candidate_spans(text: Column) -> Column:
    """Spans of all four kinds as (start, order of the kind, kind, end, hash of the value), by start and kind."""
    assign = F.filter(E.matches(text, ASSIGN, "assign"), lambda s: F.length(_value(s)) >= 6)
    mixed = F.filter(E.matches(text, MIXED, "mixed"), lambda s: s["value"].rlike("[0-9]")
                     & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]"))
    found = F.concat(assign, E.matches(text, ACCESS, "access"), E.matches(text, HEX, "hex"), mixed)
    order = F.array(*map(F.lit, (*KINDS, "mixed")))
    return F.sort_array(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["kind"].alias("kind"),
        s["end"].alias("end"), F.xxhash64(_value(s)).alias("value"))))


def find_secrets(docs: DataFrame, few_owners: int = FEW_OWNERS, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", repository_col: str = "source") -> DataFrame:
    """Per row its pattern spans, ``base``, and in ``live`` all spans whose value few owners hold.

    ``text_hash`` tells rows with one id apart.
    """
    found = staging.stored(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        candidate_spans(F.coalesce(F.col(text_col), F.lit(""))).alias("spans")), "secrets")
    values = found.select("doc_id", "text_hash", "owner", "repository", F.explode(F.array_distinct("spans.value")).alias("value"))
    spread = values.groupBy("value", "owner", "repository").agg(F.lit(1)).groupBy("value") \
        .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    few = spread.where((F.col("owners") <= few_owners) & (F.col("repositories") <= few_owners)).select("value")
    live = values.join(few, "value").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")) \
        .agg(F.collect_set("value").alias("own"))
    return found.join(live, found["doc_id"].eqNullSafe(live["_id"]) & (found["text_hash"] == live["_hash"]), "left").select(
        "doc_id", "text_hash", F.filter("spans", lambda s: s["kind"] != "mixed").alias("base"),
        F.coalesce(F.filter("spans", lambda s: F.array_contains(F.col("own"), s["value"])),
                   F.slice("spans", 1, 0)).alias("live"))


def redact(docs: DataFrame, few_owners: int = FEW_OWNERS, id_col: str = "doc_id", text_col: str = "text",
           owner_col: str = "source", repository_col: str = "source") -> DataFrame:
    """``docs`` with live-looking secrets in the text replaced by their kind; all rows and columns stay."""
    live = find_secrets(docs, few_owners, id_col, text_col, owner_col, repository_col) \
        .where(F.size("live") > 0).groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")) \
        .agg(F.first("live").alias("_live"))  # rows with equal id and text have equal spans
    text = F.when(F.col("_live").isNull(), F.col(text_col)).otherwise(E.replaced(F.col(text_col), F.col("_live")))
    same = F.col(id_col).eqNullSafe(F.col("_doc_id")) & (F.xxhash64(text_col) == F.col("_text_hash"))
    return docs.join(live, same, "left").withColumn(text_col, text).drop("_live", "_doc_id", "_text_hash")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in each of the ``documents``."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    count = [E.count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS]
    extra = F.filter("live", lambda s: s["kind"] == "mixed")
    return found.select("doc_id", *count, F.sha2(E.joined(F.col("base")), 256).alias("base_sha256"),
                        E.joined(F.sort_array(F.concat("base", extra))).alias("spans"),
                        F.size("live").cast("bigint").alias("n_live"))
