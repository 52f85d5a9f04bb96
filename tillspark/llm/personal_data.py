"""Personal data in texts: patterns, and terms that give a protected entity away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
A name next to an address can reveal it just as well, so the corpus decides
which names do.  For every capitalised term ``t`` near an entity ``e``, the
information about ``e`` that ``t`` leaves open is

    -log2 P(e | t),  P(e | t) = (texts with t near e + 1) / (texts with t + 2)

A term that leaves at most ``OPEN_BITS`` is marked wherever it occurs (after
Chakaravarthy et al. 2008 and Sanchez and Batet 2016).  The smoothed share also
judges an entity or a name seen in a single text.  Texts with ``t`` in lower case
count too, so an ordinary word that starts a sentence gives nothing away.
``sanitise`` replaces every span by its kind.

A null text counts as empty.  Exact copies of a text count once as evidence,
so one much-copied page proves nothing.  Only Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import expressions as E
from . import staging

OPEN_BITS = 1.0
NEARBY = 60
TERM = r"\p{Lu}\p{Ll}{2,}"
WORD = r"\p{L}\p{Ll}{2,}"

# The anchors at the start and the possessive loops change no match; they keep
# long runs of digits or letters from being scanned again from every position.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: E.let(
        d.cast("int") * (1 + i % 2), lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return F.aggregate(places, F.lit(0), lambda total, x: total + x) % 10 == 0


def entity_spans(text: Column) -> Column:
    """All pattern matches, by kind and then by start."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    email = F.when(F.contains(text, F.lit("@")), E.matches(text, EMAIL, "email")).otherwise(none)
    ip = F.filter(E.matches(text, IP, "ip"), lambda s: s["value"].rlike(rf"^({_BYTE}\.){{3}}{_BYTE}$"))
    long_enough = CARD.replace("++", "{12,}+")  # shorter chains of digits have no valid part
    card = F.filter(E.matches(text, long_enough, "card"), lambda s: E.let(
        _digits(s["value"]), lambda d: F.when(F.length(d) <= 19, luhn(d)).otherwise(False)))
    phone = F.when(F.contains(text, F.lit("+")), F.filter(
        E.matches(text, PHONE, "phone"), lambda s: F.length(_digits(s["value"])).between(9, 15))).otherwise(none)
    return F.concat(email, ip, card, phone)


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))


def disclosing_terms(docs: DataFrame, open_bits: float = OPEN_BITS) -> DataFrame:
    """Terms (one column ``term``) whose presence gives a nearby entity away."""
    around = docs.select(F.xxhash64("text").alias("text_key"), "text", F.explode(entity_spans(F.col("text"))).alias("s")) \
        .select("text_key", F.xxhash64("s.kind", "s.value").alias("entity"), F.explode(_terms(F.concat_ws(
            " ", F.expr(f"substring(text, greatest(s.start - {NEARBY}, 0) + 1, least(s.start, {NEARBY}))"),
            F.expr(f"substring(text, s.end + 1, {NEARBY})")))).alias("term"))
    together = around.distinct().groupBy("entity", "term").agg(F.count("*").alias("n_both")) \
        .groupBy("term").agg(F.max("n_both").alias("n_both")).withColumn("word", F.lower("term"))
    together = staging.stored(together, "terms")
    # Each distinct text hands on its words as one string.  They are counted where they are then, so what is shuffled
    # grows with the texts alone, however many words stand near an entity.
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    everywhere = docs.select(F.xxhash64("text").alias("text_key"), F.array_join(words, " ").alias("words")).distinct() \
        .select(F.explode(F.split("words", " ")).alias("word")) \
        .join(F.broadcast(together.select("word")), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n_term"))
    left_open = F.log2((F.col("n_term") + 2) / (F.col("n_both") + 1))
    return staging.stored(together.join(everywhere, "word").where(left_open <= open_bits).select("term"), "disclosing")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, entities, terms): pattern spans and disclosing terms of each text."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marked = docs.select(F.xxhash64("text").alias("text_key"), F.explode(_terms(F.col("text"))).alias("term")) \
        .join(F.broadcast(disclosing_terms(docs)), "term").groupBy("text_key").agg(F.collect_set("term").alias("names"))
    marked = staging.stored(marked, "marked")  # few texts; once stored, Spark knows how few and need not move the others
    terms = F.filter(E.matches(F.col("text"), TERM, "term"), lambda s: F.array_contains(F.col("names"), s["value"]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return docs.join(marked, F.xxhash64("text") == F.col("text_key"), "left").select(
        "doc_id", "text", entity_spans(F.col("text")).alias("entities"),
        F.when(F.col("names").isNull(), none).otherwise(terms).alias("terms"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text) with every entity and disclosing term replaced by its kind."""
    return find_personal_data(docs, id_col, text_col).select(
        "doc_id", E.replaced(F.col("text"), F.concat("entities", "terms")).alias("text"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each of the ``documents``."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    count = [E.count_kind(F.col("entities"), k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *count, F.sha2(E.joined(F.col("entities")), 256).alias("base_sha256"),
                        E.joined(F.concat("entities", "terms")).alias("spans"))
