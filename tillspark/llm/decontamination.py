"""Benchmark passages inside training texts, found by winnowing.

Both sides keep, of every six neighbouring five-word hashes, the smallest.  A
shared run of ten words contains six such hashes, so both sides keep the same
one and an equi-join on fingerprints meets every shared run (Schleimer et al.
2003).  Items shorter than a window are met by hashes of their whole length.
Each candidate is then extended to its full windows and compared word by word.

Words are runs of letters, digits and anything outside ASCII, with A-Z in
lower case.  A null text has no words and is clean; an item without words
matches nothing; repeated items count once.  Every row is judged by its own text,
also if its id is null or repeated.  Only Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import expressions as E
from . import staging

WINDOW = 10
GRAM = 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return E.words(E.lower_ascii(text), WORD)


def fingerprints(w: Column, window: int = WINDOW, gram: int = GRAM) -> Column:
    """The distinct smallest gram hashes of every window; empty for fewer words than a window."""
    hashes = F.transform(E.positions(F.size(w) - gram + 1), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(gram)]))
    width = window - gram + 1
    return E.let(hashes, lambda h: F.array_distinct(F.transform(
        E.positions(F.size(h) - width + 1), lambda i: F.least(*[F.get(h, i + k) for k in range(width)]))))


def _whole_hashes(w: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, kept apart from those of other lengths."""
    return F.transform(E.positions(F.size(w) - length + 1),
                       lambda i: F.xxhash64(F.lit(length), *[F.get(w, i + k) for k in range(length)]))


def _window_at(w: Column, i: Column, length: Column) -> Column:
    return F.array_join(F.slice(w, i + 1, length), " ")


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row its words, how many of them an item's window covers, and those items.

    ``text_hash`` tells rows with one id apart.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    items = (items.select(F.col(item_col).cast("string").alias("item_id"), words(F.col(item_text_col)).alias("w"))
             .where("size(w) > 0")
             .withColumn("length", F.least(F.size("w"), F.lit(window)))
             .withColumn("windows", F.expr("transform(sequence(0, size(w) - length), i -> array_join(slice(w, i + 1, length), ' '))")))
    items = staging.stored(items, "items")
    short = [r[0] for r in items.where(F.col("length") < window).select("length").distinct().collect()]  # at most window - 1

    def all_prints(w: Column) -> Column:
        return F.concat(fingerprints(w, window), *[F.array_distinct(_whole_hashes(w, n)) for n in sorted(short)])

    own = F.when(F.col("length") == window, fingerprints(F.col("w"), window))
    for n in short:
        own = own.when(F.col("length") == n, _whole_hashes(F.col("w"), n))
    item_prints = staging.stored(items.select("item_id", F.explode(own).alias("print")).distinct(), "prints")

    doc_prints = docs.select("doc_id", "text_hash", F.explode(E.let(words(F.col("text")), all_prints)).alias("print"))
    met = doc_prints.join(item_prints, "print").select("doc_id", "text_hash", "item_id").distinct()
    candidates = met.join(items.select("item_id", "length", "windows").distinct(), "item_id") \
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")) \
        .agg(F.collect_list(F.struct("item_id", "length", "windows")).alias("items"))
    candidates = staging.stored(candidates, "candidates").hint("merge")  # one per leaking text, so they grow with the texts
    return docs.join(candidates, docs["doc_id"].eqNullSafe(candidates["_id"]) & (docs["text_hash"] == candidates["_hash"]), "left") \
        .select("doc_id", "text_hash", E.let(words(F.col("text")), lambda w: _extend(w, F.col("items"))).alias("r")) \
        .select("doc_id", "text_hash", "r.*")


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a passage of an item."""
    leaks = find_leaks(docs, items, id_col=id_col, text_col=text_col).where("n_hit > 0") \
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.join(leaks, docs[id_col].eqNullSafe(leaks["_id"]) & (F.xxhash64(docs[text_col]) == leaks["_hash"]), "left_anti")


def _extend(w: Column, items: Column) -> Column:
    """Compare every window of the text with the candidates' windows."""
    wanted = F.array_distinct(F.flatten(F.transform(items, lambda x: x["windows"])))
    lengths = F.array_distinct(F.transform(items, lambda x: x["length"]))

    def spans(known: Column) -> Column:
        return F.sort_array(F.flatten(F.transform(lengths, lambda n: F.filter(
            F.transform(E.positions(F.size(w) - n + 1), lambda i: F.struct(
                i.alias("start"), (i + n).alias("end"), _window_at(w, i, n).alias("window"))),
            lambda s: F.array_contains(known, s["window"])))))

    def result(found: Column) -> Column:
        texts = F.transform(found, lambda s: s["window"])
        hit_items = F.sort_array(F.array_distinct(F.transform(
            F.filter(items, lambda x: F.arrays_overlap(x["windows"], texts)), lambda x: x["item_id"])))
        return F.struct(F.size(w).cast("bigint").alias("n_words"), E.covered(found).cast("bigint").alias("n_hit"),
                        hit_items.alias("items"))

    clean = F.struct(F.size(w).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
                     F.array().cast("array<string>").alias("items"))
    return F.when(items.isNull(), clean).otherwise(E.let(E.let(wanted, spans), result))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the ``documents`` hold windows of ``benchmark`` items, and how many words they cover."""
    leaks = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
