"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule names a measure and the range it must lie in.  ``apply_rules`` turns
the table into plain column expressions; there are no user functions and no
shuffle.  A null text has no words and fails the word count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import expressions as E

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the be to of and that have with in is a for "
              "der die das und ist ein mit von zu den "
              "de la le les et des un une est que pour "
              "el los las y en por con del").split()


class Rule(NamedTuple):
    measure: str
    least: float | None
    most: float | None


BASE_RULES = (
    Rule("n_words", 50, None),
    Rule("repeated_word_share", None, 0.5),
)
RULES = (
    Rule("mean_word_length", 1.5, 15),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.01, None),
    Rule("duplicate_line_share", None, 0.3),
)


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = F.transform(E.positions(F.size(words) - 2), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def spans(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))))
        return E.let(ordered, lambda o: E.covered(F.sort_array(F.transform(
            F.filter(o, lambda x, i: F.coalesce(F.get(o, i - 1)["hash"] == x["hash"], F.lit(False))
                     | F.coalesce(F.get(o, i + 1)["hash"] == x["hash"], F.lit(False))),
            lambda x: F.struct(x["start"].alias("start"), (x["start"] + 3).alias("end"))))))

    return E.let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(spans(h)))


def counts(text: Column) -> Column:
    """The counts that all measures derive from, as one struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(E.WORD))

    def of(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
            E.let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint").alias("n_dup_lines"),
            F.size(lines).alias("n_lines"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"))

    return E.let(E.words(text), of)


# Every measure is a share of two counts; a share of nothing is zero.
MEASURES = {
    "n_words": ("n_words", None),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def broken(rule: Rule) -> Column:
    """Whether a row breaks a rule, compared without division."""
    part, whole = MEASURES[rule.measure]
    whole = F.lit(1) if whole is None else F.col(whole)
    part = F.col(part)
    tests = ([part < rule.least * whole] if rule.least is not None else []) \
        + ([part > rule.most * whole] if rule.most is not None else [])
    return tests[0] if len(tests) == 1 else tests[0] | tests[1]


def apply_rules(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per document, the rules it breaks, and whether it is kept."""
    counted = docs.select(F.col(id_col).alias("doc_id"), counts(F.col(text_col)).alias("c")).select("doc_id", "c.*")
    failed = F.array_compact(F.array(*[F.when(broken(r), F.lit(r.measure)) for r in (*base, *rules)]))
    base_failed = F.lit(False)
    for rule in base:
        base_failed = base_failed | broken(rule)
    return counted.select("*", base_failed.alias("base_failed"), failed.alias("failed_rules")) \
        .withColumn("kept", F.size("failed_rules") == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for each of the ``documents``."""
    return apply_rules(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")
