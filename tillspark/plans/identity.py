"""Accounts that belong to one person, found by probabilistic record linkage.

Two accounts are compared field by field after case, blanks and the way a phone
number is written are evened out.  How much an agreement or a difference says is
learned from the accounts themselves, without known pairs (Fellegi and Sunter's
model, fitted by expectation maximisation):

* Accounts are paired if they share a mail address, a phone number, or the last
  name and the letters of the first name, in any order.  Of a value that more
  than ``CROWD`` accounts share, only those pairs are compared that also agree
  in a finer key; such a value says little on its own.
* Pairs that agree in the same fields are one *pattern*; only the patterns'
  counts leave the cluster.
* All other pairs count as different people.  How often they agree by chance
  follows exactly from how often each value occurs.

A missing value is no evidence.  The customer id is never compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lines import unique_shoppers
from ..session import reliable_checkpoint

FIELDS = ["first_name", "last_name", "mail", "phone", "province_id", "has_card"]
#: Names may also agree in their letters only, as after a slip of two keys.
LETTERS = {"first_name": "first_letters", "last_name": "last_letters"}
BLOCKS = [["mail"], ["phone"], ["first_letters", "last_name"], ["first_letters", "last_name", "province_id"]]
CROWD = 1000
MISSING, DIFFERENT, LETTERS_ONLY, EQUAL = -1, 0, 1, 2


@dataclass(frozen=True)
class FieldWeights:
    """Probability of each level of agreement for one person and for two, per field, and of a pair being one person."""

    same: np.ndarray
    different: np.ndarray
    prior: float

    def probability(self, patterns: np.ndarray) -> np.ndarray:
        """That the two accounts of a pattern belong to one person."""
        known = patterns != MISSING
        at = np.arange(len(FIELDS)), np.maximum(patterns, 0)
        evidence = np.where(known, np.log(self.same[at]) - np.log(self.different[at]), 0).sum(axis=1)
        return 1 / (1 + np.exp(-(evidence + np.log(self.prior) - np.log1p(-self.prior))))


def _letters(name: Column) -> Column:
    return F.array_join(F.array_sort(F.split(name, "")), "")


def comparable_accounts(shoppers: DataFrame) -> DataFrame:
    """One row per account with its fields in a common form; empty text is missing."""
    def text(column: Column) -> Column:
        return F.nullif(F.lower(F.trim(column)), F.lit(""))

    digits = F.regexp_replace(F.regexp_replace("phone", "[^0-9]", ""), "^00", "")
    return unique_shoppers(shoppers).select(
        "customer_id", text(F.col("first_name")).alias("first_name"), text(F.col("last_name")).alias("last_name"),
        text(F.col("mail")).alias("mail"), F.nullif(digits, F.lit("")).alias("phone"), "province_id", "has_card") \
        .withColumns({letters: _letters(F.col(name)) for name, letters in LETTERS.items()})


def _key(kind: int, columns: list[str]) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.xxhash64(*columns).alias("value"))


def _candidate_pairs(accounts: DataFrame, crowd: int) -> DataFrame:
    """Pairs of accounts (a, b) that share a key, a with the smaller id, each once."""
    everything = ["first_letters", "last_letters", *FIELDS]
    keys = [F.when(F.forall(F.array(*[F.col(c).isNotNull() for c in block]), lambda known: known), _key(i, block))
            for i, block in enumerate(BLOCKS)]
    keys.append(_key(len(BLOCKS), everything))  # accounts that are equal in all fields
    row = F.struct("customer_id", *everything)
    keyed = accounts.select(row.alias("account"), F.explode(F.array_compact(F.array(*keys))).alias("key"))
    shared = keyed.groupBy("key").count().where((F.col("count") > 1) & ((F.col("count") <= crowd) | (F.col("key.kind") == len(BLOCKS))))
    keyed = reliable_checkpoint(keyed.join(shared.select("key"), "key", "left_semi"))
    pairs = keyed.withColumnRenamed("account", "a").join(keyed.withColumnRenamed("account", "b"), "key")
    return pairs.where("a.customer_id < b.customer_id").groupBy("a.customer_id", F.col("b.customer_id").alias("other_id")) \
        .agg(F.first("a").alias("a"), F.first("b").alias("b")).select("a", "b")


def _level(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    level = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
    if field in LETTERS:
        level = level.when(F.col(f"a.{LETTERS[field]}") == F.col(f"b.{LETTERS[field]}"), LETTERS_ONLY)
    return level.otherwise(DIFFERENT).alias(field)


def _chance_agreements(accounts: DataFrame) -> dict[str, tuple[float, float]]:
    """Per field the pairs of accounts that have a value, and those whose values are equal."""
    names = [*FIELDS, *LETTERS.values()]
    values = accounts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).cast("string").alias("value"))
                                                 for n in names])).alias("v")).where("v.value is not null")
    pairs = lambda n: n.cast("double") * (n - 1) / 2
    sums = values.groupBy("v.field", "v.value").count().groupBy("field").agg(
        pairs(F.sum("count")).alias("present"), F.sum(pairs(F.col("count"))).alias("equal")).collect()
    found = {r.field: (r.present, r.equal) for r in sums}
    return {name: found.get(name, (0.0, 0.0)) for name in names}


def learn_weights(patterns: np.ndarray, counts: np.ndarray, agreements: dict[str, tuple[float, float]],
                  all_pairs: float, rounds: int = 200) -> FieldWeights:
    """Fit the model to how many compared pairs show each pattern and how often values agree over all pairs."""
    levels = np.array([[DIFFERENT, LETTERS_ONLY, EQUAL]])
    present = np.array([agreements[f][0] for f in FIELDS])
    equal = np.array([agreements[f][1] for f in FIELDS])
    near = np.array([agreements[LETTERS[f]][1] - agreements[f][1] if f in LETTERS else 0.0 for f in FIELDS])
    totals = np.stack([present - equal - near, near, equal], axis=1)  # field x level
    shown = patterns[:, :, None] == levels[None]  # pattern x field x level
    possible = np.array([[True, f in LETTERS, True] for f in FIELDS])
    same = np.where(possible, np.array([0.05, 0.05, 0.9]), 1e-300)
    different = np.where(possible, totals + 0.5, 1e-300) / (present + 1.5)[:, None]
    model = FieldWeights(same, different, min(0.5, 1 / (1 + np.sqrt(2 * all_pairs))))
    for _ in range(rounds):
        weights = counts * model.probability(patterns)
        agreeing = np.einsum("p,pfl->fl", weights, shown)
        same = np.where(possible, agreeing + 0.5, 1e-300)
        different = np.where(possible, np.maximum(totals - agreeing, 0) + 0.5, 1e-300)
        prior = (weights.sum() + 0.5) / (all_pairs + 1)
        fitted = FieldWeights(same / same.sum(axis=1, keepdims=True), different / different.sum(axis=1, keepdims=True), prior)
        if abs(fitted.prior - model.prior) <= 1e-9 * model.prior:
            return fitted
        model = fitted
    return model


def same_person_accounts(shoppers: DataFrame, least_probability: float = 0.9, crowd: int = CROWD) -> DataFrame:
    """Pairs of accounts (id_a < id_b) that belong to one person with at least the given probability."""
    accounts = reliable_checkpoint(comparable_accounts(shoppers))
    compared = reliable_checkpoint(_candidate_pairs(accounts, crowd).select(
        F.col("a.customer_id").alias("id_a"), F.col("b.customer_id").alias("id_b"), *[_level(f) for f in FIELDS]))
    shown = compared.groupBy(*FIELDS).count().collect()  # at most one row for each combination of levels
    if not shown:
        return shoppers.sparkSession.createDataFrame([], "id_a bigint, id_b bigint, p_same double")
    patterns, counts = np.array([tuple(r)[:-1] for r in shown]), np.array([r["count"] for r in shown], float)
    n = accounts.count()
    weights = learn_weights(patterns, counts, _chance_agreements(accounts), n * (n - 1) / 2)
    scored = [(*map(int, pattern), float(p)) for pattern, p in zip(patterns, weights.probability(patterns)) if p >= least_probability]
    table = shoppers.sparkSession.createDataFrame(scored, ", ".join(f"{f} int" for f in FIELDS) + ", p_same double")
    return compared.join(table, FIELDS).select("id_a", "id_b", "p_same")


def linkage_quality(pairs: DataFrame, known: DataFrame) -> tuple[float, float]:
    """(precision, recall) of the pairs found, given all true pairs (id_a, id_b)."""
    hits, found, true = pairs.join(known, ["id_a", "id_b"], "left_semi").count(), pairs.count(), known.count()
    return hits / found if found else 1.0, hits / true if true else 1.0
