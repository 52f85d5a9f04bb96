"""Data-quality checks of the sales model.

The model's constraints (NOT NULL columns, keys, the unique category pair,
foreign keys, text lengths, value domains and the loyalty-card rule) become
distributed checks that return the offending rows or counts, a roll-up with
one violation count per rule, and a whole-batch accept/reject decision for
receipts.  Checks are joins and aggregates only; nothing is collected except
the few scalar counts a decision needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lines import tag_lines, unique_shoppers
from ..sources.schemas import MANDATORY, MAX_LENGTH, ROW_ID
from ..sources.tables import SalesData

# Tables whose rows one column identifies.
SINGLE_KEYS = {"provinces": "province_id", "categories": "category_id", "products": "product_id",
               "stores": "store_id", "shoppers": "customer_id", "receipts": "receipt_id",
               "web_orders": "order_id"}

GENDERS = ["uomo", "donna", "unisex"]
WINDOW_START = "2025-01-01"
WINDOW_END = "2025-09-30"

# (child table, column, parent table, parent key) for the ten foreign keys.
FOREIGN_KEYS = [
    ("products", "category_id", "categories", "category_id"),
    ("stores", "province_id", "provinces", "province_id"),
    ("shoppers", "province_id", "provinces", "province_id"),
    ("receipts", "customer_id", "shoppers", "customer_id"),
    ("receipts", "store_id", "stores", "store_id"),
    ("web_orders", "customer_id", "shoppers", "customer_id"),
    ("store_lines", "receipt_id", "receipts", "receipt_id"),
    ("store_lines", "product_id", "products", "product_id"),
    ("web_lines", "order_id", "web_orders", "order_id"),
    ("web_lines", "product_id", "products", "product_id"),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def loyalty_violations(data: SalesData) -> DataFrame:
    """Receipts naming a registered customer who holds no card."""
    no_card = (unique_shoppers(data.shoppers).filter(F.col("has_card") == F.lit(False))
               .select("customer_id"))
    return (data.receipts.filter(F.col("customer_id").isNotNull())
            .join(no_card, "customer_id", "left_semi")
            .select("receipt_id", "customer_id", "store_id"))


def check_loyalty_receipts(data: SalesData) -> DataFrame:
    return loyalty_violations(data).orderBy("receipt_id")


def accept_receipt_batch(data: SalesData, receipts: DataFrame | None = None,
                         target: str | None = None) -> DataFrame:
    """Accept or reject a receipt batch as a whole by the loyalty-card rule.

    The decision is an action that finishes before anything is written; on
    acceptance the batch is appended to ``target`` (when given), on rejection
    nothing is written.  Returns one row: accepted, violations.
    """
    batch = receipts if receipts is not None else data.receipts
    checked = data.replace(receipts=batch)
    violations = loyalty_violations(checked).count()
    accepted = violations == 0
    if accepted and target:
        batch.write.mode("append").parquet(target)
    return data.spark.createDataFrame([(accepted, violations)],
                                      "accepted boolean, violations bigint")


def check_not_null(data: SalesData) -> DataFrame:
    """Null count of every mandatory column, one aggregate pass per table."""
    frames = []
    for table, columns in MANDATORY.items():
        counts = data.table(table).agg(*[
            F.sum(F.col(c).isNull().cast("bigint")).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("null_count"))
            for c in columns])).alias("_r")).select("_r.*")
        frames.append(stacked)
    return _union_all(frames).orderBy("table_name", "column_name")


def check_pk_lines(data: SalesData) -> DataFrame:
    """Line keys (channel, doc_id, product_id) held by two or more feed rows."""
    raw = tag_lines(data.store_lines, data.web_lines)
    per_version = raw.groupBy("channel", "doc_id", "product_id", "quantity", "loaded_at") \
        .agg(F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy("channel", "doc_id", "product_id")
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("versions"))
            .filter(F.col("rows") >= 2)
            .orderBy("channel", "doc_id", "product_id"))


def check_pk_tables(data: SalesData) -> DataFrame:
    """Ids that two or more rows of a table with a single-column key share."""
    frames = []
    for name, key in SINGLE_KEYS.items():
        table = getattr(data, name)
        per_version = table.filter(F.col(key).isNotNull()).groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(per_version.groupBy(F.lit(name).alias("table_name"), F.col(key).alias("id"))
                      .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions"))
                      .filter(F.col("rows") >= 2))
    return _union_all(frames).orderBy("table_name", "id")


def check_unique_pair(data: SalesData) -> DataFrame:
    """(category_name, gender) pairs used by more than one category."""
    return (data.categories.groupBy("category_name", "gender")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .filter(F.col("rows") > 1).orderBy("category_name", "gender"))


def check_orphans(data: SalesData) -> DataFrame:
    """Per foreign key, each missing parent id and the number of child rows citing it."""
    frames = []
    for child, column, parent, key in FOREIGN_KEYS:
        refs = (data.table(child).filter(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("missing_id")).agg(F.count(F.lit(1)).alias("rows")))
        parents = data.table(parent).select(F.col(key).alias("missing_id"))
        frames.append(refs.join(parents, "missing_id", "left_anti")
                      .select(F.lit(f"{child}.{column}").alias("fk"), "missing_id",
                              F.col("rows").cast("bigint").alias("rows")))
    return _union_all(frames).orderBy("fk", "missing_id")


def check_length(data: SalesData) -> DataFrame:
    """Text values longer than the declared maximum (in characters)."""
    frames = []
    for table, limits in MAX_LENGTH.items():
        df = data.table(table)
        if table == "shoppers":
            df = unique_shoppers(df)
        rid = ROW_ID[table]
        hits = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.char_length(F.col(c)).cast("int").alias("length"),
                     F.lit(n).alias("_limit")) for c, n in limits.items()])).alias("_c"),
            F.col(rid).alias("row_id"))
        frames.append(hits.select(F.lit(table).alias("table_name"), "_c.column_name",
                                  F.col("row_id").cast("bigint").alias("row_id"),
                                  "_c.length", "_c._limit")
                      .filter(F.col("length") > F.col("_limit")).drop("_limit"))
    return (_union_all(frames).dropDuplicates(["table_name", "column_name", "row_id"])
            .orderBy("table_name", "column_name", "row_id"))


def domain_offenders(data: SalesData) -> dict[tuple[str, str], DataFrame]:
    """Offending rows per (table, rule); NULL values pass every rule."""
    start = F.lit(WINDOW_START).cast("date")
    end = F.lit(WINDOW_END).cast("date")
    return {
        ("categories", "gender"): data.categories.filter(~F.col("gender").isin(*GENDERS)),
        ("products", "price"): data.products.filter(F.col("base_price") <= 0),
        ("store_lines", "quantity"): data.store_lines.filter(F.col("quantity") <= 0),
        ("web_lines", "quantity"): data.web_lines.filter(F.col("quantity") <= 0),
        ("receipts", "date"): data.receipts.filter((F.col("sale_date") < start)
                                                   | (F.col("sale_date") > end)),
        ("web_orders", "date"): data.web_orders.filter((F.col("sale_date") < start)
                                                       | (F.col("sale_date") > end)),
    }


def check_domain(data: SalesData, quarantine: str | None = None) -> DataFrame:
    """Violation count per domain rule; optionally writes offenders per source."""
    frames = []
    for (table, rule), rows in domain_offenders(data).items():
        if quarantine:
            rows.write.mode("overwrite").parquet(f"{quarantine}/{table}_{rule}")
        frames.append(rows.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                      .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                              "violations"))
    return _union_all(frames).orderBy("table_name", "rule")


def quality_report(data: SalesData) -> DataFrame:
    """One row per rule with its number of violations."""
    def count_rows(df: DataFrame, rule: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")) \
            .select(F.lit(rule).alias("rule"), "violations")

    def sum_col(df: DataFrame, col: str, rule: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("violations")) \
            .select(F.lit(rule).alias("rule"), "violations")

    parts = [
        count_rows(loyalty_violations(data), "card"),
        sum_col(check_not_null(data), "null_count", "not_null"),
        count_rows(check_pk_lines(data), "pk"),
        count_rows(check_unique_pair(data), "unique_pair"),
        count_rows(check_orphans(data), "orphans"),
        count_rows(check_length(data), "length"),
        sum_col(check_domain(data), "violations", "domain"),
    ]
    return _union_all(parts)


# --- DuckDB statements of what the checks compute (test oracles) -------------

CHECK_LOYALTY_RECEIPTS_SQL = """
SELECT r.receipt_id, r.customer_id, r.store_id FROM receipts r
WHERE r.customer_id IN (SELECT customer_id FROM shoppers WHERE has_card = false)"""

ACCEPT_RECEIPT_BATCH_SQL = f"""
SELECT count(*) = 0 AS accepted, count(*)::BIGINT AS violations
FROM ({CHECK_LOYALTY_RECEIPTS_SQL})"""

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM {t}"
    for t, cols in MANDATORY.items() for c in cols)

CHECK_PK_LINES_SQL = """
WITH raw_lines AS (
  SELECT 'retail' AS channel, receipt_id AS doc_id, product_id, quantity, loaded_at
  FROM store_lines
  UNION ALL SELECT 'online', order_id, product_id, quantity, loaded_at FROM web_lines)
SELECT channel, doc_id, product_id, count(*)::BIGINT AS rows,
       count(DISTINCT (quantity, loaded_at))::BIGINT AS versions
FROM raw_lines GROUP BY ALL HAVING count(*) >= 2"""

CHECK_PK_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {key} AS id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions "
    f"FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL) WHERE {key} IS NOT NULL GROUP BY {key} HAVING sum(n) > 1"
    for name, key in SINGLE_KEYS.items())

CHECK_UNIQUE_PAIR_SQL = """
SELECT category_name, gender, count(*)::BIGINT AS rows FROM categories
GROUP BY ALL HAVING count(*) > 1"""

CHECK_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS fk, {col} AS missing_id, count(*)::BIGINT AS rows "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN "
    f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) GROUP BY {col}"
    for child, col, parent, key in FOREIGN_KEYS)

CHECK_LENGTH_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {ROW_ID[t]} AS row_id, "
    f"length({c})::INTEGER AS length FROM {t} WHERE length({c}) > {n}"
    for t, limits in MAX_LENGTH.items() for c, n in limits.items())

CHECK_DOMAIN_SQL = """
SELECT 'categories' AS table_name, 'gender' AS rule,
       count(*) FILTER (WHERE gender NOT IN ('uomo', 'donna', 'unisex'))::BIGINT AS violations
FROM categories
UNION ALL SELECT 'products', 'price', count(*) FILTER (WHERE base_price <= 0) FROM products
UNION ALL SELECT 'store_lines', 'quantity', count(*) FILTER (WHERE quantity <= 0)
FROM store_lines
UNION ALL SELECT 'web_lines', 'quantity', count(*) FILTER (WHERE quantity <= 0) FROM web_lines
UNION ALL SELECT 'receipts', 'date', count(*) FILTER (WHERE sale_date < DATE '2025-01-01'
                                                     OR sale_date > DATE '2025-09-30')
FROM receipts
UNION ALL SELECT 'web_orders', 'date', count(*) FILTER (WHERE sale_date < DATE '2025-01-01'
                                                       OR sale_date > DATE '2025-09-30')
FROM web_orders"""

QUALITY_REPORT_SQL = f"""
SELECT 'card' AS rule, (SELECT count(*) FROM ({CHECK_LOYALTY_RECEIPTS_SQL}))::BIGINT
  AS violations
UNION ALL SELECT 'not_null', (SELECT sum(null_count) FROM ({CHECK_NOT_NULL_SQL}))::BIGINT
UNION ALL SELECT 'pk', (SELECT count(*) FROM ({CHECK_PK_LINES_SQL}))::BIGINT
UNION ALL SELECT 'unique_pair', (SELECT count(*) FROM ({CHECK_UNIQUE_PAIR_SQL}))::BIGINT
UNION ALL SELECT 'orphans', (SELECT count(*) FROM ({CHECK_ORPHANS_SQL}))::BIGINT
UNION ALL SELECT 'length', (SELECT count(*) FROM ({CHECK_LENGTH_SQL}))::BIGINT
UNION ALL SELECT 'domain', (SELECT sum(violations) FROM ({CHECK_DOMAIN_SQL}))::BIGINT"""
