"""What one task holds stays the same when the tables grow."""

from __future__ import annotations

import re

from tests.builders import dataset, ts
from tests.test_plans import plan_text
from tillspark import jobs
from tillspark.llm import personal_data, staging
from tillspark.operators import lines
from tillspark.plans import assortment, erasure, repurchase
from tillspark.plans.context import Sales
from tillspark.sources.tables import SalesData


def test_more_lines_mean_more_tasks(spark, monkeypatch):
    data = dataset(spark, store_lines=[(n, 1, 1, ts(0)) for n in range(100)] + [(1, 1, 2, ts(1))])
    raw = lines.tag_lines(data.store_lines, data.web_lines)
    expected = sorted(lines.current_lines(raw).collect())
    monkeypatch.setattr(lines, "TASK_ROWS", 5)
    current = lines.current_lines(raw)
    assert current.rdd.getNumPartitions() == 21
    assert sorted(current.collect()) == expected and len(expected) == 100


def test_purchase_dates_need_no_shoppers_and_no_sort_of_lines(spark, sf0001):
    for job in (jobs.repeat_purchase_rate, jobs.distinct_customers_by_month):
        text = plan_text(job(spark, sf0001))
        assert "shoppers.parquet" not in text and "Window" not in text, job.__name__


def test_card_holders_are_looked_up_after_adding_up(spark, sf0001):
    assert re.search(r"Keys \[2\]: \[store_id#\d+L, customer_id#\d+L\]", plan_text(jobs.store_card_share(spark, sf0001)))


def test_common_products_are_dropped_many_at_a_time():
    assert len(assortment._next_candidates({p: 10**6 for p in range(100)}, 5_000)) == 50


def test_rare_sequences_are_not_stored(spark, monkeypatch):
    stored, keep = [], repurchase.reliable_checkpoint
    monkeypatch.setattr(repurchase, "reliable_checkpoint", lambda df: stored.append(keep(df)) or stored[-1])
    tables = {"receipts": [(10 * c + d, ts(d).date(), False, c, 1, ts(d)) for c in range(1, 5) for d in range(3)],
              "store_lines": [(10 * c + d, d if d < 2 else c, 1, ts(d)) for c in range(1, 5) for d in range(3)]}
    tables["store_lines"] = [(r, 100 + p, q, t) for r, p, q, t in tables["store_lines"]]
    repurchase.purchase_sequences(Sales(dataset(spark, **tables)), least_share=0.5).collect()
    followed = {tuple(r["items"]) for df in stored if "complete" in df.columns for r in df.select("items").collect()}
    assert (100, 101) in followed and not any(p > 101 for items in followed for p in items[1:])


def test_only_words_near_entities_are_shuffled(spark, monkeypatch):
    plans, keep = {}, staging.stored
    monkeypatch.setattr(staging, "stored", lambda df, name: plans.update({name: plan_text(df)}) or keep(df, name))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:  # the address and the name are made up for the test
        docs = spark.createDataFrame([(1, "Write to Annabella at anna@example.com today")], "doc_id long, text string")
        found = personal_data.find_personal_data(docs).first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(found["entities"]) == 1
    assert re.search(r"BroadcastHashJoin LeftSemi", plans["disclosing"])


def test_estimated_buyers_need_no_shoppers_and_no_sort_of_lines(spark, sf0001):
    text = plan_text(jobs.approx_distinct_customers_by_month(spark, sf0001))
    assert "shoppers.parquet" not in text and "Window" not in text


def test_estimated_buyers_gather_no_distinct_headers(spark, sf0001):
    text = plan_text(jobs.approx_distinct_customers_by_month(spark, sf0001))
    assert "LeftSemi" in text and not re.search(r"Keys \[[2-4]\]: \[channel#\d+, doc_id#\d+L[^\]]*\]\nFunctions", text)


def test_inactive_customers_are_found_without_a_sort_of_lines(spark, sf0001):
    assert "Window" not in plan_text(erasure.without_details(Sales(SalesData(spark, sf0001)), "2025-04-01"))
