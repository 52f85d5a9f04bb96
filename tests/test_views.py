"""SQL access through temporary views gives the same rows as the DataFrame jobs."""

from __future__ import annotations

from tillspark.plans import reports as R
from tillspark.plans.context import Sales
from tillspark.sources.tables import SalesData
from tillspark.views import register_views


def test_report_views_answer_sql(spark, sf0001):
    names = register_views(spark, sf0001, prefix="t_")
    assert "t_units_by_category" in names and "t_priced_lines" in names
    got = sorted(map(tuple, spark.sql(
        "SELECT merchandise, units, discounted_units FROM t_units_by_category").collect()))
    want = sorted(map(tuple, R.units_by_category(Sales(SalesData(spark, sf0001))).collect()))
    assert got == want
    total = spark.sql("SELECT sum(quantity) AS q FROM t_priced_lines").first().q
    assert total == sum(r[1] for r in spark.sql(
        "SELECT province_id, units FROM t_units_by_province").collect())
