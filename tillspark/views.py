"""Register the sales model and its reports as temporary views for SQL users.

After ``register_views(spark, folder)``, ``spark.sql("SELECT * FROM
units_by_category")`` works for every dashboard report, and ``priced_lines``
(current lines with prices and header attributes) and ``sale_lines_current``
(the same without prices) can be queried directly.  Views are lazy: nothing
runs until a query reads them, and Catalyst optimises each SQL query together
with the view it reads.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .plans.context import Sales
from .plans.export import DASHBOARD_REPORTS
from .sources.schemas import SCHEMAS
from .sources.tables import SalesData


def register_views(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Create or replace temp views for the raw tables, the priced lines and the
    dashboard reports; returns the view names."""
    sales = Sales(SalesData(spark, folder))
    names = []
    for table in SCHEMAS:
        sales.data.table(table).createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    sales.priced.createOrReplaceTempView(prefix + "priced_lines")
    sales.current.createOrReplaceTempView(prefix + "sale_lines_current")
    names += [prefix + "priced_lines", prefix + "sale_lines_current"]
    for report, build in DASHBOARD_REPORTS.items():
        build(sales).createOrReplaceTempView(prefix + report)
        names.append(prefix + report)
    return names
