"""Publish the nine dashboard reports as JSON record folders.

Each report is written to its own folder in the report's order: the sorted
DataFrame is range-partitioned, so part files follow each other in order.
The loyalty-card count is written as a single JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from . import reports as R
from ..session import reliable_checkpoint
from .context import Sales

# The nine dashboard reports, each in the order it is served.
DASHBOARD_REPORTS = {
    "units_by_category": R.units_by_category,
    "units_by_product": R.units_by_product,
    "units_by_region_retail": R.units_by_region_retail,
    "units_by_province_retail": R.units_by_province_retail,
    "units_by_province": R.units_by_province,
    "category_units": R.category_units,
    "revenue_by_month": R.revenue_by_month,
    "revenue_by_store": R.revenue_by_store,
    "loyalty_cards": R.loyalty_cards,
}


def write_report_json(df: DataFrame, path: str) -> DataFrame:
    """Write report rows as JSON records (overwrite, NULL fields kept) and
    return the written records read back with the report's schema."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def serve_reports_json(s: Sales, target: str) -> DataFrame:
    """Write every dashboard report to ``target/<report>``; one row per report.

    The priced lines are checkpointed once (reliably, in the shared
    checkpoint folder) and all reports are built from that copy instead of
    re-deriving prices eight times.
    """
    s = Sales(s.data, s.tiers, priced=reliable_checkpoint(s.priced))
    written = []
    for name, build in DASHBOARD_REPORTS.items():
        df = build(s)
        if name == "loyalty_cards":
            df = df.coalesce(1)
        written.append((name, write_report_json(df, f"{target.rstrip('/')}/{name}").count()))
    return s.spark.createDataFrame(written, "report string, rows bigint")


def _count_sql(name: str) -> str:
    if name == "loyalty_cards":
        return "SELECT 1"
    return f"SELECT count(*) FROM ({getattr(R, name.upper() + '_SQL')})"


# DuckDB statement of the export result: records written per report (test oracle).
SERVE_REPORTS_JSON_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, ({_count_sql(name)})::BIGINT AS rows"
    for name in DASHBOARD_REPORTS)
