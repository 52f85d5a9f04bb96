"""Report shaping expressions used by the dashboard reports.

Percent of total with exact half-up rounding, calendar position of a month
name (English or Italian), whole-euro labels with dot thousands separators
and the 'province - address' store label.  All are built-in column
expressions.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names accepted by the calendar sort, January first: English, then Italian.
ENGLISH_MONTHS = ["january", "february", "march", "april", "may", "june", "july",
                  "august", "september", "october", "november", "december"]
ITALIAN_MONTHS = ["gennaio", "febbraio", "marzo", "aprile", "maggio", "giugno", "luglio",
                  "agosto", "settembre", "ottobre", "novembre", "dicembre"]
UNKNOWN_MONTH = 99


def month_index(name: Column) -> Column:
    """0 for January .. 11 for December, 99 for NULL or unknown text.

    Surrounding white space and letter case are ignored.
    """
    pairs = [(n, i) for i, n in enumerate(ENGLISH_MONTHS)] + \
            [(n, i) for i, n in enumerate(ITALIAN_MONTHS)]
    lookup = F.create_map(*chain.from_iterable((F.lit(n), F.lit(i)) for n, i in pairs))
    cleaned = F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
    return F.coalesce(lookup[cleaned], F.lit(UNKNOWN_MONTH)).cast("int")


def share_pct(part: str, total: str) -> Column:
    """part * 100 / total to one decimal, exact halves up; 0.0 when total is 0.

    ``part`` and ``total`` name non-negative integral columns.  Integer
    arithmetic, tenths = (2000 * part + total) div (2 * total), avoids any
    binary or decimal-scale rounding.
    """
    tenths = F.expr(f"CASE WHEN {total} = 0 THEN 0 "
                    f"ELSE (2000 * CAST({part} AS BIGINT) + {total}) div (2 * {total}) END")
    return (tenths.cast("decimal(20,0)") / F.lit(10)).cast("decimal(4,1)")


def ratio_tenths(num: str, den: str, factor: int = 1000) -> Column:
    """round(num * factor / den) with halves away from zero, as BIGINT.

    ``num`` and ``den`` name exact numeric columns (integers or decimals of
    one scale); NULL when ``den`` is 0 or NULL.  Computed with decimal
    integer division, so it is exact and does not overflow on large sums.
    """
    n = f"CAST({num} AS DECIMAL(38,2))"
    d = f"CAST({den} AS DECIMAL(38,2))"
    return F.expr(
        f"CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL ELSE "
        f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -1 ELSE 1 END) * "
        f"((abs({n}) * {2 * factor} + abs({d})) div (abs({d}) * 2)) END")


def euro_text(amount: Column) -> Column:
    """'1.234.567 €': whole euros (halves away from zero), dot thousands, NULL as 0."""
    whole = F.round(F.coalesce(amount, F.lit(0)).cast("decimal(38,2)"), 0).cast("decimal(38,0)")
    grouped = F.translate(F.format_number(whole, 0), ",", ".")
    return F.concat(grouped, F.lit(" €"))


def store_label(province_name: Column, address: Column) -> Column:
    """'province - address'; NULL when either part is NULL."""
    return F.concat(province_name, F.lit(" - "), address)
