"""Promo and loyalty discount rules as Spark column expressions.

A sale line gets:
  * 30% when its header used a promo code;
  * otherwise, for a loyal buyer, 20% when 50 <= list price < 100 and 10% when
    the list price is 100 or more (half-open bounds);
  * no discount (NULL, which is not 0%) in every other case.

Loyalty differs by channel: a store receipt is loyal when it names a
registered customer (only card holders may be named on a receipt); a web
order is loyal when its shopper holds a card.  The discounted unit price is
``price * (100 - discount) / 100`` rounded to cents, halves away from zero.
Everything stays JVM-side in whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import MONEY


@dataclass(frozen=True)
class DiscountTiers:
    """Rule parameters; the defaults are the sales model's tiers."""

    promo_pct: int = 30
    mid_floor: str = "50.00"
    high_floor: str = "100.00"
    mid_pct: int = 20
    high_pct: int = 10


DEFAULT_TIERS = DiscountTiers()


def discount_pct(promo: Column, loyal: Column, price: Column, eligible: Column,
                 tiers: DiscountTiers = DEFAULT_TIERS) -> Column:
    """Discount percent (INT) or NULL.

    ``eligible`` says the line can be discounted at all: its product is known
    and its header (and, for web orders, the shopper) was found.  ``promo``
    and ``loyal`` that are NULL never give a discount.
    """
    mid = F.lit(tiers.mid_floor).cast(MONEY)
    high = F.lit(tiers.high_floor).cast(MONEY)
    no_promo = promo == F.lit(False)
    return (F.when(eligible & (promo == F.lit(True)), F.lit(tiers.promo_pct))
            .when(eligible & no_promo & (loyal == F.lit(True)) & (price >= mid) & (price < high),
                  F.lit(tiers.mid_pct))
            .when(eligible & no_promo & (loyal == F.lit(True)) & (price >= high),
                  F.lit(tiers.high_pct))
            .cast("int"))


def unit_price(price: Column, pct: Column) -> Column:
    """Discounted unit price, DECIMAL(10,2), rounded half away from zero.

    ``price * (100 - pct) * 0.01`` is exact decimal arithmetic; ``round`` on a
    decimal rounds half up, i.e. away from zero for negative values too.
    """
    factor = (F.lit(100) - F.coalesce(pct, F.lit(0))).cast("decimal(3,0)")
    exact = price * factor * F.lit("0.01").cast("decimal(2,2)")
    return F.round(exact, 2).cast(MONEY)


def line_revenue(quantity: Column, price: Column) -> Column:
    """quantity * price as an exact decimal (NULL when the price is NULL)."""
    return quantity.cast("decimal(10,0)") * price


def money_sum(value: Column) -> Column:
    """Exact decimal sum, typed DECIMAL(38,2)."""
    return F.sum(value).cast("decimal(38,2)")
