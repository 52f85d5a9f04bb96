"""Shared building blocks of the sales reports.

``Sales`` wraps one data set and exposes the priced current lines with their
header attributes, plus the joins most reports need (product category, sale
location).  Every member is a lazy DataFrame, so a report only pays for the
joins it uses; dimension tables are small and Spark broadcasts them when its
size estimate allows, falling back to sort-merge joins otherwise.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.pricing import DEFAULT_TIERS, DiscountTiers
from ..operators.lines import RETAIL, by_header, current_lines, tag_lines
from ..sources.tables import SalesData
from .pricing import current_lines_detail, priced_lines_detail, priced_store_lines


class Sales:
    """Priced current lines of one data set and the joins reports reuse."""

    def __init__(self, data: SalesData, tiers: DiscountTiers = DEFAULT_TIERS,
                 priced: DataFrame | None = None):
        self.data = data
        self.spark = data.spark
        self.tiers = tiers
        self._priced = priced

    @cached_property
    def priced(self) -> DataFrame:
        """Current lines, priced, with header attributes (see ``price_lines``)."""
        if self._priced is not None:
            return self._priced
        return priced_lines_detail(self.data, self.tiers)

    @cached_property
    def store_priced(self) -> DataFrame:
        """Priced store lines only (no web orders or shoppers read)."""
        if self._priced is not None:
            return self._priced.filter(F.col("channel") == RETAIL)
        return priced_store_lines(self.data, self.tiers)

    @cached_property
    def current(self) -> DataFrame:
        """Current lines with header attributes but no price (cheaper than ``priced``)."""
        if self._priced is not None:
            return self._priced
        return current_lines_detail(self.data)

    @cached_property
    def lines(self) -> DataFrame:
        """Current lines alone: no header, shopper or price is looked up."""
        if self._priced is not None:
            return self._priced
        return current_lines(tag_lines(self.data.store_lines, self.data.web_lines))

    @cached_property
    def valid_rows(self) -> DataFrame:
        """Line rows with a positive quantity, re-sent and corrected ones included, dealt out by header.

        They name the same headers and products as ``lines``, without a sort.
        """
        return by_header(tag_lines(self.data.store_lines, self.data.web_lines)).filter(F.col("quantity") > 0)

    def _categorised(self, lines: DataFrame) -> DataFrame:
        """Lines whose product and the product's category exist, with the category."""
        products = self.data.products.select(F.col("product_id").alias("_pid"),
                                             F.col("category_id").alias("_cat"))
        cats = self.data.categories.select(F.col("category_id").alias("_cat2"),
                                           "category_name", "gender", "merchandise")
        x = lines.join(products, lines["product_id"] == products["_pid"], "inner")
        x = x.join(cats, x["_cat"] == cats["_cat2"], "inner")
        return x.drop("_pid", "_cat2").withColumnRenamed("_cat", "category_id")

    @cached_property
    def with_category(self) -> DataFrame:
        """Priced lines whose product and category exist, with the category."""
        return self._categorised(self.priced)

    @cached_property
    def lines_with_category(self) -> DataFrame:
        """Current lines whose product and category exist, with the category, no header."""
        return self._categorised(self.lines)

    @cached_property
    def current_with_category(self) -> DataFrame:
        """Unpriced current lines whose product and category exist, with the category."""
        return self._categorised(self.current)

    def _locate(self, lines: DataFrame) -> DataFrame:
        stores = self.data.stores.select(F.col("store_id").alias("_sid"),
                                         F.col("province_id").alias("store_province_id"),
                                         F.col("address").alias("store_address"))
        x = lines.join(stores, lines["store_id"] == stores["_sid"], "left").drop("_sid")
        prov_key = F.when(F.col("channel") == RETAIL, F.col("store_province_id")) \
            .otherwise(F.col("customer_province_id"))
        x = x.withColumn("_loc", prov_key)
        prov = self.data.provinces.select(F.col("province_id").alias("loc_province_id"),
                                          F.col("province_name").alias("loc_province_name"),
                                          F.col("region_name").alias("loc_region_name"))
        return x.join(prov, x["_loc"] == prov["loc_province_id"], "left").drop("_loc")

    @cached_property
    def located(self) -> DataFrame:
        """Lines with the sale's province: the store's for retail, the shopper's online.

        Adds loc_province_id, loc_province_name, loc_region_name (all NULL when
        a link of the chain is missing), store_province_id and store_address.
        """
        return self._locate(self.priced)

    @cached_property
    def current_located(self) -> DataFrame:
        """Unpriced current lines with the sale's province (see ``located``)."""
        return self._locate(self.current)

    @cached_property
    def retail_located(self) -> DataFrame:
        """Store lines whose receipt, store and store province all exist."""
        return self._locate(self.store_priced).filter(F.col("loc_province_id").isNotNull())
