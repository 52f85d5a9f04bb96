"""Streaming sources: the store and web line feeds as one tagged stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lines import tag_lines
from ..sources.schemas import SCHEMAS


def line_feed(spark: SparkSession, retail_dir: str, online_dir: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Both line feeds as one stream: channel, doc_id, product_id, quantity, loaded_at.

    Files are taken oldest first; ``max_files_per_trigger`` bounds the size
    of a micro-batch.
    """
    def read(path: str, name: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    return tag_lines(read(retail_dir, "store_lines"), read(online_dir, "web_lines"))


def receipt_feed(spark: SparkSession, receipts_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Receipts as a stream, files taken oldest first."""
    reader = spark.readStream.schema(SCHEMAS["receipts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(receipts_dir)


def with_header_arrivals(lines: DataFrame, dims_dir: str) -> DataFrame:
    """The line feed, which header files wake as well.

    They add no rows; a batch starts when one lands, so lines waiting for
    their header are priced even if no further line arrives.
    """
    for name in ("receipts", "web_orders"):
        headers = lines.sparkSession.readStream.schema(SCHEMAS[name]).parquet(f"{dims_dir}/{name}.parquet")
        lines = lines.unionByName(headers.where(F.lit(False)).select(
            *[F.lit(None).cast(kind).alias(column) for column, kind in lines.dtypes]))
    return lines
