"""Typed access to the sales tables of one data folder.

``SalesData`` reads ``<folder>/<table>.parquet`` (a file or a folder of
parquet files) with the declared schema of each table.  DataFrames are
created lazily and cached on the object, so one job reuses one scan plan per
table and Catalyst can prune columns and push filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from .schemas import SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The files hold wall-clock times without a zone.  They are read as such and
    then cast, so dates and hours are the same in every session time zone.
    """
    declared = SCHEMAS[name]
    stored = StructType([StructField(f.name, TimestampNTZType() if f.dataType == TimestampType() else f.dataType, True)
                         for f in declared])
    raw = spark.read.schema(stored).parquet(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared])


class SalesData:
    """The ten sales tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.path(name), name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "SalesData":
        """A copy of this data set with some tables replaced by DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return SalesData(self.spark, self.folder, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
