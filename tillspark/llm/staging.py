"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillspark.session import shared_dir


def new_path(spark, name: str) -> str:
    """An unused path below the shared folder (Spark creates it when writing)."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Later steps start from the files, so a lost executor costs only its own
    tasks and nothing upstream runs twice.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
