"""Intermediate results in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightmart.session import workspace


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder under `spark.checkpoint.dir` and read back."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
