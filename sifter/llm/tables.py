"""Intermediate tables on the shared storage of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sifter.session import new_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    Later steps read the table instead of computing ``df`` again, also after an executor is lost.
    """
    path = f"{new_root(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
