"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridelake.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    computing it again.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
