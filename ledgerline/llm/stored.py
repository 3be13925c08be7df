"""Intermediate results kept as tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new table in the shared folder and read them back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
