"""Cutting lineage through tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revgraph.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written table.

    Later steps read the files, so a lost executor repeats no earlier step.
    The folder stays with the session's other checkpoints.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
