"""Materializing intermediate results in the shared checkpoint folder.

A staged copy cuts the lineage of an expensive step (JSON parsing, a global
rank) so later stages, retries and lost executors re-read it instead of
recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wxspark.session import checkpoint_root, scratch_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` now, keep its rows in the checkpoint folder, and forget how they were made."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
