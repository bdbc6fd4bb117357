"""Table writes: appends, date-partitioned history, whole-table replaces and new versions.

A table that a job also reads is never overwritten in place: the job writes a
new version folder and the caller moves its pointer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None,
                  max_records: int | None = None) -> None:
    w = df.write.mode(mode)
    if max_records:
        w = w.option("maxRecordsPerFile", max_records)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stage(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write `df` and read it back: later steps and retries see exactly the staged rows."""
    write_parquet(df, path, partition_by=partition_by)
    reader = df.sparkSession.read
    if not partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def version_path(root: str, table: str, version: int) -> str:
    return os.path.join(root, table, f"v{version:06d}")
