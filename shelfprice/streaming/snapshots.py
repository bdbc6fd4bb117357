"""Snapshot files loaded as they land, once each.

Landed records are first appended to a staging table partitioned by version
and batch (a micro-batch overwrites only its own part, so a replayed batch is
harmless, and a version can come in several files). A version file can land before the archive lists it or before the
run that expects it, and the file source never offers a file twice; staging
keeps the records until a run plans them. After staging, the daily load runs
for the day after the newest landing, on the store root kept across batches:
it slides the 90-day history and rebuilds deals, or logs an omission. A date whose
version goes on in a later file is loaded again from all files of the version. A batch that
was stopped goes on where it was, and one that was completed is not loaded again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..settings import DEFAULT, Params
from ..sources import store
from . import adaptively


def apply_batch(batch: DataFrame, batch_id: int, base: str, root: str, params: Params) -> None:
    from ..plans.loading import run_daily_load

    spark = batch.sparkSession
    staged = store.path(root, "landed")
    if batch.isEmpty():
        return
    # A version may come in several files, so each batch has its own part of it.
    (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("version", "batch").parquet(staged))
    landed = spark.read.parquet(staged)
    versions = landed.groupBy("version").agg(  # a few rows per day
        F.count_distinct("batch").alias("parts"), F.max("batch").alias("batch"),
        F.max(utc_date(F.col("landed_at"))).alias("newest")).collect()
    newest = max((v.newest for v in versions if v.newest), default=None)
    if newest is None:
        return
    grown = [v.version for v in versions if v.parts > 1 and v.batch == batch_id]
    run_daily_load(spark, base, newest + timedelta(days=1), root=root, params=params,
                   snapshots=landed.drop("batch"), grown=grown, request=f"batch {batch_id}")


def run_snapshot_stream(spark: SparkSession, landing: str, base: str, root: str, schema,
                        files_per_batch: int = 1, params: Params = DEFAULT) -> None:
    """Process every snapshot file in `landing` not processed yet, then stop.

    `base` supplies the starting tables and the archive listings; `root` holds the
    checkpoint, the staged records and the store the loads maintain.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    query = (
        stream.writeStream.foreachBatch(adaptively(
            lambda df, bid: apply_batch(df, bid, base, root, params), spark.conf.get("spark.sql.shuffle.partitions")))
        .option("checkpointLocation", store.path(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
