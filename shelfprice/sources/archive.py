"""Readers of the price archive's own file formats, for landed downloads.

A version listing is a JSON object with a `timestamps` list; a daily snapshot is
one JSON array of product records per file, named `<version>.json`. Schemas are
declared, so a file without offers, or an empty day, keeps its columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

BILINGUAL = StructType([StructField("en", StringType()), StructField("zh-Hant", StringType())])
SNAPSHOT_RECORD = StructType([
    StructField("code", StringType()),
    StructField("brand", BILINGUAL),
    StructField("name", BILINGUAL),
    StructField("cat1Name", BILINGUAL),
    StructField("cat2Name", BILINGUAL),
    StructField("cat3Name", BILINGUAL),
    StructField("prices", ArrayType(StructType([
        StructField("supermarketCode", StringType()), StructField("price", StringType())]))),
    StructField("offers", ArrayType(StructType([
        StructField("supermarketCode", StringType()), StructField("en", StringType()),
        StructField("zh-Hant", StringType())]))),
])
MANIFEST = StructType([StructField("timestamps", ArrayType(StringType()))])


def read_manifests(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Listings from manifest files: listing_id (file order), fetched_at and timestamps.

    A file's name may tell when it was fetched, as in `listing-20250621T093000.json` (UTC); else its own time counts.
    A manifest without the `timestamps` key reads as an empty list. Codes that are
    JSON numbers are read as text.
    """
    df = spark.read.schema(MANIFEST).option("multiLine", True).json(paths).select(
        "timestamps", F.col("_metadata.file_path").alias("_path"),
        F.coalesce(
            F.try_to_timestamp(F.concat(F.regexp_extract("_metadata.file_name", r"(\d{8}T\d{6})", 1), F.lit("Z")), F.lit("yyyyMMdd'T'HHmmssX")),
            "_metadata.file_modification_time").alias("fetched_at"))
    return df.select(
        F.dense_rank().over(Window.orderBy("fetched_at", "_path")).cast("long").alias("listing_id"),
        "fetched_at",
        F.coalesce("timestamps", F.array().cast("array<string>")).alias("timestamps"),
    )


def read_snapshots(spark: SparkSession, folder: str, versions: list[str] | None = None) -> DataFrame:
    """Product records of `<folder>/<version>.json` files, with version and landed_at.

    Only the named versions' files are opened when `versions` is given, and a missing one is
    an error. A file is
    one JSON array, which is not splittable; callers repartition large files.
    """
    if versions is not None:
        paths = [os.path.join(folder, f"{v}.json") for v in versions]
        if not paths:
            return spark.createDataFrame([], SNAPSHOT_RECORD).select(
                F.lit(None).cast("string").alias("version"), F.lit(None).cast("timestamp").alias("landed_at"),
                *SNAPSHOT_RECORD.fieldNames())
    else:
        paths = [folder]
    df = spark.read.schema(SNAPSHOT_RECORD).option("multiLine", True).json(paths)
    name = F.element_at(F.split(F.col("_metadata.file_name"), r"\.json$"), 1)
    return df.select(
        name.alias("version"), F.col("_metadata.file_modification_time").alias("landed_at"),
        *SNAPSHOT_RECORD.fieldNames(),
    )
