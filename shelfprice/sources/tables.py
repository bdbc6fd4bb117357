"""Stored tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd
from ..functions.money import PRICE

PRICE_COLUMNS = ["sku", "effective_date", "supermarket", "promotion_en", "promotion_zh",
                 "original_price", "unit_price"]
ITEM_COLUMNS = ["sku", "department_en", "department_zh", "category_en", "category_zh",
                "subcategory_en", "subcategory_zh", "brand_en", "brand_zh", "name_en", "name_zh"]


def table_path(base: str, name: str) -> str:
    """Where table `name` is in `base`: a `<name>.parquet` file or folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def typed_prices(history: DataFrame) -> DataFrame:
    """Stored price rows with a DATE effective_date and decimal prices; repeats kept."""
    return history.select(
        F.col("sku").cast("string"),
        parse_ymd(F.col("effective_date").cast("string")).alias("effective_date"),
        F.col("supermarket").cast("string"),
        F.col("promotion_en").cast("string"),
        F.col("promotion_zh").cast("string"),
        F.col("original_price").cast(PRICE),
        F.col("unit_price").cast(PRICE),
    )


def read_prices(spark: SparkSession, base: str) -> DataFrame:
    return typed_prices(read_table(spark, base, "price_history"))
