"""Condense the daily price history into periods of unchanged price and promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFER = ["sku", "supermarket", "promotion_en", "promotion_zh", "original_price", "unit_price"]


def price_periods(prices: DataFrame) -> DataFrame:
    """Per offer, a row for each longest run of successive stored dates that have it.

    Days that the history lacks altogether do not end a period; a stored date without the offer does. So the
    periods, spread over the stored dates, give back the distinct price rows. Rows without a valid date are
    left out, repeated rows change nothing, and nulls in an offer are equal.
    """
    dated = prices.where(F.col("effective_date").isNotNull())
    # One row per stored day: small enough to number in one task and to send to all.
    days = dated.select("effective_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("effective_date")))
    sold = dated.select(*OFFER, "effective_date").distinct().join(F.broadcast(days), "effective_date")
    # Within a run, the number of the day and of the row grow alike.
    run = F.col("day") - F.row_number().over(Window.partitionBy(*OFFER).orderBy("day"))
    return sold.withColumn("run", run).groupBy(*OFFER, "run").agg(
        F.min("effective_date").alias("first_date"), F.max("effective_date").alias("last_date"),
        F.count("*").cast("int").alias("days")).drop("run")
