"""Compare the stored price history with what the archive has published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import ingest, planning

KEY = ["effective_date", "sku", "supermarket"]


def published_versions(listings: DataFrame) -> DataFrame:
    """(effective_date, version) of the newest listing: per date the valid entry listed last."""
    newest = listings.agg(F.max(F.struct("fetched_at", "listing_id", "timestamps")).alias("l")).select("l.*")
    return planning.dedupe_versions(planning.listing_versions(newest).where(F.col("effective_date").isNotNull()))


def history_audit(prices: DataFrame, listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per date, SKU and store whose stored price is not the archive's.

    finding is 'missing' (only in the archive), 'extra' (only stored) or 'changed' (no shelf price in common; a
    null one equals nothing). Stored dates that the archive no longer lists are not judged, and rows without
    a SKU or store are ignored. Repeated rows are merged before any shuffle, so they change nothing.
    """
    # At most one row per stored day.
    dates = F.broadcast(published_versions(listings).join(planning.loaded_dates(prices), "effective_date", "left_semi"))
    archived = ingest.clean_prices(ingest.raw_price_rows(snapshots.join(dates, "version")))
    stored = prices.join(dates, "effective_date", "left_semi")
    rows = archived.select(*KEY, "original_price", F.lit(True).alias("archived"), F.lit(False).alias("stored")).unionByName(
        stored.select(*KEY, "original_price", F.lit(False).alias("archived"), F.lit(True).alias("stored")))
    known = rows.where(F.col("sku").isNotNull() & F.col("supermarket").isNotNull())
    by_price = known.groupBy(*KEY, "original_price").agg(F.bool_or("archived").alias("archived"), F.bool_or("stored").alias("stored"))
    agreed = F.col("archived") & F.col("stored") & F.col("original_price").isNotNull()
    compared = by_price.groupBy(*KEY).agg(
        F.bool_or("archived").alias("archived"), F.bool_or("stored").alias("stored"), F.bool_or(agreed).alias("agreed"))
    finding = F.when(~F.col("stored"), "missing").when(~F.col("archived"), "extra").when(~F.col("agreed"), "changed")
    return compared.select(*KEY, finding.alias("finding")).where(F.col("finding").isNotNull())
