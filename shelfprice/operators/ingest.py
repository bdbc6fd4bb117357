"""Ingest: nested bilingual snapshot records to flat item and raw price rows.

A record's `prices` and `offers` arrays are merged by store code inside the row
with higher-order array functions: a full outer merge that needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import parse_price
from ..settings import NO_PROMOTION
from ..sources.tables import ITEM_COLUMNS

# Snapshot struct -> catalog column prefix.
ITEM_FIELDS = [("cat1Name", "department"), ("cat2Name", "category"), ("cat3Name", "subcategory"),
               ("brand", "brand"), ("name", "name")]


def planned_records(snapshots: DataFrame, plan: DataFrame) -> DataFrame:
    """Snapshot records of the plan's load versions, tagged with their effective dates.

    The plan has at most one row per day of the window, so broadcasting it is bounded.
    """
    loads = plan.where(F.col("action") == "load").select("version", "effective_date")
    return snapshots.join(F.broadcast(loads), "version", "inner")


def _last_entry(arr, code):
    return F.try_element_at(F.filter(arr, lambda x: x["supermarketCode"] == code), F.lit(-1))


def raw_price_rows(records: DataFrame) -> DataFrame:
    """One row per record and store code found in either array; the last entry per store wins."""
    base = records.select(
        F.upper(F.col("code")).alias("sku"),
        "effective_date",
        F.coalesce(F.col("prices"), F.array().cast(records.schema["prices"].dataType)).alias("prices"),
        F.coalesce(F.col("offers"), F.array().cast(records.schema["offers"].dataType)).alias("offers"),
    )
    codes = F.array_distinct(
        F.filter(
            F.concat(
                F.transform("prices", lambda x: x["supermarketCode"]),
                F.transform("offers", lambda x: x["supermarketCode"]),
            ),
            lambda c: c.isNotNull(),
        )
    )
    exploded = base.select("sku", "effective_date", "prices", "offers",
                           F.explode(codes).alias("supermarket"))
    store = F.col("supermarket")
    offer = _last_entry(F.col("offers"), store)
    return exploded.select(
        "sku", "effective_date", "supermarket",
        _last_entry(F.col("prices"), store)["price"].alias("price"),
        offer["en"].alias("promotion_en"),
        offer["zh-Hant"].alias("promotion_zh"),
    )


def clean_prices(raw: DataFrame) -> DataFrame:
    """Parse shelf price text and default missing promotion text; one row per input row."""
    return raw.select(
        "sku", "effective_date", "supermarket",
        F.coalesce(F.col("promotion_en"), F.lit(NO_PROMOTION)).alias("promotion_en"),
        F.coalesce(F.col("promotion_zh"), F.lit(NO_PROMOTION)).alias("promotion_zh"),
        parse_price(F.col("price")).alias("original_price"),
    )


def flatten_items(records: DataFrame) -> DataFrame:
    """Catalog columns of each record, text kept as is; a null struct gives nulls."""
    cols = [F.upper(F.col("code")).alias("sku"), F.col("effective_date")]
    for field, prefix in ITEM_FIELDS:
        cols.append(F.col(field)["en"].alias(f"{prefix}_en"))
        cols.append(F.col(field)["zh-Hant"].alias(f"{prefix}_zh"))
    return records.select(*cols)


def snapshot_items(records: DataFrame) -> DataFrame:
    """One catalog row per SKU from its newest snapshot (partial aggregate, no sort of groups)."""
    flat = flatten_items(records)
    text = [c for c in ITEM_COLUMNS if c != "sku"]
    best = flat.groupBy("sku").agg(F.max(F.struct("effective_date", *text)).alias("b"))
    return best.select("sku", *[F.col(f"b.{c}").alias(c) for c in text])


def new_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog rows whose SKU is not stored yet; stored items are never updated.

    A record without a product code cannot become a catalog row and is left out.
    """
    return items.where(F.col("sku").isNotNull()).join(products.select("sku"), "sku", "left_anti")


def catalog_append(products: DataFrame, new: DataFrame, created_at) -> DataFrame:
    """The stored catalog unchanged plus the new items, stamped with the load time."""
    old = products.select(*ITEM_COLUMNS, "created_at")
    added = new.select(*ITEM_COLUMNS).withColumn("created_at", F.lit(created_at).cast("timestamp"))
    return old.unionByName(added)
