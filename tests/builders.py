"""Small made-up table sets written as Parquet, in the layout the jobs read."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

SNAPSHOT_SCHEMA = (
    "version string, landed_at timestamp, code string, "
    "brand struct<en:string,`zh-Hant`:string>, name struct<en:string,`zh-Hant`:string>, "
    "cat1Name struct<en:string,`zh-Hant`:string>, cat2Name struct<en:string,`zh-Hant`:string>, "
    "cat3Name struct<en:string,`zh-Hant`:string>, "
    "prices array<struct<supermarketCode:string,price:string>>, "
    "offers array<struct<supermarketCode:string,en:string,`zh-Hant`:string>>"
)
HISTORY_SCHEMA = ("sku string, effective_date string, supermarket string, promotion_en string, "
                  "promotion_zh string, original_price decimal(18,4), unit_price decimal(18,4), "
                  "created_at timestamp")
PRODUCT_SCHEMA = ("sku string, department_en string, department_zh string, category_en string, "
                  "category_zh string, subcategory_en string, subcategory_zh string, brand_en string, "
                  "brand_zh string, name_en string, name_zh string, created_at timestamp")
MESSAGE_SCHEMA = ("update_id bigint, received_at timestamp, message struct<date:timestamp,text:string,"
                  "`from`:struct<id:bigint,first_name:string,language_code:string>>")


def version_of(effective: date) -> str:
    return (effective + timedelta(days=1)).strftime("%Y%m%d") + "-0930"


def text(en):
    return {"en": en, "zh-Hant": "中" + en}


def record(version, code, prices, offers=None):
    return (version, datetime(2025, 6, 1), code, text("Brand"), text("Name " + code), text("Dept"),
            text("Cat"), text("Sub"), prices, offers)


def write(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(base, f"{name}.parquet"))


def price_table_set(spark, base, listed, stored, fetched=datetime(2025, 6, 22, 2, 0)):
    """Listing of the given effective dates; history rows on the stored dates; one SKU."""
    versions = [version_of(d) for d in listed]
    write(spark, base, "version_listings", [(1, fetched, versions)],
          "listing_id bigint, fetched_at timestamp, timestamps array<string>")
    snaps = [record(v, "p01", [{"supermarketCode": "WELLCOME", "price": "$10.00"}]) for v in versions]
    write(spark, base, "snapshots", snaps, SNAPSHOT_SCHEMA)
    hist = [("P01", d.strftime("%Y%m%d"), "WELLCOME", "No Promotion", "No Promotion", Decimal(9),
             Decimal(9), datetime(2025, 1, 1)) for d in stored]
    write(spark, base, "price_history", hist, HISTORY_SCHEMA)
    write(spark, base, "products", [("P01",) + ("x",) * 10 + (datetime(2025, 1, 1),)], PRODUCT_SCHEMA)
    write(spark, base, "supermarkets", [("WELLCOME", 1.0, datetime(2025, 1, 1))],
          "supermarket string, preference double, created_at timestamp")
    write(spark, base, "omission_log", [], "omission_date string, created_at timestamp")
