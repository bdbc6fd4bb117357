from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from shelfprice.operators import ingest as I

from .builders import SNAPSHOT_SCHEMA, record


def _records(spark, rows):
    df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    return df.withColumn("effective_date", F.lit(date(2025, 6, 20)))


def _p(code, price):
    return {"supermarketCode": code, "price": price}


def _o(code, en):
    return {"supermarketCode": code, "en": en, "zh-Hant": None if en is None else "中" + en}


def test_merge_of_prices_and_offers(spark):
    v = "20250621-0930"
    rows = [
        record(v, "p01", [_p("WELLCOME", "$19.90")], None),             # price, no offer
        record(v, "12", None, [_o("AEON", "$30 for 2")]),                # offer, no price
        record(v, "p03", [_p("JASONS", "10"), _p("JASONS", "11")], []),   # store twice: last wins
        record(v, "p04", None, None),                                    # both arrays missing
        record(v, "p05", [_p("WATSONS", "--"), _p("MANNINGS", None), _p("AEON", "1,299.00"),
                          _p("DCHFOOD", "1.2.3")], None),
    ]
    raw = I.raw_price_rows(_records(spark, rows))
    clean = {(r.sku, r.supermarket): r for r in I.clean_prices(raw).collect()}
    assert clean[("P01", "WELLCOME")].original_price == Decimal("19.9")
    assert clean[("P01", "WELLCOME")].promotion_en == "No Promotion"
    assert clean[("P01", "WELLCOME")].promotion_zh == "No Promotion"
    assert clean[("12", "AEON")].original_price == 0
    assert clean[("12", "AEON")].promotion_en == "$30 for 2"
    assert clean[("P03", "JASONS")].original_price == 11
    assert not any(sku == "P04" for sku, _ in clean)
    assert [clean[("P05", s)].original_price for s in ("WATSONS", "MANNINGS", "AEON", "DCHFOOD")] == [0, 0, 1, 0]
    items = {r.sku for r in I.snapshot_items(_records(spark, rows)).collect()}
    assert items == {"P01", "12", "P03", "P04", "P05"}


def test_newest_snapshot_wins_for_items(spark):
    rows = [record("20250620-0930", "p01", None, None), record("20250621-0930", "p01", None, None)]
    df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA).withColumn(
        "effective_date", F.to_date(F.substring("version", 1, 8), "yyyyMMdd"))
    df = df.withColumn("name", F.struct(F.col("version").alias("en"), F.lit("z").alias("zh-Hant")))
    got = I.snapshot_items(df).collect()
    assert [(r.sku, r.name_en) for r in got] == [("P01", "20250621-0930")]
