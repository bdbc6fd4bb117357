from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfprice.operators import deals as D

# Made-up price histories: unit prices on consecutive days, the last one on the latest date,
# with the expected mean, deviation, target and flag.
CASES = [
    ("A", [20, 20, 10], 16.6667, 5.7735, 10.8931, "y"),
    ("B", [10, 20, 30], 20.0, 10.0, 10.0, "n"),
    ("C", [20, 15, 15], 16.6667, 2.8868, 15.0, "y"),
    ("D", [10, 30, 30, 30, 12], 22.4, 10.4307, 11.9692, "n"),
    ("E", [10, 10, 10], 10.0, 0.0, 10.0, "y"),
    ("F", [10], 10.0, None, None, "n"),
    ("G", [20, 20, 0], 13.3333, 11.5470, 1.7862, "y"),
]
LATEST = date(2025, 6, 20)
SCHEMA = ("sku string, effective_date date, supermarket string, promotion_en string, "
          "promotion_zh string, original_price decimal(18,4), unit_price decimal(18,4)")


def _history(spark):
    rows = []
    for sku, prices, *_ in CASES:
        for i, p in enumerate(reversed(prices)):
            d = LATEST - timedelta(days=i)
            rows.append((sku, d, "WELLCOME", "No Promotion", "No Promotion", Decimal(p), Decimal(p)))
    # A SKU that ties on price at two stores, and one not priced on the latest date.
    rows += [("T", LATEST, "AEON", "x", "x", Decimal(5), Decimal(5)),
             ("T", LATEST, "WELLCOME", "x", "x", Decimal(5), Decimal(5)),
             ("OLD", LATEST - timedelta(days=3), "AEON", "x", "x", Decimal(5), Decimal(5))]
    return spark.createDataFrame(rows, SCHEMA)


def _stores(spark):
    return spark.createDataFrame([("WELLCOME", 1.0), ("AEON", 6.0)], "supermarket string, preference double")


def test_deal_cases(spark):
    got = {r.sku: r for r in D.build_deals(_history(spark), _stores(spark)).collect()}
    for sku, _, mean, std, bid, flag in CASES:
        r = got[sku]
        assert r.average_price == pytest.approx(mean, abs=1e-4), sku
        if std is None:
            assert r.std_price is None and r.bid_price is None
        else:
            assert r.std_price == pytest.approx(std, abs=1e-4), sku
            assert r.bid_price == pytest.approx(bid, abs=1e-4), sku
        assert r.is_deal == flag, sku


def test_ties_and_absent_skus(spark):
    got = {r.sku: r for r in D.build_deals(_history(spark), _stores(spark)).collect()}
    assert got["T"].supermarket == "WELLCOME"
    assert "OLD" not in got
    assert len(got) == len(CASES) + 1


def test_unknown_store_ranks_last(spark):
    hist = spark.createDataFrame(
        [("U", LATEST, "ZZZ", "x", "x", Decimal(5), Decimal(5)),
         ("U", LATEST, "AEON", "x", "x", Decimal(5), Decimal(5))], SCHEMA)
    best = D.best_store(D.latest_prices(hist, _stores(spark))).collect()
    assert [r.supermarket for r in best] == ["AEON"]


def test_bid_never_below_minimum(spark, sf001):
    from shelfprice.sources.tables import read_prices, read_table

    out = D.build_deals(read_prices(spark, sf001), read_table(spark, sf001, "supermarkets"))
    bad = out.where(F.col("bid_price") < F.col("q0_price").cast("double") - 1e-9).count()
    assert bad == 0
    assert out.groupBy("sku").count().where("count > 1").count() == 0


def test_series_positions(spark):
    s = D.price_series(_history(spark)).where("sku = 'D'").orderBy("effective_date").collect()
    assert [r.position for r in s] == [1, 2, 3, 4, 5]
    assert [int(r.price) for r in s] == [10, 30, 30, 30, 12]
