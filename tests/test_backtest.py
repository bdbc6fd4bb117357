"""Past deals against the deals table built from the history of each day. The prices are made up for the tests."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from shelfprice.operators import deals

SCHEMA = ("sku string, effective_date date, supermarket string, promotion_en string, promotion_zh string, "
          "original_price decimal(18,4), unit_price decimal(18,4)")


def test_past_deals_match_the_deals_table_of_their_day(spark):
    rng, first = random.Random(6), date(2025, 1, 1)
    rows = []
    for day in range(110):
        for sku, base in (("P1", 10), ("P2", 500), ("FLAT", 7)):
            for store in rng.sample(["AEON", "JASONS", "NOWHERE"], rng.randrange(3)):
                price = Decimal(base) if sku == "FLAT" else rng.choice([None, Decimal(0), *[Decimal(base * rng.randrange(80, 120)) / 100] * 8])
                rows += [(sku, first + timedelta(day), store, "x", "x", price, price)] * rng.choice([1, 1, 1, 2])
    rows.append(("P1", None, "AEON", "x", "x", Decimal(1), Decimal(1)))
    stores = spark.createDataFrame([("AEON", None), ("JASONS", 1.0)], "supermarket string, preference double")
    prices = spark.createDataFrame(rows, SCHEMA)
    got = {(r.sku, r.effective_date): r for r in deals.deal_backtest(prices, stores).collect()}
    assert set(got) == {row[:2] for row in rows if row[1]}
    for (sku, day), row in got.items():
        after = [r[6] for r in rows if r[0] == sku and r[1] and 1 <= (r[1] - day).days <= 7 and r[6]]
        assert row.low_after == min(after, default=None)
    for day in (0, 1, 40, 89, 95, 109):
        last = first + timedelta(day)
        known = spark.createDataFrame([r for r in rows if r[1] and 0 <= (last - r[1]).days < 90], SCHEMA)
        for want in deals.build_deals(known, stores).collect():
            if (want.sku, last) in got:
                row = got[want.sku, last]
                for column in ("supermarket", "unit_price", "frequency", "average_price", "bid_price", "is_deal"):
                    expected = pytest.approx(want[column], rel=1e-9) if isinstance(want[column], float) else want[column]
                    assert row[column] == expected, (want.sku, last, column)
