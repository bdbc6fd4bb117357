"""Price outlook on made-up prices, against plain Python and on stored prices held back."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from statistics import median

import pytest

from shelfprice.operators import shopping
from shelfprice.sources.tables import read_prices

SCHEMA = "sku string, effective_date date, supermarket string, unit_price decimal(18,4)"


def _medians(series, last):
    """Forecasts by span from the (day -> price) series known on day `last`."""
    spans = [*shopping.SPANS, 10_000]
    found = [[p for d, p in series.items() if 0 <= (last - d).days < span] for span in spans]
    return [next((median(f) for f in found[i:] if f), None) for i in range(len(spans))]


def test_forecasts_use_the_span_that_served_best_in_past_weeks(spark):
    rng, first = random.Random(3), date(2025, 3, 1)
    rows = [("LATER", first + timedelta(80), "A", Decimal(5)), ("FREE", first, "A", Decimal(0)), ("ODD", None, "A", Decimal(3)),
            ("ONCE", first, "A", Decimal(7))]
    for sku in ("P1", "P2", "P3"):
        for day in range(70):
            for store in rng.sample(["A", "B", None], rng.randrange(3)):
                # Prices that move for good now and then, so that recent days tell more than old ones.
                price = Decimal(10 + day // 20 * 4) + rng.randrange(3)
                rows += [(sku, first + timedelta(day), store, rng.choice([price, price, None, Decimal(0)]))] * rng.choice([1, 2])
    cutoff = first + timedelta(69)
    got = {(r.sku, r.effective_date): r.forecast for r in shopping.price_outlook(spark.createDataFrame(rows, SCHEMA), cutoff).collect()}

    series = {}
    for sku, day, _, price in rows:
        if day and day <= cutoff and price:
            known = series.setdefault(sku, {})
            known[day] = min(known.get(day, price), price)
    errors = [[] for _ in range(len(shopping.SPANS) + 1)]
    for known in series.values():
        for day, price in known.items():
            week = (cutoff - day).days // 7
            if week < shopping.TRIALS:
                for error, forecast in zip(errors, _medians(known, cutoff - timedelta(7 * (week + 1))), strict=True):
                    if forecast is not None:
                        error.append(abs(math.log(float(forecast) / float(price))))
    best = min(range(len(errors)), key=lambda i: (sum(errors[i]) / len(errors[i]), -i))
    assert best < len(shopping.SPANS)
    want = {(sku, cutoff + timedelta(ahead)): pytest.approx(float(_medians(known, cutoff)[best]))
            for sku, known in series.items() for ahead in range(1, 8)}
    assert got == want


def test_a_single_day_and_an_empty_history(spark):
    day = date(2025, 3, 1)
    one = spark.createDataFrame([("P1", day, "A", Decimal(4))], SCHEMA)
    assert {r.forecast for r in shopping.price_outlook(one).collect()} == {4.0}
    assert shopping.price_outlook(one.where("false")).count() == 0


def test_forecasts_of_held_back_days_are_no_worse_than_each_products_median(spark, sf01):
    prices = read_prices(spark, sf01)
    latest = prices.agg({"effective_date": "max"}).first()[0]
    cutoff = latest - timedelta(7)
    prices.where("unit_price > 0").createOrReplaceTempView("stored")
    shopping.price_outlook(prices, cutoff).createOrReplaceTempView("outlook")
    n, error, plain = spark.sql(f"""
        WITH daily AS (SELECT sku, effective_date, min(unit_price) AS p FROM stored GROUP BY ALL),
        usual AS (SELECT sku, median(p) AS m FROM daily WHERE effective_date <= '{cutoff}' GROUP BY sku)
        SELECT count(*), avg(abs(ln(forecast / p))), avg(abs(ln(m / p)))
        FROM outlook JOIN daily USING (sku, effective_date) JOIN usual USING (sku)""").first()
    assert n >= 500
    assert error <= plain * 1.02, (error, plain)


def test_the_best_store_of_a_basket_breaks_ties_by_rank_then_code(spark):
    # Made-up users, watch rows and prices, with few distinct prices so that baskets often tie.
    rng, day = random.Random(8), date(2025, 3, 1)
    stores = {"A": None, "B": 2.0, "C": 1.0, "D": 1.0}
    prices = [(f"P{i}", day, rng.choice([*stores, "NEW", None]), rng.choice([None, Decimal(0), *map(Decimal, (2, 3, 4))]))
              for i in range(12) for _ in range(5)] + [("P1", day - timedelta(1), "A", Decimal(1))]
    watches = [(f"u{rng.randrange(60)}", f"P{rng.randrange(14)}") for _ in range(250)]
    offers = shopping.store_offers(spark.createDataFrame(prices, SCHEMA))
    got = {r.user_id: tuple(r)[1:] for r in shopping.basket_plan(
        spark.createDataFrame([(f"u{i}",) for i in range(50)], "user_id string"),
        spark.createDataFrame(watches, "user_id string, sku string"), offers,
        spark.createDataFrame(list(stores.items()), "supermarket string, preference double")).collect()}

    sold = {}
    for sku, on, store, price in prices:
        if on == day and store and price:
            sold.setdefault(sku, {})
            sold[sku][store] = min(price, sold[sku].get(store, price))
    want = {}
    for user in (f"u{i}" for i in range(50)):
        skus = {sku for u, sku in watches if u == user}
        plans = []
        for store in [*stores, "NEW"]:
            items = [sku for sku in skus if store in sold.get(sku, {})]
            rank = stores.get(store)
            plans.append((-len(items), sum(sold[s][store] for s in items), rank is None, rank or 0, store,
                          sum(min(sold[s].values()) for s in items)))
        best = min(plans)
        if best[0]:
            want[user] = (best[4], len(skus), -best[0], best[1], best[5])
    assert got == want
