"""Price periods of a made-up history give back its rows."""

import random
from datetime import date, timedelta

from shelfprice.operators import periods

SCHEMA = ("sku string, supermarket string, promotion_en string, promotion_zh string, original_price decimal(18,4), "
          "unit_price decimal(18,4), effective_date date")


def test_periods_spread_over_the_stored_dates_are_the_history(spark):
    rng, first = random.Random(4), date(2025, 1, 1)
    stored = [first + timedelta(d) for d in range(40) if d % 9]
    offers = [("P1", "A", None, None, None, None), ("P1", "A", "x", None, None, None), ("P2", "A", "x", "x", None, None)]
    rows = [(*offer, day) for offer in offers for day in stored if rng.random() < 0.7]
    history = spark.createDataFrame(rows + rows[:9] + [(*offers[0], None)], SCHEMA)
    found = [tuple(r) for r in periods.price_periods(history).collect()]
    known = sorted({r[-1] for r in rows})
    spread = [(*p[:6], day) for p in found for day in known if p[6] <= day <= p[7]]
    assert len(spread) == len(set(spread)) == sum(p[8] for p in found)
    assert set(spread) == set(rows)
    ends = {(*p[:6], p[7]) for p in found}
    following = dict(zip(known, known[1:]))
    assert all((*end[:6], following.get(end[6])) not in spread for end in ends)  # no run is cut in two
