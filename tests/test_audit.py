"""Differences planted between made-up archive files and a stored history."""

from datetime import date, datetime
from decimal import Decimal

from shelfprice.plans import loading

from .builders import HISTORY_SCHEMA, SNAPSHOT_SCHEMA, price_table_set, record, version_of, write


def test_planted_differences_are_found_and_repeats_are_not(spark, tmp_out):
    listed, unlisted = date(2025, 6, 18), date(2025, 6, 1)
    price_table_set(spark, tmp_out, [listed], [])
    prices = [{"supermarketCode": s, "price": p} for s, p in (("SAME", "$5.00"), ("MOVED", "$6.00"), ("GONE", "$7.00"), ("GONE", "--"))]
    write(spark, tmp_out, "snapshots", [record(version_of(listed), "p01", prices)] * 2, SNAPSHOT_SCHEMA)

    def stored(day, store, price):
        return ("P01", day.strftime("%Y%m%d"), store, "x", "x", price and Decimal(price), Decimal(1), datetime(2025, 1, 1))

    write(spark, tmp_out, "price_history", [
        stored(listed, "SAME", 5), stored(listed, "SAME", 5), stored(listed, "SAME", 9), stored(listed, "MOVED", 8),
        stored(listed, "MOVED", None), stored(listed, "NEW", 3), stored(unlisted, "NEW", 3)], HISTORY_SCHEMA)
    found = [(r.effective_date, r.sku, r.supermarket, r.finding) for r in loading.history_audit(spark, tmp_out).collect()]
    assert sorted(found) == [(listed, "P01", "GONE", "missing"), (listed, "P01", "MOVED", "changed"), (listed, "P01", "NEW", "extra")]
