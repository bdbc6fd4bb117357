import os
import time
from datetime import date, datetime, timedelta
from shelfprice.plans import loading
from shelfprice.streaming import adaptively, configured, snapshots

from .builders import SNAPSHOT_SCHEMA, price_table_set, record, version_of

LINK = "https://example.org/opw/product/P01"


def _rows(log):
    t0 = datetime(2025, 6, 1)
    return [(seq, t0 + timedelta(minutes=seq),
             {"date": t0, "text": text, "from": {"id": uid, "first_name": "Ann", "language_code": lc}})
            for seq, uid, text, lc in log]


def test_jobs_on_a_micro_batch_use_adaptive_execution(spark):
    seen = []
    look = lambda: (spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions"))
    with configured(spark, adaptive_enabled="false", shuffle_partitions="3"):  # as in a stream with state
        adaptively(lambda batch, number: seen.append((number, *look())), "8")(spark.range(1), 5)
        assert seen == [(5, "true", "8")] and look() == ("false", "3")


def test_a_second_file_after_the_next_days_load_is_stored(spark, tmp_path):
    base, root = str(tmp_path / "tables"), str(tmp_path / "store")
    first, second = date(2025, 6, 19), date(2025, 6, 20)
    price_table_set(spark, base, [first, second], [], datetime(2025, 6, 20))
    prices = [{"supermarketCode": "WELLCOME", "price": "$10.00"}]
    landings = [(first, "p01", 20), (second, "p01", 21), (first, "p02", 21)]
    for number, (day, code, landed) in enumerate([*landings, landings[-1]]):  # the last batch is replayed
        version, _, *fields = record(version_of(day), code, prices)
        batch = spark.createDataFrame([(version, datetime(2025, 6, landed, 12), *fields)], SNAPSHOT_SCHEMA)
        snapshots.apply_batch(batch, min(number, 2), base, root, loading.DEFAULT)
    stored = loading.live_prices(spark, root).select("effective_date", "sku").collect()
    assert sorted(map(tuple, stored)) == [(first, "P01"), (first, "P02"), (second, "P01")]
