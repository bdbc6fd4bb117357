import json
import os
import shutil
import uuid
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from shelfprice.plans import loading
from shelfprice.sources import journal

from .builders import SNAPSHOT_SCHEMA, price_table_set, record, version_of, write

AS_OF = date(2025, 6, 22)
def D(m, d):
    return date(2025, m, d)


# Listed effective dates, stored dates -> loaded dates, deleted dates, omission logged.
CASES = [
    ([D(6, 19), D(6, 20)], [D(3, 22), D(6, 19)], [D(6, 20)], [D(3, 22)], False),
    ([D(6, 18), D(6, 19), D(6, 20)], [D(6, 19)], [D(6, 18), D(6, 20)], [], False),
    ([D(6, 18), D(6, 19)], [D(3, 22), D(6, 18)], [], [], True),
    ([D(6, 19), D(6, 20)], [D(6, 20)], [], [], True),
    ([D(6, 20)], [D(6, 19)], [D(6, 20)], [D(6, 19)], False),
]


@pytest.mark.parametrize("listed,stored,loaded,deleted,omitted", CASES)
def test_daily_load_cases(spark, tmp_path, listed, stored, loaded, deleted, omitted):
    base = str(tmp_path / "tables")
    price_table_set(spark, base, listed, stored)
    root = str(tmp_path / f"store-{uuid.uuid4().hex[:6]}")
    result = loading.run_daily_load(spark, base, AS_OF, root=root)
    history = loading.live_prices(spark, root)
    dates = {r.effective_date for r in history.select("effective_date").distinct().collect()}
    expected = (set(stored) - set(deleted)) | set(loaded) if loaded else set(stored)
    assert dates == expected
    assert sorted(r.effective_date for r in result.plan_rows if r.action == "load") == sorted(loaded)
    omissions = {r.omission_date for r in spark.read.parquet(os.path.join(root, "omissions")).collect()}
    assert (AS_OF in omissions) == omitted
    if loaded:
        new = history.where(F.col("effective_date").isin(loaded)).collect()
        assert all(r.original_price == 10 and r.sku == "P01" for r in new)
        assert len(new) == len(loaded)


def test_rerun_changes_nothing(spark, tmp_path):
    base = str(tmp_path / "tables")
    price_table_set(spark, base, [D(6, 19), D(6, 20)], [D(6, 19)])
    root = str(tmp_path / "store")
    loading.run_daily_load(spark, base, AS_OF, root=root)
    before = sorted(tuple(r) for r in loading.live_prices(spark, root).drop("created_at").collect())
    again = loading.run_daily_load(spark, base, AS_OF, root=root)
    after = sorted(tuple(r) for r in loading.live_prices(spark, root).drop("created_at").collect())
    assert not any(r.action == "load" for r in again.plan_rows)
    assert before == after
    omissions = spark.read.parquet(os.path.join(root, "omissions"))
    assert omissions.where(F.col("omission_date") == AS_OF).count() == 1


def test_unknown_store_stops_before_writing(spark, tmp_path):
    base = str(tmp_path / "tables")
    price_table_set(spark, base, [D(6, 20)], [])
    snaps = spark.read.parquet(os.path.join(base, "snapshots.parquet")).withColumn(
        "prices", F.array(F.struct(F.lit("NOWHERE").alias("supermarketCode"),
                                   F.lit("1").alias("price"))))
    snaps.write.mode("overwrite").parquet(str(tmp_path / "snaps2"))
    root = str(tmp_path / "store")
    with pytest.raises(loading.UnknownStoreError):
        loading.run_daily_load(spark, base, AS_OF, root=root, unknown_stores="stop",
                               snapshots=spark.read.parquet(str(tmp_path / "snaps2")))
    assert not os.path.exists(os.path.join(root, "deals"))
    assert loading.live_prices(spark, root).count() == 0


def test_retry_reuses_saved_plan(spark, tmp_path):
    base = str(tmp_path / "tables")
    price_table_set(spark, base, [D(6, 19), D(6, 20)], [D(6, 19)])
    root = str(tmp_path / "store")
    loading.bootstrap(spark, base, root)
    first = loading.saved_plan(spark, base, root, AS_OF, loading.DEFAULT).collect()
    second = loading.saved_plan(spark, base, root, AS_OF, loading.DEFAULT).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_a_run_stopped_after_any_write_is_completed_by_its_retry(spark, tmp_path, monkeypatch):
    """A first run of the day finds nothing; the day's file is listed later, and the second run is stopped."""
    base, start = str(tmp_path / "tables"), str(tmp_path / "start")
    price_table_set(spark, base, [D(6, 19)], [D(3, 22), D(6, 19)])
    loading.run_daily_load(spark, base, AS_OF, root=start)
    price_table_set(spark, base, [D(6, 19), D(6, 20)], [D(3, 22), D(6, 19)])
    spark.catalog.clearCache()

    def outcome(root):
        tables = [loading.live_prices(spark, root), spark.read.parquet(f"{root}/deals"), spark.read.parquet(f"{root}/omissions"),
                  spark.read.parquet(f"{root}/products").select("sku"), spark.read.parquet(f"{root}/quarantine") if os.path.exists(f"{root}/quarantine") else spark.range(0)]
        return [sorted(map(str, t.collect())) for t in tables]

    write_parquet, left = DataFrameWriter.parquet, [0]

    def stopping(self, *args, **kwargs):
        write_parquet(self, *args, **kwargs)
        left[0] -= 1
        if left[0] == 0:
            raise KeyboardInterrupt

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    whole = shutil.copytree(start, tmp_path / "whole")
    loading.run_daily_load(spark, base, AS_OF, root=str(whole))
    writes = -left[0]
    expected = outcome(str(whole))
    assert len(expected[0]) == 2 and len(expected[1]) == 1 and writes > 8
    for stop in range(1, writes + 1, 2):
        root = str(shutil.copytree(start, tmp_path / f"stopped-{stop}"))
        left[0] = stop
        with pytest.raises(KeyboardInterrupt):
            loading.run_daily_load(spark, base, AS_OF, root=root)
        if stop < writes:  # the next day's run also completes it
            loading.run_daily_load(spark, base, AS_OF if stop % 4 == 1 else D(6, 23), root=root)
            got = outcome(root)
            got[2] = [day for day in got[2] if "6, 23" not in day]
            assert got == expected, stop
    assert {r.finished for r in journal.runs(spark, str(whole))} == {True}


def test_archive_files_load_like_the_tables(spark, tmp_path):
    base = str(tmp_path / "tables")
    price_table_set(spark, base, [D(6, 18), D(6, 19), D(6, 20)], [D(3, 22), D(6, 18)])
    files, listings = tmp_path / "files", tmp_path / "listings"
    files.mkdir()
    listings.mkdir()
    for row in spark.read.parquet(os.path.join(base, "snapshots.parquet")).collect():
        fields = {k: v for k, v in row.asDict(recursive=True).items() if k not in ("version", "landed_at")}
        (files / f"{row.version}.json").write_text(json.dumps([fields, {"name": {"en": "no code"}}]))
    for row in spark.read.parquet(os.path.join(base, "version_listings.parquet")).collect():
        (listings / f"listing-{row.fetched_at:%Y%m%dT%H%M%S}.json").write_text(json.dumps({"timestamps": row.timestamps}))
    # The archive is the only source: the tables of listings and records are not read.
    bare = shutil.copytree(base, tmp_path / "bare", ignore=shutil.ignore_patterns("snapshots*", "version_listings*"))
    roots = str(tmp_path / "from-table"), str(tmp_path / "from-files")
    loading.run_daily_load(spark, base, AS_OF, root=roots[0])
    got = loading.load_archive_files(spark, str(listings), str(files), str(bare), root=roots[1]).collect()
    assert sorted(map(tuple, got)) == [(D(6, 19), version_of(D(6, 19)), 2, 1), (D(6, 20), version_of(D(6, 20)), 2, 1)]
    stored = [[sorted(map(str, t.collect())) for t in (loading.live_prices(spark, root), spark.read.parquet(f"{root}/deals"))] for root in roots]
    assert len(stored[0][0]) == 3 and stored[0] == stored[1]
    (files / f"{version_of(D(6, 19))}.json").rename(files / "elsewhere")
    root = str(tmp_path / "missing")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        loading.load_archive_files(spark, str(listings), str(files), str(bare), root=root)
    assert not os.path.exists(f"{root}/prices") and not os.path.exists(f"{root}/deals")


@pytest.mark.parametrize("as_of,recipients", [(AS_OF, 1), (D(6, 20), 0)])  # a Sunday and a Friday
def test_metrics_count_stored_prices_and_no_alerts_on_quiet_days(spark, tmp_path, as_of, recipients):
    base = str(tmp_path / "tables")
    loaded = date.fromordinal(as_of.toordinal() - 2)
    stored = [date.fromordinal(loaded.toordinal() - days) for days in range(1, 9)]
    fetched = datetime(as_of.year, as_of.month, as_of.day, 2)
    price_table_set(spark, base, [*stored, loaded], stored, fetched)
    prices = [{"supermarketCode": "WELLCOME", "price": "$1.00"}, {"supermarketCode": "NOWHERE", "price": "$1.00"}]
    write(spark, base, "snapshots", [record(version_of(loaded), "p01", prices)], SNAPSHOT_SCHEMA)
    write(spark, base, "chat_users", [("7", "en", "y", fetched)],
          "user_id string, display_language string, is_subscribed string, created_at timestamp")
    write(spark, base, "watchlists", [("7", "P01", fetched)], "user_id string, sku string, created_at timestamp")
    got = loading.run_metrics(spark, base, as_of).first()
    assert (got.raw_items, got.raw_prices, got.new_items, got.new_prices, got.repriced) == (1, 2, 0, 1, 0)
    assert got.recipients == recipients
