import json
import os

from shelfprice.operators import ingest
from shelfprice.sources import archive


def test_reads_landed_json(spark, tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    # Made-up archive files: one listing without the timestamps key, one with, and two snapshots.
    (folder / "m1.json").write_text(json.dumps({"other": 1}))
    (folder / "m2.json").write_text(json.dumps({"timestamps": ["20250621-0930", "20250620-0930"]}))
    snap = [{"code": 12, "brand": {"en": "B", "zh-Hant": "乙"}, "prices": [{"supermarketCode": "AEON", "price": "$5"}]},
            {"code": "p02", "offers": [{"supermarketCode": "AEON", "en": "$9 for 2", "zh-Hant": None}]}]
    (folder / "20250621-0930.json").write_text(json.dumps(snap))
    (folder / "20250620-0930.json").write_text(json.dumps([]))
    listings = archive.read_manifests(spark, [str(folder / "m1.json"), str(folder / "m2.json")]).collect()
    assert sorted(len(r.timestamps) for r in listings) == [0, 2]
    recs = archive.read_snapshots(spark, str(folder), ["20250621-0930", "20250620-0930"])
    rows = recs.collect()
    assert {(r.version, r.code) for r in rows} == {("20250621-0930", "12"), ("20250621-0930", "p02")}
    assert all(r.landed_at is not None for r in rows)
    plan = spark.createDataFrame([("2025-06-20", "20250621-0930", "load")],
                                 "effective_date string, version string, action string")
    raw = ingest.raw_price_rows(ingest.planned_records(recs, plan)).collect()
    assert {(r.sku, r.supermarket, r.price, r.promotion_en) for r in raw} == {
        ("12", "AEON", "$5", None), ("P02", "AEON", None, "$9 for 2")}
    assert os.path.exists(folder / "20250620-0930.json")
