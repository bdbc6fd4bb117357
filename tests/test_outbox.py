"""The daily run's alert outbox against a plain recount from the tables the load wrote."""

from datetime import timedelta

from shelfprice.plans import inputs, loading, reports
from shelfprice.sources.tables import read_table


def test_outbox_messages_each_subscribed_watcher_of_a_current_deal(spark, sf001):
    as_of = inputs.run_date(spark, sf001, None)
    assert as_of.isoweekday() not in (5, 6)
    out = {r.user_id: (r.lines, r.text) for r in reports.alert_outbox(spark, sf001, as_of).collect()}

    result = loading.run_daily_load(spark, sf001, as_of)
    deal_skus = {r.sku for r in spark.read.parquet(result.deals_path).where("is_deal = 'y'").collect()}
    catalog = {r.sku for r in spark.read.parquet(result.products_path).select("sku").collect()}
    subscribed = {r.user_id for r in read_table(spark, sf001, "chat_users").collect()
                  if r.is_subscribed == "y"}
    watched = {(r.user_id, r.sku) for r in read_table(spark, sf001, "watchlists").collect()}
    want = {}
    for uid, sku in watched:
        if uid in subscribed and sku in deal_skus and sku in catalog:
            want[uid] = want.get(uid, 0) + 1
    assert want
    assert {u: lines for u, (lines, _) in out.items()} == want
    year, week, weekday = as_of.isocalendar()
    assert all(text.startswith(f"{year} week {week}, day {(weekday + 1) % 7}: {lines} ") for lines, text in out.values())


def test_outbox_is_empty_on_quiet_days(spark, sf001):
    as_of = inputs.run_date(spark, sf001, None)
    friday = as_of + timedelta(days=(5 - as_of.isoweekday()) % 7)
    assert reports.alert_outbox(spark, sf001, friday).count() == 0
