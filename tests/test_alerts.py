from collections import Counter

from pyspark.sql import functions as F

from shelfprice.operators import alerts as A
from shelfprice.operators import deals as D
from shelfprice.settings import Params
from shelfprice.sources.tables import read_prices, read_table


def _catalog(spark, base):
    deals = D.build_deals(read_prices(spark, base), read_table(spark, base, "supermarkets"))
    return A.deal_catalog(deals, read_table(spark, base, "products"))


def test_draws_are_distinct_complete_and_reproducible(spark, sf01):
    users = read_table(spark, sf01, "chat_users")
    catalog = _catalog(spark, sf01)
    pools = {r.language: r.n for r in catalog.groupBy("language").agg(F.count("*").alias("n")).collect()}
    params = Params(draw_seed=3)
    draws = A.draw_deals(users, catalog, params).collect()
    per_user = Counter(r.user_id for r in draws)
    langs = {r.user_id: r.display_language for r in users.collect()}
    for uid, lang in langs.items():
        assert per_user.get(uid, 0) == min(5, pools.get(lang, 0))
    assert len({(r.user_id, r.sku) for r in draws}) == len(draws)
    again = A.draw_deals(users, catalog, params).collect()
    assert sorted((r.user_id, r.sku) for r in draws) == sorted((r.user_id, r.sku) for r in again)
    pool_skus = {r.sku for r in catalog.collect()}
    drawn = {r.sku for r in draws}
    assert drawn <= pool_skus
    assert len(drawn) >= min(len(pool_skus), 5)


def test_no_cartesian_product_in_draws_or_alerts(spark, sf001):
    users = read_table(spark, sf001, "chat_users")
    plans = [A.draw_deals(users, _catalog(spark, sf001)),
             A.user_alerts(users, read_table(spark, sf001, "watchlists"),
                           D.build_deals(read_prices(spark, sf001), read_table(spark, sf001, "supermarkets")),
                           read_table(spark, sf001, "products"))]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_watchlist_positions_with_a_hot_user_match_a_plain_numbering(spark):
    # Made-up users and SKUs: user 1 holds most rows, many of them repeats; a null SKU,
    # a SKU missing from the catalog and a user missing from the user table are included.
    watch = [("1", "A1")] * 40 + [("1", "B2")] * 25 + [("1", "C3"), ("1", None), ("1", "ZZ")] \
        + [("2", "B2"), ("2", "A1"), ("2", "B2"), ("3", "C3")]
    products = [("A1", "Food", "Snacks", None, "ba", "bz", "na", "nz"),
                ("B2", "Food", None, None, "bb", "by", "nb", "ny"),
                ("C3", None, None, None, "bc", "bx", "nc", "nx")]
    users = [("1", "en"), ("2", "zh")]
    w = spark.createDataFrame(watch, "user_id string, sku string")
    p = spark.createDataFrame(products, "sku string, department_en string, category_en string, "
                              "subcategory_en string, brand_en string, brand_zh string, "
                              "name_en string, name_zh string")
    u = spark.createDataFrame(users, "user_id string, display_language string")
    def order(t):
        return tuple((v is None, "" if v is None else str(v)) for v in t)

    got = sorted((tuple(r) for r in A.watchlist_view(w, p, u).select(
        "user_id", "sku", "brand", "name", "position").collect()), key=order)

    catalog = {r[0]: r for r in products}
    langs = dict(users)
    expected = []
    for uid in sorted({x[0] for x in watch}):
        rows = []
        for _, sku in (x for x in watch if x[0] == uid):
            prod = catalog.get(sku)
            dept, cat, sub = (prod[1], prod[2], prod[3]) if prod else (None, None, None)
            en = langs.get(uid) == "en"
            brand = (prod[4] if en else prod[5]) if prod else None
            name = (prod[6] if en else prod[7]) if prod else None
            key = tuple((v is None, v or "") for v in (dept, cat, sub)) + ((sku is not None, sku or ""),)
            rows.append((key, sku, brand, name))
        rows.sort(key=lambda r: r[0])
        expected += [(uid, sku, brand, name, i + 1) for i, (_, sku, brand, name) in enumerate(rows)]
    assert got == sorted(expected, key=order)
