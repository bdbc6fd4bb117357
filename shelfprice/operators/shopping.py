"""Where and when to buy: one store for a whole watchlist, and the prices to expect next week.

A unit price of 0 stands for a missing price and never counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = (7, 14, 28)  # days of history a forecast may rest on, besides all of it
TRIALS = 4           # past weeks that the spans are judged on


def store_offers(prices: DataFrame) -> DataFrame:
    """(sku, supermarket, price, cheapest): prices on the latest date, with the SKU's lowest at any store."""
    latest = prices.select(F.max("effective_date")).scalar()
    known = prices.where((F.col("effective_date") == latest) & (F.col("unit_price") > 0) & F.col("supermarket").isNotNull())
    offers = known.groupBy("sku", "supermarket").agg(F.min("unit_price").alias("price"))
    return offers.join(offers.groupBy("sku").agg(F.min("price").alias("cheapest")), "sku")


def basket_plan(users: DataFrame, watchlists: DataFrame, offers: DataFrame, stores: DataFrame) -> DataFrame:
    """Per user the store that sells most of their watched products, then for the least money.

    Ties go to the store with the lower preference (none last), then by store code. split_total is what the
    same items cost when each is bought where it is cheapest. Users without a priced product have no row.
    Pass `offers` as a written table: Spark then sees its size, and can split a product that very many watch.
    """
    watched = watchlists.select("user_id", "sku").join(users.select("user_id"), "user_id", "left_semi").distinct()
    baskets = watched.join(offers, "sku").groupBy("user_id", "supermarket").agg(
        F.count("*").cast("int").alias("items"), F.sum("price").alias("total"), F.sum("cheapest").alias("split_total"))
    ranked = baskets.join(stores.select("supermarket", "preference"), "supermarket", "left")
    order = F.struct((-F.col("items")).alias("fewer"), "total", F.col("preference").isNull().alias("unranked"), "preference", "supermarket")
    best = ranked.groupBy("user_id").agg(F.min_by(F.struct("supermarket", "items", "total", "split_total"), order).alias("b"))
    return best.join(watched.groupBy("user_id").agg(F.count("*").cast("int").alias("watched")), "user_id").select(
        "user_id", "b.supermarket", "watched", "b.items", F.col("b.total").cast("decimal(28,4)").alias("total"),
        F.col("b.split_total").cast("decimal(28,4)").alias("split_total"))


def price_outlook(prices: DataFrame, cutoff: date | None = None, days: int = 7) -> DataFrame:
    """Each SKU's expected cheapest price on the `days` days after `cutoff` (default: the latest date).

    A forecast is the median of the SKU's daily lowest prices over a span of recent days. Which span serves best
    is measured: forecasts for past weeks, each from the days before it, are compared with the prices that
    came. SKUs without a price in that span take the next longer one. Later rows than `cutoff` are not used.
    """
    last = F.lit(cutoff) if cutoff else prices.select(F.max("effective_date")).scalar()
    daily = (
        prices.where((F.col("effective_date") <= last) & (F.col("unit_price") > 0) & F.col("sku").isNotNull())
        .groupBy("sku", "effective_date").agg(F.min("unit_price").cast("double").alias("price"))
        .select("sku", "price", F.date_diff(last, "effective_date").alias("age"))
    )

    def medians(skipped: int):
        """The forecasts by span, as known `skipped` days before the cutoff."""
        age = F.col("age") - skipped
        by_span = [F.median(F.when(age.between(0, span - 1), F.col("price"))) for span in SPANS]
        by_span.append(F.median(F.when(age >= 0, F.col("price"))))
        return F.array(*[F.coalesce(*by_span[i:]) for i in range(len(by_span))])

    known = daily.groupBy("sku").agg(
        medians(0).alias("next"), F.array(*[medians(days * (week + 1)) for week in range(TRIALS)]).alias("past"))
    tried = daily.where(F.col("age") < days * TRIALS).join(known.select("sku", "past"), "sku").select(
        "price", F.get("past", F.floor(F.col("age") / days).cast("int")).alias("forecasts"))
    # Without a past week to judge by, all errors are null, and the longest span is taken.
    errors = [F.coalesce(F.avg(F.abs(F.ln(F.get("forecasts", F.lit(i)) / F.col("price")))), F.lit(float("inf"))) for i in range(len(SPANS) + 1)]
    best = tried.agg(F.array_min(F.array(*[F.struct(e.alias("error"), F.lit(-i).alias("span")) for i, e in enumerate(errors)]))["span"]).scalar()
    return known.select("sku", F.get("next", -best).alias("forecast"), F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")).select(
        "sku", F.date_add(last, F.col("ahead")).alias("effective_date"), "forecast")
