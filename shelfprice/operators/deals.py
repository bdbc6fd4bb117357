"""Deals: each SKU's cheapest store on the latest stored date, judged against its history.

Inputs are typed price rows (effective_date as DATE). The latest date is a
scalar subquery, so it is computed once and filtered like a literal; the best
store is a `min` over a struct, which Spark aggregates partially on the map side
instead of sorting whole SKU groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..settings import DEFAULT, Params

DEAL_COLUMNS = [
    "sku", "supermarket", "promotion_en", "promotion_zh", "original_price", "unit_price",
    "frequency", "average_price", "std_price", "q0_price", "bid_price", "q4_price", "is_deal",
]


def latest_date(prices: DataFrame) -> DataFrame:
    """One row: the greatest effective date over all SKUs."""
    return prices.agg(F.max("effective_date").alias("latest_date"))


def sku_stats(prices: DataFrame) -> DataFrame:
    """Per SKU: distinct days, mean, sample deviation, minimum and maximum unit price."""
    u = F.col("unit_price")
    return prices.groupBy("sku").agg(
        F.count_distinct("effective_date").cast("int").alias("frequency"),
        F.try_divide(F.sum(u).cast("double"), F.count(u).cast("double")).alias("average_price"),
        F.stddev_samp(u.cast("double")).alias("std_price"),
        F.min(u).alias("q0_price"),
        F.max(u).alias("q4_price"),
    )


def latest_prices(prices: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows on the global latest date with the store's preference (null for unknown stores)."""
    latest = prices.select(F.max("effective_date")).scalar()
    ranks = stores.select("supermarket", "preference")
    return (
        prices.where(F.col("effective_date") == latest)
        .join(ranks, "supermarket", "left")
        .select("sku", "supermarket", "promotion_en", "promotion_zh", "original_price",
                "unit_price", "preference")
    )


def best_store(latest: DataFrame, *more: str) -> DataFrame:
    """Per SKU, and the columns `more`, the cheapest row; ties by preference (null last), store, shelf
    price, promotion."""
    key = F.struct(
        F.col("unit_price").isNull().alias("u_null"), F.col("unit_price"),
        F.col("preference").isNull().alias("p_null"), F.col("preference"),
        F.col("supermarket"), F.col("original_price"), F.col("promotion_en"), F.col("promotion_zh"),
    )
    best = latest.groupBy("sku", *more).agg(F.min(key).alias("b"))
    return best.select(
        "sku", *more, "b.supermarket", "b.unit_price", "b.original_price", "b.promotion_en", "b.promotion_zh"
    )


def with_target(best: DataFrame, stats: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Adds history statistics, the target price and the deal flag to each SKU's best row.

    bid = mean - (z * deviation + epsilon), raised to the minimum when lower and
    null without a deviation; a deal is a unit price at or below the bid.
    """
    return judged(best.join(stats, "sku", "inner"), params)


def judged(j: DataFrame, params: Params = DEFAULT) -> DataFrame:
    raw = F.col("average_price") - (F.lit(params.z) * F.col("std_price") + F.lit(params.epsilon))
    q0 = F.col("q0_price").cast("double")
    bid = F.when(raw < q0, q0).otherwise(raw)
    j = j.withColumn("bid_price", bid)
    flag = F.when(F.col("unit_price").cast("double") <= F.col("bid_price"), "y").otherwise("n")
    return j.withColumn("is_deal", flag)


def target_prices(prices: DataFrame, stores: DataFrame, params: Params = DEFAULT) -> DataFrame:
    t = with_target(best_store(latest_prices(prices, stores)), sku_stats(prices), params)
    return t.select("sku", "unit_price", "bid_price", "is_deal")


def build_deals(prices: DataFrame, stores: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The deals table: one row per SKU priced on the latest date."""
    t = with_target(best_store(latest_prices(prices, stores)), sku_stats(prices), params)
    return t.select(*DEAL_COLUMNS)


def price_series(prices: DataFrame) -> DataFrame:
    """Per SKU and day the cheapest unit price over all stores, numbered by date.

    The window runs after the daily aggregate, so a SKU's group holds at most
    one row per stored date.
    """
    daily = prices.where(F.col("effective_date").isNotNull()).groupBy("sku", "effective_date").agg(
        F.min("unit_price").alias("price")
    )
    w = Window.partitionBy("sku").orderBy("effective_date")
    return daily.withColumn("position", F.row_number().over(w).cast("int"))


def store_deal_share(deals: DataFrame) -> DataFrame:
    """Per store: SKUs it is cheapest for on the latest date, how many are deals, and the share."""
    return deals.groupBy("supermarket").agg(
        F.count(F.lit(1)).alias("best_skus"),
        F.count_if(F.col("is_deal") == "y").alias("deal_skus"),
    ).withColumn("deal_share", F.col("deal_skus") / F.col("best_skus"))


def price_drops(prices: DataFrame) -> DataFrame:
    """SKUs whose cheapest unit price fell from the previous stored date to the latest one.

    A unit price of 0 stands for a missing price and does not count. With a single stored date
    there is no previous price, and the result is empty.
    """
    date = F.col("effective_date")
    latest = prices.select(F.max(date)).scalar()
    previous = prices.where(date < latest).select(F.max(date)).scalar()
    cheapest = (
        prices.where((date >= previous) & (F.col("unit_price") > 0) & F.col("sku").isNotNull())
        .groupBy("sku").agg(
            F.min(F.when(date == latest, F.col("unit_price"))).alias("price"),
            F.min(F.when(date < latest, F.col("unit_price"))).alias("previous_price"))
    )
    drop = (F.col("previous_price") - F.col("price")).cast("decimal(18,4)")
    return cheapest.withColumn("price_drop", drop).where(F.col("price_drop") > 0)


def deal_backtest(prices: DataFrame, stores: DataFrame, params: Params = DEFAULT, days_after: int = 7) -> DataFrame:
    """The deals of every stored date, judged by the history up to it, and the lowest price in the days after.

    Returns one row per SKU and date with a price row: the columns of the deals table that judge it, and
    low_after, the SKU's lowest known price on the `days_after` days that follow. Prices are first summed per
    SKU and day, so the sliding history of a SKU has a row per day, however many stores sell it. Sums are
    exact, in ten-thousandths, so that a flat price has no deviation.
    """
    dated = prices.where(F.col("effective_date").isNotNull())
    best = best_store(dated.join(stores.select("supermarket", "preference"), "supermarket", "left"), "effective_date")
    u = F.col("unit_price")
    units = (u * 10_000).cast("decimal(18,0)")
    daily = dated.groupBy("sku", "effective_date").agg(
        F.count(u).alias("n"), F.sum(units).alias("s"), F.sum((units * units).cast("decimal(38,0)")).alias("s2"),
        F.min(u).alias("low"), F.min(F.when(u > 0, u)).alias("known_low"))
    days = Window.partitionBy("sku").orderBy(F.unix_date("effective_date"))
    history, after = days.rangeBetween(1 - params.window_days, 0), days.rangeBetween(1, days_after)
    slid = daily.select(
        "sku", "effective_date", F.count("*").over(history).cast("int").alias("frequency"), F.sum("n").over(history).alias("n"),
        F.sum("s").over(history).cast("decimal(38,0)").alias("s"), F.sum("s2").over(history).alias("s2"),
        F.min("low").over(history).alias("q0_price"), F.min("known_low").over(after).alias("low_after"))
    spread = (F.col("n") * F.col("s2") - F.col("s") * F.col("s")).cast("double")
    stats = (slid.withColumn("average_price", F.try_divide(F.col("s").cast("double"), F.col("n") * 10_000.0))
             .withColumn("std_price", F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") * (F.col("n") - 1))) / 10_000)))
    return judged(best.join(stats, ["sku", "effective_date"]), params).select(
        "sku", "effective_date", "supermarket", "unit_price", "frequency", "average_price", "bid_price", "is_deal", "low_after")
