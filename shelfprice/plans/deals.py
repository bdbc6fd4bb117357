"""Deal jobs over the stored price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..operators import alerts, deals, periods, reports, shopping
from ..settings import DEFAULT, Params, new_run_dir
from ..sources import sinks
from . import inputs


def latest_date(spark: SparkSession, base: str) -> DataFrame:
    return deals.latest_date(inputs.prices(spark, base))


def sku_stats(spark: SparkSession, base: str) -> DataFrame:
    return deals.sku_stats(inputs.prices(spark, base))


def latest_prices(spark: SparkSession, base: str) -> DataFrame:
    return deals.latest_prices(inputs.prices(spark, base), inputs.table(spark, base, "supermarkets"))


def best_store(spark: SparkSession, base: str) -> DataFrame:
    b = deals.best_store(deals.latest_prices(inputs.prices(spark, base),
                                             inputs.table(spark, base, "supermarkets")))
    return b.select("sku", "supermarket", "unit_price", "original_price", "promotion_en")


def target_prices(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    return deals.target_prices(inputs.prices(spark, base), inputs.table(spark, base, "supermarkets"),
                               params)


def build_deals(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    """Rebuild the deals table as a whole and return it as written."""
    out = new_run_dir(spark, "deals")
    sinks.write_parquet(inputs.stored_deals(spark, base, params), out, mode="overwrite")
    return spark.read.parquet(out)


def price_series(spark: SparkSession, base: str) -> DataFrame:
    return deals.price_series(inputs.prices(spark, base))


def price_trends(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    return reports.price_trends(deals.price_series(inputs.prices(spark, base)),
                                inputs.stored_deals(spark, base, params),
                                inputs.table(spark, base, "products"))


def deal_catalog(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    return alerts.deal_catalog(inputs.stored_deals(spark, base, params),
                               inputs.table(spark, base, "products"))


def price_labels(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    return reports.price_labels(inputs.stored_deals(spark, base, params), params)


def store_deal_share(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    """Per store, the SKUs it wins on the latest date and how many of them are deals."""
    return deals.store_deal_share(inputs.stored_deals(spark, base, params))


def price_drops(spark: SparkSession, base: str) -> DataFrame:
    """What became cheaper since the previous stored date, and by how much?"""
    return deals.price_drops(inputs.prices(spark, base))


def deal_backtest(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    """Were past deals good ones, or did the product become cheaper within a week?"""
    return deals.deal_backtest(inputs.prices(spark, base), inputs.table(spark, base, "supermarkets"), params)


def basket_plan(spark: SparkSession, base: str) -> DataFrame:
    """Which single store is best for each user's whole watchlist?"""
    offers = sinks.stage(shopping.store_offers(inputs.prices(spark, base)), new_run_dir(spark, "store-offers"))
    return shopping.basket_plan(inputs.users(spark, base), inputs.table(spark, base, "watchlists"), offers,
                                inputs.table(spark, base, "supermarkets"))


def price_outlook(spark: SparkSession, base: str, cutoff: date | None = None) -> DataFrame:
    """Buy now or wait? Each product's expected cheapest price on the next seven days."""
    return shopping.price_outlook(inputs.prices(spark, base), cutoff)


def price_periods(spark: SparkSession, base: str) -> DataFrame:
    """What did products cost, and for how long? Written as a table that outlives the stored days."""
    return sinks.stage(periods.price_periods(inputs.prices(spark, base)), new_run_dir(spark, "price-periods"))
