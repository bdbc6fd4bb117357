"""Calendar, alert and digest jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts, reports
from ..settings import DEFAULT, Params
from . import inputs


def _dates(spark, base, params=DEFAULT):
    return reports.snapshot_dates(inputs.table(spark, base, "snapshots"), params)


def promo_calendar(spark: SparkSession, base: str) -> DataFrame:
    return reports.promo_calendar(_dates(spark, base))


def alert_days(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    return reports.alert_days(_dates(spark, base, params), params)


def card_days(spark: SparkSession, base: str) -> DataFrame:
    return reports.card_days(_dates(spark, base), inputs.table(spark, base, "card_rules"))


def alert_recipients(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    return alerts.alert_recipients(inputs.users(spark, base), inputs.table(spark, base, "watchlists"),
                                   inputs.stored_deals(spark, base, params))


def user_alerts(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    return alerts.user_alerts(inputs.users(spark, base), inputs.table(spark, base, "watchlists"),
                              inputs.stored_deals(spark, base, params),
                              inputs.table(spark, base, "products"))


def draw_deals(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    catalog = alerts.deal_catalog(inputs.stored_deals(spark, base, params),
                                  inputs.table(spark, base, "products"))
    return alerts.draw_deals(inputs.users(spark, base), catalog, params)


def alert_digests(spark: SparkSession, base: str, today: date | None = None,
                  params: Params = DEFAULT) -> DataFrame:
    """Each user's on-demand deal alert as one message; users without deals get none."""
    today = inputs.bot_date(spark, base, today, params)
    return reports.alert_digests(user_alerts(spark, base, params),
                                 inputs.table(spark, base, "card_rules"), today, params)


def draw_digests(spark: SparkSession, base: str, today: date | None = None,
                 params: Params = DEFAULT) -> DataFrame:
    """Each user's random picks as one message, or the quiet-day notice on Fridays and Saturdays."""
    today = inputs.bot_date(spark, base, today, params)
    return reports.draw_digests(draw_deals(spark, base, params), inputs.users(spark, base), today,
                                params)


def watchlist_digests(spark: SparkSession, base: str) -> DataFrame:
    view = alerts.watchlist_view(inputs.table(spark, base, "watchlists"),
                                 inputs.table(spark, base, "products"), inputs.users(spark, base))
    return reports.watchlist_digests(view, inputs.users(spark, base),
                                     inputs.table(spark, base, "reply_templates"))


def scheduled_alerts(users: DataFrame, watchlists: DataFrame, deals: DataFrame, products: DataFrame,
                     rules: DataFrame, today: date, loaded: bool, params: Params = DEFAULT) -> DataFrame:
    """Digests of subscribed users watching a deal, only after a load and on allowed weekdays."""
    if not loaded or today.isoweekday() in params.quiet_weekdays:
        return users.sparkSession.createDataFrame([], "user_id string, lines int, text string")
    recipients = alerts.alert_recipients(users, watchlists, deals)
    per_user = alerts.user_alerts(users, watchlists, deals, products).join(recipients, "user_id",
                                                                           "left_semi")
    return reports.alert_digests(per_user, rules, today, params)


def alert_outbox(spark: SparkSession, base: str, as_of: date | None = None,
                 params: Params = DEFAULT) -> DataFrame:
    """The daily run's scheduled alerts: run the load for `as_of`, then alert from its deals."""
    from .loading import run_daily_load

    as_of = inputs.run_date(spark, base, as_of)
    result = run_daily_load(spark, base, as_of, params=params)
    loaded = any(r.action == "load" for r in result.plan_rows)
    deals = spark.read.parquet(result.deals_path) if loaded else inputs.stored_deals(spark, base, params)
    products = spark.read.parquet(result.products_path) if loaded else inputs.table(spark, base, "products")
    return scheduled_alerts(inputs.users(spark, base), inputs.table(spark, base, "watchlists"), deals,
                            products, inputs.table(spark, base, "card_rules"), as_of, loaded, params)
