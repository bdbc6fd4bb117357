"""Typed inputs and run dates shared by the jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import commands, deals, planning
from ..settings import DEFAULT, Params, new_run_dir
from ..sources.tables import read_prices, read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def prices(spark: SparkSession, base: str) -> DataFrame:
    return read_prices(spark, base)


def run_date(spark: SparkSession, base: str, as_of: date | None) -> date:
    """The daily run's date: given, or the UTC date of the newest archive listing."""
    if as_of is not None:
        return as_of
    return planning.default_as_of(table(spark, base, "version_listings"))


def bot_date(spark: SparkSession, base: str, today: date | None,
             params: Params = DEFAULT) -> date:
    """The bot's 'today': given, or the day the newest stored prices were loaded."""
    if today is not None:
        return today
    latest = deals.latest_date(prices(spark, base)).first()["latest_date"]
    return latest + timedelta(days=params.freshness_lag_days)


def stored_deals(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    return deals.build_deals(prices(spark, base), table(spark, base, "supermarkets"), params)


def parsed_commands(spark: SparkSession, base: str) -> DataFrame:
    """The message log as parsed commands, written once per job and read back.

    Bot jobs use the commands in several branches; staging them keeps the log's
    scan, de-duplication shuffle and text parsing to one pass.
    """
    scanned, _ = commands.message_scan(table(spark, base, "messages"))
    out = new_run_dir(spark, "commands")
    commands.parse_commands(scanned).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def users(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "chat_users")


def one_date(spark: SparkSession, d: date, name: str = "date") -> DataFrame:
    return spark.range(1).select(F.lit(d).alias(name))
