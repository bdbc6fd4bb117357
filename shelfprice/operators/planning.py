"""Load planning: which snapshot versions to load and which stored dates to expire.

The archive listing is tiny, so the plan has at most one row per day of the
window. Every step stays a DataFrame and nothing is collected to build the
plan; the freshness gate is an EXISTS subquery over the outstanding dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd, utc_date, version_date
from ..settings import DEFAULT, Params


def listing_versions(listings: DataFrame) -> DataFrame:
    """Every entry of every listing, in list order, with the effective date it names."""
    rows = listings.select("listing_id", F.posexplode("timestamps").alias("pos", "version"))
    return rows.select(
        "listing_id",
        F.col("pos").cast("int").alias("pos"),
        "version",
        F.date_sub(version_date(F.col("version")), DEFAULT.publish_lag_days).alias("effective_date"),
    )


def current_listing(listings: DataFrame, as_of: date) -> DataFrame:
    """The newest listing fetched on or before `as_of` (UTC), as one row (or none)."""
    eligible = listings.where(utc_date(F.col("fetched_at")) <= F.lit(as_of))
    newest = eligible.agg(
        F.max(F.struct("fetched_at", "listing_id", "timestamps")).alias("l")
    )
    return newest.where(F.col("l").isNotNull()).select("l.listing_id", "l.fetched_at", "l.timestamps")


def window_versions(listings: DataFrame, as_of: date, params: Params = DEFAULT) -> DataFrame:
    """Entries of the current listing dated as_of - window to as_of - 1, with effective dates."""
    entries = current_listing(listings, as_of).select(
        F.posexplode("timestamps").alias("pos", "version")
    )
    vdate = version_date(F.col("version"))
    lo = as_of - timedelta(days=params.window_days)
    hi = as_of - timedelta(days=1)
    kept = entries.where(vdate.between(F.lit(lo), F.lit(hi)))
    return kept.select(
        F.col("pos").cast("int").alias("pos"),
        "version",
        F.date_sub(vdate, params.publish_lag_days).alias("effective_date"),
    )


def dedupe_versions(windowed: DataFrame) -> DataFrame:
    """One version per effective date: the one listed last, not the largest."""
    return windowed.groupBy("effective_date").agg(F.max_by("version", "pos").alias("version"))


def loaded_dates(prices: DataFrame) -> DataFrame:
    """Distinct stored effective dates (typed prices); unparsable dates are ignored."""
    return prices.select("effective_date").where(F.col("effective_date").isNotNull()).distinct()


def outstanding_dates(deduped: DataFrame, loaded: DataFrame) -> DataFrame:
    """Listed dates of the window that are not stored yet."""
    return deduped.join(loaded, "effective_date", "left_anti")


def expired_dates(loaded: DataFrame, deduped: DataFrame) -> DataFrame:
    """Stored dates the windowed listing no longer carries, inside the window or not."""
    return loaded.join(deduped, "effective_date", "left_anti")


def _fresh_rows(outstanding: DataFrame, as_of: date, params: Params) -> DataFrame:
    expected = as_of - timedelta(days=params.freshness_lag_days)
    return outstanding.where(F.col("effective_date") == F.lit(expected))


def freshness_gate(outstanding: DataFrame, as_of: date, params: Params = DEFAULT) -> DataFrame:
    """One row: whether as_of - 2 is outstanding, the condition for loading anything."""
    spark = outstanding.sparkSession
    fresh = _fresh_rows(outstanding, as_of, params).exists()
    return spark.range(1).select(F.lit(as_of).alias("as_of"), fresh.alias("fresh"))


def load_plan(listings: DataFrame, prices: DataFrame, as_of: date,
              params: Params = DEFAULT, grown: list[str] | None = None) -> DataFrame:
    """(effective_date, version, action): 'load' rows pass the gate; 'expire' rows never depend on it.

    Stored dates whose version is in `grown` are loaded again, whatever the gate says.
    """
    deduped = dedupe_versions(window_versions(listings, as_of, params))
    loaded = loaded_dates(prices)
    outstanding = outstanding_dates(deduped, loaded)
    # The gate is an EXISTS subquery: Spark evaluates it once and filters with the
    # result, so no window gathers the outstanding dates into one task.
    fresh = _fresh_rows(outstanding, as_of, params).exists()
    loads = outstanding.where(fresh).select(
        "effective_date", "version", F.lit("load").alias("action")
    )
    if grown:
        again = deduped.where(F.col("version").isin(grown)).join(loaded, "effective_date", "left_semi")
        loads = loads.unionByName(again.select("effective_date", "version", F.lit("load").alias("action")))
    expires = expired_dates(loaded, deduped).select(
        "effective_date", F.lit(None).cast("string").alias("version"), F.lit("expire").alias("action")
    )
    return loads.unionByName(expires)


def runs_without_loads(listings: DataFrame, prices: DataFrame, runs: DataFrame,
                       params: Params = DEFAULT) -> DataFrame:
    """The run dates (column run_date) whose load plan would load nothing, all in one plan.

    Each run takes the newest listing fetched on or before it: an as-of match done
    by ordering runs and listings on one date line and carrying the last listing
    forward. Both inputs hold at most a few rows per day, so that ordering is small.
    """
    line = runs.select(
        F.col("run_date").alias("day"), F.lit(1).alias("kind"), F.col("run_date"),
        F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("long").alias("listing_id"),
        F.lit(None).cast(listings.schema["timestamps"].dataType).alias("timestamps"),
    ).unionByName(listings.select(
        utc_date(F.col("fetched_at")).alias("day"), F.lit(0).alias("kind"),
        F.lit(None).cast("date").alias("run_date"), "fetched_at", "listing_id", "timestamps",
    ))
    upto = Window.orderBy("day", "kind", "fetched_at", "listing_id").rowsBetween(
        Window.unboundedPreceding, 0)
    newest = F.last(F.when(F.col("kind") == 0, F.struct("listing_id", "timestamps")), ignorenulls=True)
    matched = line.withColumn("l", newest.over(upto)).where(F.col("kind") == 1)
    entries = matched.select("run_date", F.explode("l.timestamps").alias("version"))
    vdate = version_date(F.col("version"))
    kept = entries.where(vdate.between(F.date_sub("run_date", params.window_days),
                                       F.date_sub("run_date", 1)))
    dates = kept.select("run_date", F.date_sub(vdate, params.publish_lag_days).alias("effective_date"))
    expected = dates.where(
        F.col("effective_date") == F.date_sub("run_date", params.freshness_lag_days)
    ).join(loaded_dates(prices), "effective_date", "left_anti")
    return runs.select("run_date").join(expected.select("run_date"), "run_date", "left_anti").distinct()


def expire_prices(history: DataFrame, plan: DataFrame) -> DataFrame:
    """Stored rows (as stored) whose parsed date is not expired by the plan; repeats kept."""
    gone = plan.where(F.col("action") == "expire").select(
        F.col("effective_date").alias("_gone")
    )
    parsed = history.withColumn("_d", parse_ymd(F.col("effective_date")))
    kept = parsed.join(gone, parsed["_d"] == gone["_gone"], "left_anti")
    return kept.drop("_d")


def default_as_of(listings: DataFrame) -> date:
    """The run date implied by the data: the UTC date of the newest listing fetch."""
    row = listings.agg(F.max(utc_date(F.col("fetched_at"))).alias("d")).first()
    return row["d"]
