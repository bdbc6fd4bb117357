"""Daily load jobs: planning, ingest, history upkeep, deals and omissions.

`run_daily_load` keeps its tables under one root folder (see `sources.store`).
Each run is journaled (see `sources.journal`): its plan, priced rows and new items are saved
before any table changes, and every later write can be repeated, so a run that stopped
after any write is completed by its retry, or by the next run, which finishes it first.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date, ymd_text
from ..operators import audit, deals, ingest, planning, promotions, quality
from ..settings import DEFAULT, Params, new_run_dir
from ..sources import archive, journal, sinks, store
from ..sources.tables import ITEM_COLUMNS, PRICE_COLUMNS, table_path
from . import inputs

Snapshots = DataFrame | Callable[[list[str]], DataFrame]  # records, or what gives those of some versions


class UnknownStoreError(RuntimeError):
    """Priced rows name a store missing from the store table; nothing was written."""


@dataclass
class LoadResult:
    root: str
    as_of: date
    plan_rows: list
    deals_path: str
    products_path: str
    metrics: dict = field(default_factory=dict)


# ---------------------------------------------------------------- planning jobs

def listing_versions(spark: SparkSession, base: str) -> DataFrame:
    return planning.listing_versions(inputs.table(spark, base, "version_listings"))


def window_versions(spark: SparkSession, base: str, as_of: date | None = None,
                    params: Params = DEFAULT) -> DataFrame:
    as_of = inputs.run_date(spark, base, as_of)
    return planning.window_versions(inputs.table(spark, base, "version_listings"), as_of, params)


def dedupe_versions(spark: SparkSession, base: str, as_of: date | None = None,
                    params: Params = DEFAULT) -> DataFrame:
    return planning.dedupe_versions(window_versions(spark, base, as_of, params))


def loaded_dates(spark: SparkSession, base: str) -> DataFrame:
    return planning.loaded_dates(inputs.prices(spark, base))


def outstanding_dates(spark: SparkSession, base: str, as_of: date | None = None,
                      params: Params = DEFAULT) -> DataFrame:
    return planning.outstanding_dates(dedupe_versions(spark, base, as_of, params),
                                      loaded_dates(spark, base))


def expired_dates(spark: SparkSession, base: str, as_of: date | None = None,
                  params: Params = DEFAULT) -> DataFrame:
    return planning.expired_dates(loaded_dates(spark, base), dedupe_versions(spark, base, as_of, params))


def freshness_gate(spark: SparkSession, base: str, as_of: date | None = None,
                   params: Params = DEFAULT) -> DataFrame:
    as_of = inputs.run_date(spark, base, as_of)
    return planning.freshness_gate(outstanding_dates(spark, base, as_of, params), as_of, params)


def load_plan(spark: SparkSession, base: str, as_of: date | None = None,
              params: Params = DEFAULT) -> DataFrame:
    as_of = inputs.run_date(spark, base, as_of)
    return planning.load_plan(inputs.table(spark, base, "version_listings"), inputs.prices(spark, base),
                              as_of, params)


def known_skus(spark: SparkSession, base: str) -> DataFrame:
    return inputs.table(spark, base, "products").select("sku").distinct()


# ---------------------------------------------------------------- stored tables

def bootstrap(spark: SparkSession, base: str, root: str) -> None:
    """Start the store from the given tables (once per root). The price history stays where it is."""
    if store.exists(spark, os.path.join(store.path(root, "base"), "_SUCCESS")):
        return
    products = inputs.table(spark, base, "products").select(*ITEM_COLUMNS, "created_at")
    sinks.write_parquet(products, store.path(root, "products"))
    stores = quality.seed_stores(inputs.table(spark, base, "supermarkets"))
    sinks.write_parquet(stores, store.path(root, "supermarkets"))
    omissions = quality.log_omissions(
        inputs.table(spark, base, "omission_log"),
        spark.createDataFrame([], "run_date date"),
    )
    sinks.write_parquet(omissions, store.path(root, "omissions"))
    store.extend_history(spark, root, table_path(base, "price_history"), datetime.now(timezone.utc).replace(tzinfo=None))


def live_prices(spark: SparkSession, root: str) -> DataFrame:
    return store.read_history(spark, root).select(*PRICE_COLUMNS)


def _planned(spark: SparkSession, listings: DataFrame, root: str, run: journal.Run, params: Params,
             grown: list[str] | None) -> DataFrame:
    return journal.step(spark, root, run, "plan", lambda: planning.load_plan(
        listings, live_prices(spark, root), run.as_of, params, grown))


def saved_plan(spark: SparkSession, base: str, root: str, as_of: date, params: Params,
               grown: list[str] | None = None) -> DataFrame:
    """The plan of the unfinished run of `as_of`, or of a new one; saved before it is used."""
    listings = inputs.table(spark, base, "version_listings")
    return _planned(spark, listings, root, journal.begin(spark, root, as_of), params, grown)


def run_daily_load(spark: SparkSession, base: str, as_of: date, root: str | None = None,
                   params: Params = DEFAULT, unknown_stores: str = "quarantine",
                   snapshots: Snapshots | None = None, grown: list[str] | None = None,
                   listings: DataFrame | None = None, request: str | None = None) -> LoadResult:
    """Apply the daily load for `as_of` to the store under `root` (a new one by default).

    Snapshot records come from `snapshots` when given (such as files landed by a stream, or a
    function of the planned versions), else from the `snapshots` table under `base`; archive
    listings likewise. Versions in `grown` have more records than when they were loaded; their
    dates are loaded again. A `request` that was answered before is not loaded again.

    Runs that were stopped are completed first. `unknown_stores` is 'stop' to fail before any write
    when a priced row names a store missing from the store table, or 'quarantine' to set such
    rows aside and load the rest.
    """
    root = root or new_run_dir(spark, "store")
    bootstrap(spark, base, root)
    if listings is None:
        listings = inputs.table(spark, base, "version_listings")
    if snapshots is None:
        snapshots = inputs.table(spark, base, "snapshots")
    for stopped in journal.runs(spark, root):
        if not stopped.finished and (stopped.as_of, stopped.request) != (as_of, request):
            _apply(spark, root, stopped, listings, snapshots, params, unknown_stores, None)
    run = journal.begin(spark, root, as_of, request)
    return _apply(spark, root, run, listings, snapshots, params, unknown_stores, grown)


def _apply(spark: SparkSession, root: str, run: journal.Run, listings: DataFrame, snapshots: Snapshots,
           params: Params, unknown_stores: str, grown: list[str] | None) -> LoadResult:
    """Do what is left of `run`."""
    def step(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return journal.step(spark, root, run, name, build)

    plan = _planned(spark, listings, root, run, params, grown)
    plan_rows = plan.collect()
    loads = [r for r in plan_rows if r.action == "load"]
    expires = [r.effective_date for r in plan_rows if r.action == "expire"]
    folder = os.path.join(store.path(root, "runs"), str(run.number))
    result = LoadResult(root, run.as_of, plan_rows, store.path(root, "deals"), store.path(root, "products"),
                        {"raw_path": f"{folder}/raw", "new_items_path": f"{folder}/new_items"})
    if run.finished:
        return result
    if not loads:
        # A stream has several runs a day; a day that loaded something is no omission.
        loaded = run.request and any(r.loaded for r in journal.runs(spark, root) if r.as_of == run.as_of)
        omissions = spark.read.parquet(store.path(root, "omissions"))
        if not loaded and omissions.where(F.col("omission_date") == F.lit(run.as_of)).isEmpty():
            spark.createDataFrame([(run.as_of,)], "omission_date date").write.mode("append").parquet(
                store.path(root, "omissions"))
        journal.finish(spark, root, run)
        return result

    versions = sorted({r.version for r in loads})

    def records() -> DataFrame:
        source = snapshots(versions) if callable(snapshots) else snapshots
        return ingest.planned_records(source.where(F.col("version").isin(versions)), plan)

    stores = spark.read.parquet(store.path(root, "supermarkets"))
    known = stores.select("supermarket")
    try:
        raw = step("raw", lambda: ingest.raw_price_rows(records()))
        priced = step("priced", lambda: promotions.price_promotions(ingest.clean_prices(raw), params.min_price_ratio))
        unknown = priced.join(known, "supermarket", "left_anti")
        if unknown_stores == "stop" and not unknown.isEmpty():
            raise UnknownStoreError(f"priced rows of {run.as_of} name unknown stores")
        products = spark.read.parquet(store.path(root, "products"))
        new = step("new_items", lambda: ingest.new_items(ingest.snapshot_items(records()), products).select(
            *ITEM_COLUMNS).withColumn("created_at", F.lit(run.started_at).cast("timestamp")))
    except (UnknownStoreError, AnalysisException):  # the input is at fault and no table has changed
        journal.finish(spark, root, run)
        raise
    # Rows without a product code cannot be stored either; they join the quarantine.
    step("quarantine", lambda: unknown.unionByName(priced.where(F.col("sku").isNull())))
    priced = priced.join(known, "supermarket", "left_semi").where(F.col("sku").isNotNull())

    new.join(products.select("sku"), "sku", "left_anti").write.mode("append").parquet(store.path(root, "products"))
    rows = priced.select(*PRICE_COLUMNS).withColumn("created_at", F.lit(run.started_at).cast("timestamp"))
    store.write_dates(rows, root)
    store.record_date_events(spark, root, expires, "drop", run.number)
    store.record_date_events(spark, root, [r.effective_date for r in loads], "restore", run.number)

    history = live_prices(spark, root)
    sinks.write_parquet(deals.build_deals(history, stores, params), store.path(root, "deals"))
    journal.finish(spark, root, run, loaded=True)
    return result


def applied_rows(spark: SparkSession, result: LoadResult) -> DataFrame:
    """One row per plan row of a load, with the number of price rows that the history then has for its date."""
    schema = "effective_date date, version string, action string"
    if not any(r.action == "load" for r in result.plan_rows):
        return spark.createDataFrame([], schema + ", price_rows long")
    rows = [(r.effective_date, r.version, r.action) for r in result.plan_rows]
    loaded = [day for day, _, action in rows if action == "load"]
    counts = live_prices(spark, result.root).where(F.col("effective_date").isin(loaded)).groupBy("effective_date").agg(
        F.count("*").alias("price_rows"))
    return spark.createDataFrame(rows, schema).join(counts, "effective_date", "left").fillna(0, ["price_rows"])


def daily_load(spark: SparkSession, base: str, as_of: date | None = None,
               params: Params = DEFAULT) -> DataFrame:
    """Run the daily load; one row per applied plan row with the date's stored row count."""
    as_of = inputs.run_date(spark, base, as_of)
    return applied_rows(spark, run_daily_load(spark, base, as_of, params=params)).drop("version")


def load_archive_files(spark: SparkSession, listings: str, files: str, base: str, as_of: date | None = None,
                       root: str | None = None, params: Params = DEFAULT) -> DataFrame:
    """Run the daily load on the archive's own JSON files: version lists in the folder `listings` and
    product records in `<files>/<version>.json`. The tables in `base` only start the store.

    The run date is by default that of the newest list. A planned file that is missing ends the run before
    any table changes. Returns effective_date, version, records in the file and stored price_rows of each load.
    """
    lists = sinks.stage(archive.read_manifests(spark, [listings]), new_run_dir(spark, "listings"))
    result = run_daily_load(
        spark, base, as_of or planning.default_as_of(lists), root=root, params=params, listings=lists,
        snapshots=lambda versions: archive.read_snapshots(spark, files, versions))
    rows = applied_rows(spark, result).where("action = 'load'")
    versions = [r.version for r in result.plan_rows if r.action == "load"]
    records = archive.read_snapshots(spark, files, versions).groupBy("version").agg(F.count("*").alias("records"))
    return rows.join(records, "version", "left").select("effective_date", "version", F.coalesce("records", F.lit(0)).alias("records"), "price_rows")


def run_metrics(spark: SparkSession, base: str, as_of: date | None = None,
                params: Params = DEFAULT) -> DataFrame:
    """One row of counts for the daily run on `as_of`; new prices are those stored, not set aside."""
    from ..operators import alerts

    as_of = inputs.run_date(spark, base, as_of)
    result = run_daily_load(spark, base, as_of, params=params)
    versions = [r.version for r in result.plan_rows if r.action == "load"]
    records = inputs.table(spark, base, "snapshots").where(F.col("version").isin(versions or [""]))
    m = result.metrics
    one = spark.range(1)
    if not versions:
        return one.select(F.lit(as_of).alias("as_of"), *[F.lit(0).cast("long").alias(c) for c in (
            "raw_items", "raw_prices", "new_items", "new_prices", "repriced", "recipients")])
    loaded = [r.effective_date for r in result.plan_rows if r.action == "load"]
    stored = live_prices(spark, result.root).where(F.col("effective_date").isin(loaded))
    deals_now = spark.read.parquet(result.deals_path)
    recipients = alerts.alert_recipients(inputs.users(spark, base), inputs.table(spark, base, "watchlists"),
                                         deals_now)
    if as_of.isoweekday() in params.quiet_weekdays:  # nobody is alerted
        recipients = recipients.limit(0)
    return one.select(
        F.lit(as_of).alias("as_of"),
        records.select(F.count(F.lit(1))).scalar().alias("raw_items"),
        spark.read.parquet(m["raw_path"]).select(F.count(F.lit(1))).scalar().alias("raw_prices"),
        spark.read.parquet(m["new_items_path"]).select(F.count(F.lit(1))).scalar().alias("new_items"),
        stored.select(F.count(F.lit(1))).scalar().alias("new_prices"),
        stored.select(F.count_if(F.col("unit_price") != F.col("original_price"))).scalar().alias("repriced"),
        recipients.select(F.count(F.lit(1))).scalar().alias("recipients"),
    )


def expire_prices(spark: SparkSession, base: str, as_of: date | None = None,
                  params: Params = DEFAULT, table: str | None = None) -> DataFrame:
    """Drop the plan's expired dates from the history as a catalog table, and read it back.

    `table` names a table partitioned by effective_date; by default one is made from the given history.
    """
    if table is None:
        root = new_run_dir(spark, "store")
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        store.write_history(quality.conform_price_history(inputs.table(spark, base, "price_history"), now), root)
        table = "price_history_" + root.rsplit("-", 1)[1]
        store.catalog_history(spark, root, table)
    plan = planning.load_plan(inputs.table(spark, base, "version_listings"), spark.table(table),
                              inputs.run_date(spark, base, as_of), params)
    store.drop_dates(spark, table, [r.effective_date for r in plan.where("action = 'expire'").collect()])
    return spark.table(table).select(
        "sku", ymd_text(F.col("effective_date")).alias("effective_date"), "supermarket",
        "promotion_en", "promotion_zh", "original_price", "unit_price",
    )


def conform_price_history(spark: SparkSession, base: str) -> DataFrame:
    """The history in its declared schema, written partitioned by effective_date."""
    root = new_run_dir(spark, "store")
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    store.write_history(quality.conform_price_history(inputs.table(spark, base, "price_history"), now), root)
    return spark.read.schema(store.HISTORY_SCHEMA).parquet(store.path(root, "prices")).select(*PRICE_COLUMNS, "created_at")


def log_omissions(spark: SparkSession, base: str, run_dates: list[date] | None = None,
                  params: Params = DEFAULT) -> DataFrame:
    """Logged omissions plus each run date whose plan loads nothing; written one row per date.

    Run dates default to the days the archive listing was fetched.
    """
    listings = inputs.table(spark, base, "version_listings")
    if run_dates is None:
        runs = listings.select(utc_date(F.col("fetched_at")).alias("run_date")).distinct()
    else:
        runs = spark.createDataFrame([(d,) for d in run_dates], "run_date date")
    empties = planning.runs_without_loads(listings, inputs.prices(spark, base), runs, params)
    out = new_run_dir(spark, "omissions")
    sinks.write_parquet(quality.log_omissions(inputs.table(spark, base, "omission_log"), empties), out)
    return spark.read.parquet(out)


def seed_stores(spark: SparkSession, base: str) -> DataFrame:
    return quality.seed_stores(inputs.table(spark, base, "supermarkets"))


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    def t(name):
        return inputs.table(spark, base, name)

    return quality.constraint_violations(t("products"), t("supermarkets"), t("chat_users"),
                                         t("price_history"), t("watchlists"), t("omission_log"))


def history_audit(spark: SparkSession, base: str) -> DataFrame:
    """Which stored prices are not what the archive has published?"""
    return audit.history_audit(inputs.prices(spark, base), inputs.table(spark, base, "version_listings"),
                               inputs.table(spark, base, "snapshots"))
