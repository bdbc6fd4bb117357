"""Bot reads for every user at once: alerts, watchlists, item summaries and random picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import localize
from ..settings import DEFAULT, Params
from .commands import watch_pairs
from .sequence import keyed_prefix_count

STAT_COLUMNS = ["frequency", "average_price", "std_price", "q0_price", "q4_price"]
CATALOG_COLUMNS = ["sku", "language", "supermarket", "promotion", "original_price", "unit_price",
                   *STAT_COLUMNS, "brand", "name"]


def deal_skus(deals: DataFrame) -> DataFrame:
    return deals.where(F.col("is_deal") == "y").select("sku")


def alert_recipients(users: DataFrame, watchlists: DataFrame, deals: DataFrame) -> DataFrame:
    """Subscribed users watching at least one current deal; one row per user."""
    watched = watchlists.select("user_id", "sku").join(deal_skus(deals), "sku", "left_semi")
    return users.where(F.col("is_subscribed") == "y").select("user_id").join(
        watched.select("user_id"), "user_id", "left_semi"
    )


def user_alerts(users: DataFrame, watchlists: DataFrame, deals: DataFrame,
                products: DataFrame) -> DataFrame:
    """Watched SKUs that are deals today, localized, numbered per user by store then SKU."""
    pairs = watch_pairs(watchlists).withColumnRenamed("uid", "user_id")
    j = (
        pairs.join(users.select("user_id", "display_language"), "user_id")
        .join(deals.where(F.col("is_deal") == "y"), "sku")
        .join(products, "sku")
    )
    lang = F.col("display_language")
    out = j.select(
        "user_id", "sku", "supermarket",
        localize(lang, F.col("promotion_en"), F.col("promotion_zh")).alias("promotion"),
        "original_price", "unit_price",
        localize(lang, F.col("brand_en"), F.col("brand_zh")).alias("brand"),
        localize(lang, F.col("name_en"), F.col("name_zh")).alias("name"),
    )
    w = Window.partitionBy("user_id").orderBy("supermarket", "sku")
    return out.withColumn("position", F.row_number().over(w).cast("int"))


def item_summary(plots: DataFrame, users: DataFrame, products: DataFrame,
                 deals: DataFrame) -> DataFrame:
    """Each chart request of a registered user for a SKU with a deals row: target and day count."""
    j = (
        plots.select("seq", F.col("uid").alias("user_id"), F.col("code").alias("sku"))
        .join(users.select("user_id", "display_language"), "user_id")
        .join(products, "sku")
        .join(deals.select("sku", "frequency", "bid_price"), "sku")
    )
    lang = F.col("display_language")
    return j.select(
        "seq", "user_id", "sku", "frequency", "bid_price",
        localize(lang, F.col("brand_en"), F.col("brand_zh")).alias("brand"),
        localize(lang, F.col("name_en"), F.col("name_zh")).alias("name"),
    )


def deal_catalog(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Every current deal in both languages; the two language rows come from one explode."""
    j = deals.where(F.col("is_deal") == "y").join(products, "sku")

    def version(lang: str, suffix: str):
        return F.struct(
            F.lit(lang).alias("language"),
            F.col(f"promotion_{suffix}").alias("promotion"),
            F.col(f"brand_{suffix}").alias("brand"),
            F.col(f"name_{suffix}").alias("name"),
        )

    rows = j.select("*", F.explode(F.array(version("en", "en"), version("zh", "zh"))).alias("v"))
    return rows.select(
        "sku", "v.language", "supermarket", "v.promotion", "original_price", "unit_price",
        *STAT_COLUMNS, "v.brand", "v.name",
    )


def draw_deals(users: DataFrame, catalog: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Up to n distinct random deals per user, from the pool in the user's language.

    The pool is shuffled once by a seeded hash and numbered 0..P-1 per language.
    Each user takes n consecutive numbers from a seeded random start, modulo P,
    and joins them back: n rows per user and one equi-join, never users x deals.
    Every deal is equally likely to be drawn.
    """
    seed = F.lit(params.draw_seed)
    pool = catalog.withColumn("_h", F.pmod(F.xxhash64(seed, F.col("sku")), F.lit(1 << 62)))
    ranked = keyed_prefix_count(pool, ["language"], "_h", params.prefix_slices, out="_r",
                                tiebreak=["sku"])
    ranked = ranked.withColumn("_r", F.col("_r") - 1)
    sizes = ranked.groupBy("language").agg(F.count(F.lit(1)).alias("_p"))
    take = F.least(F.lit(params.n_draws).cast("long"), F.col("_p"))
    slots = (
        users.select("user_id", F.col("display_language").alias("language"))
        .join(sizes, "language")
        .where(F.col("_p") > 0)
        .withColumn("_start", F.pmod(F.xxhash64(seed, F.col("user_id")), F.col("_p")))
        .select("user_id", "language", "_start", "_p",
                F.explode(F.sequence(F.lit(0).cast("long"), take - 1)).alias("_j"))
        .withColumn("_r", F.pmod(F.col("_start") + F.col("_j"), F.col("_p")))
    )
    j = slots.join(ranked, ["language", "_r"])
    return j.select("user_id", *[c for c in CATALOG_COLUMNS if c not in ("language",)])


def watchlist_view(watchlists: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Every watch row (repeats kept), localized and numbered per user in catalog order.

    Repeated rows are counted first (a partial aggregate), so the per-user window
    runs over distinct SKU rows, at most the catalog's size however many repeats
    a user has; each counted row then expands back to its consecutive positions.
    """
    j = watchlists.select("user_id", "sku").join(products, "sku", "left").join(
        users.select("user_id", "display_language"), "user_id", "left"
    )
    lang = F.col("display_language")
    keyed = j.select(
        "user_id", "sku", "department_en", "category_en", "subcategory_en",
        localize(lang, F.col("brand_en"), F.col("brand_zh")).alias("brand"),
        localize(lang, F.col("name_en"), F.col("name_zh")).alias("name"),
    )
    counted = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("user_id").orderBy(
        F.asc_nulls_last("department_en"), F.asc_nulls_last("category_en"),
        F.asc_nulls_last("subcategory_en"), F.asc("sku"), F.asc("brand"), F.asc("name"),
    ).rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1
    placed = counted.withColumn("_first", first.cast("int"))
    return placed.select(
        "user_id", "sku", "brand", "name",
        F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_n").cast("int") - 1))
        .alias("position"),
    )
