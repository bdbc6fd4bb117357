"""Schemas, seeds and integrity checks of the stored tables.

Parquet has no keys, so the primary-key, foreign-key and length rules of the
table definitions are checked as one aggregate job instead of on every insert.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd
from ..settings import SEED_STORES


def conform_price_history(history: DataFrame, load_time) -> DataFrame:
    """Typed price rows (DATE, decimals) with created_at kept, or the load time when null."""
    audit = F.coalesce(F.col("created_at").cast("timestamp"), F.lit(load_time).cast("timestamp"))
    return history.select(
        F.col("sku").cast("string"),
        parse_ymd(F.col("effective_date").cast("string")).alias("effective_date"),
        F.col("supermarket").cast("string"),
        F.col("promotion_en").cast("string"),
        F.col("promotion_zh").cast("string"),
        F.col("original_price").cast("decimal(18,4)"),
        F.col("unit_price").cast("decimal(18,4)"),
        audit.alias("created_at"),
    )


def seed_stores(stores: DataFrame) -> DataFrame:
    """Stored stores unchanged plus each standard store not yet present."""
    spark = stores.sparkSession
    seed = spark.createDataFrame(SEED_STORES, "supermarket string, preference double")
    old = stores.select("supermarket", F.col("preference").cast("double"))
    return old.unionByName(seed.join(old.select("supermarket"), "supermarket", "left_anti"))


def _counts(table: str, df: DataFrame, rules: dict) -> DataFrame:
    """One pass over `df`: each named condition counted, then one (table, rule, n) row per rule."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("n"))
                      for name in rules])
    return agg.select(F.lit(table).alias("table"), F.explode(pairs).alias("r")).select(
        "table", "r.rule", "r.n")


def _with_refs(df: DataFrame, col: str, ref: DataFrame, ref_col: str) -> DataFrame:
    """Adds `_in_<col>`: whether the value exists in the referenced key column."""
    keys = ref.select(F.col(ref_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return df.join(keys.withColumn(f"_in_{col}", F.lit(True)), col, "left")


def constraint_violations(products: DataFrame, stores: DataFrame, users: DataFrame,
                          history: DataFrame, watchlists: DataFrame,
                          omissions: DataFrame) -> DataFrame:
    """(table, rule, n) for every broken rule with n > 0; one aggregate pass per table."""

    def too_long(col, limit):
        return F.char_length(F.col(col).cast("string")) > limit

    def orphan(col):
        return F.col(col).isNotNull() & F.col(f"_in_{col}").isNull()

    parts = []
    for name, df, key, lengths in (
        ("products", products, "sku", {"sku": 20}),
        ("supermarkets", stores, "supermarket", {"supermarket": 10}),
        ("chat_users", users, "user_id", {"display_language": 2, "is_subscribed": 1}),
    ):
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_c"),
            *[F.count_if(too_long(c, n)).alias(f"_len_{c}") for c, n in lengths.items()])
        agg = per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_c"))), F.lit(0)).alias("pk_null"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("_c") - 1)), F.lit(0)).alias("pk_duplicate"),
            *[F.coalesce(F.sum(f"_len_{c}"), F.lit(0)).alias(f"len_{c}") for c in lengths],
        )
        names = ["pk_null", "pk_duplicate", *[f"len_{c}" for c in lengths]]
        pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("n")) for n in names])
        parts.append(agg.select(F.lit(name).alias("table"), F.explode(pairs).alias("r"))
                     .select("table", "r.rule", "r.n"))

    h = _with_refs(_with_refs(history, "sku", products, "sku"), "supermarket", stores, "supermarket")
    parts.append(_counts("price_history", h, {
        "fk_sku": orphan("sku"), "fk_supermarket": orphan("supermarket"),
        "len_sku": too_long("sku", 20), "len_supermarket": too_long("supermarket", 10),
        "len_effective_date": too_long("effective_date", 8)}))
    w = _with_refs(_with_refs(watchlists, "sku", products, "sku"), "user_id", users, "user_id")
    parts.append(_counts("watchlists", w, {
        "fk_sku": orphan("sku"), "fk_user_id": orphan("user_id"), "len_sku": too_long("sku", 20)}))
    parts.append(_counts("omission_log", omissions, {"len_omission_date": too_long("omission_date", 8)}))
    return reduce(DataFrame.unionByName, parts).where(F.col("n") > 0)


def log_omissions(omissions: DataFrame, empty_runs: DataFrame) -> DataFrame:
    """Logged omission dates plus the run dates that loaded nothing, one row per date."""
    old = omissions.select(parse_ymd(F.col("omission_date").cast("string")).alias("omission_date"))
    new = empty_runs.select(F.col("run_date").alias("omission_date"))
    return old.unionByName(new).where(F.col("omission_date").isNotNull()).distinct()
