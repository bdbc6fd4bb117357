"""Calendar labels, price labels and the text digests the bot sends.

Digests are built per user with an ordered `collect_list` of that user's lines,
so each message is assembled in one task from rows already reduced to the user.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_label, iso_week, iso_weekday, iso_year, version_date
from ..functions.money import one_decimal
from ..settings import DEFAULT, Params


def snapshot_dates(snapshots: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Distinct effective dates of the snapshot files (version date minus one day)."""
    d = F.date_sub(version_date(F.col("version")), params.publish_lag_days)
    return snapshots.select(d.alias("date")).where(F.col("date").isNotNull()).distinct()


def promo_calendar(dates: DataFrame) -> DataFrame:
    d = F.col("date")
    return dates.select("date", iso_year(d).alias("iso_year"), iso_week(d).alias("iso_week"),
                        day_label(d).alias("day_label"))


def alert_days(dates: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """allowed is false on the quiet weekdays (Friday and Saturday)."""
    quiet = iso_weekday(F.col("date")).isin(*params.quiet_weekdays)
    return dates.select("date", (~quiet).alias("allowed"))


def card_days(dates: DataFrame, rules: DataFrame) -> DataFrame:
    """Days from each date to each store's first card day, looking ahead through Thursday."""
    d = F.col("date")
    horizon = F.pmod(F.lit(4) - iso_weekday(d), F.lit(7))
    ahead = dates.select("date", F.explode(F.sequence(F.lit(0), horizon)).alias("k"))
    ahead = ahead.withColumn("dom", F.dayofmonth(F.date_add(d, F.col("k"))))
    days = rules.select("supermarket", F.col("day_of_month").alias("dom")).distinct()
    hits = ahead.join(days, "dom")
    return hits.groupBy("date", "supermarket").agg(F.min("k").cast("int").alias("days_until"))


def price_label(unit, original, promotion, tolerance: float = DEFAULT.label_tolerance):
    """'$u' when unit and shelf price are within the tolerance, else struck shelf price and promotion."""
    close = F.abs(unit - original) <= F.lit(tolerance).cast("decimal(18,4)")
    struck = F.concat(
        F.lit("<s>$"), one_decimal(original), F.lit("</s> → $"), one_decimal(unit),
        F.lit(" ("), F.coalesce(promotion, F.lit("")), F.lit(")"),
    )
    return F.when(close, F.concat(F.lit("$"), one_decimal(unit))).otherwise(struck)


def price_labels(deals: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return deals.select(
        "sku",
        price_label(F.col("unit_price"), F.col("original_price"), F.col("promotion_en"),
                    params.label_tolerance).alias("label"),
    )


def day_title(as_of: date, count, what: str):
    """First line of a message: the day in the shops' promotion calendar and what follows."""
    d = F.lit(as_of)
    return F.format_string(f"%d week %d, day %d: %d {what}", iso_year(d), iso_week(d), day_label(d), count)


def product_line(*more):
    """'• brand name', further texts, and the product's code as a command that users can tap."""
    return F.concat(F.concat_ws(" ", F.lit("•"), "brand", "name"), *more, F.lit(" /"), F.col("sku"))


def offer(params: Params = DEFAULT):
    label = price_label(F.col("unit_price"), F.col("original_price"), F.col("promotion"), params.label_tolerance)
    return F.concat(F.lit(": "), label, F.lit(", "), F.col("supermarket"))


def card_notes(rules: DataFrame, as_of: date) -> DataFrame:
    """Card-day notes for `as_of`: one row holding one line per store with a card day ahead."""
    spark = rules.sparkSession
    one = spark.createDataFrame([(as_of,)], "date date")
    pct = rules.groupBy("supermarket").agg(F.max("discount_pct").alias("pct"))
    notes = card_days(one, rules).join(pct, "supermarket").select(
        F.struct(
            "supermarket",
            F.format_string(
                "%s: %s%% off with its card %s", F.col("supermarket"), F.col("pct").cast("decimal(10,1)").cast("string"),
                F.when(F.col("days_until") == 0, F.lit("today")).otherwise(F.format_string("in %d days", F.col("days_until"))),
            ).alias("line"),
        ).alias("n")
    )
    return notes.agg(
        F.coalesce(
            F.array_join(F.transform(F.array_sort(F.collect_list("n")), lambda n: n["line"]), "\n"),
            F.lit(""),
        ).alias("notes")
    )


def alert_digests(alerts: DataFrame, rules: DataFrame, as_of: date,
                  params: Params = DEFAULT) -> DataFrame:
    """One message per user with deals: the day, deal lines in position order, card notes."""
    per_user = alerts.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("position", product_line(offer(params)).alias("line")))).alias("items")
    )
    notes = card_notes(rules, as_of).scalar()
    return per_user.select(
        "user_id",
        F.size("items").alias("lines"),
        F.concat_ws("\n", day_title(as_of, F.size("items"), "watched products are cheap"),
                    F.transform("items", lambda i: i["line"]), F.when(notes != "", notes)).alias("text"),
    )


QUIET_NOTICE = {
    "en": "Random picks pause on Fridays and Saturdays while prices update.",
    "zh": "逢週五六更新價格，暫停隨機推介。",
}


def draw_digests(draws: DataFrame, users: DataFrame, as_of: date,
                 params: Params = DEFAULT) -> DataFrame:
    """Random picks per user with statistics; on quiet weekdays each user gets the notice instead."""
    if as_of.isoweekday() in params.quiet_weekdays:
        notice = F.when(F.col("display_language") == "en", F.lit(QUIET_NOTICE["en"])).otherwise(
            F.lit(QUIET_NOTICE["zh"]))
        return users.select("user_id", F.lit(0).alias("lines"), notice.alias("text"))
    known = F.format_string(
        "\n  in %d days: %s to %s, mean %s, deviation %s", F.col("frequency"), one_decimal(F.col("q0_price")),
        one_decimal(F.col("q4_price")), one_decimal(F.col("average_price")),
        F.coalesce(one_decimal(F.col("std_price")), F.lit("unknown")),
    )
    line = F.concat(product_line(offer(params)), known)
    per_user = draws.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("sku", line.alias("line")))).alias("items")
    )
    return per_user.select(
        "user_id", F.size("items").alias("lines"),
        F.concat_ws("\n", day_title(as_of, F.size("items"), "random picks"),
                    F.transform("items", lambda i: i["line"])).alias("text"),
    )


def watchlist_digests(view: DataFrame, users: DataFrame, templates: DataFrame) -> DataFrame:
    """One message per registered user: watched items in order, or the empty-list text."""
    per_user = view.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("position", product_line().alias("line")))).alias("items")
    )
    empty = templates.where((F.col("command") == "/list") & (F.col("status") == "empty")).select(
        F.col("language").alias("display_language"), F.col("template").alias("fallback")
    ).dropDuplicates(["display_language"])
    j = users.select("user_id", "display_language").join(per_user, "user_id", "left").join(
        empty, "display_language", "left"
    )
    body = F.concat_ws("\n", F.format_string("%d products on your list:", F.size("items")),
                       F.transform("items", lambda i: i["line"]))
    return j.select(
        "user_id",
        F.coalesce(F.size("items"), F.lit(0)).alias("lines"),
        F.when(F.col("items").isNotNull(), body).otherwise(F.col("fallback")).alias("text"),
    ).withColumn("lines", F.when(F.col("lines") < 0, 0).otherwise(F.col("lines")))


def price_trends(series: DataFrame, deals: DataFrame, products: DataFrame) -> DataFrame:
    """Chart data: daily minimum, the target line, day count and both-language names."""
    j = series.join(deals.select("sku", "bid_price", "frequency"), "sku").join(
        products.select("sku", "brand_en", "brand_zh", "name_en", "name_zh"), "sku", "left"
    )
    return j.select("sku", "effective_date", "price", "bid_price", "frequency",
                    "brand_en", "brand_zh", "name_en", "name_zh")
