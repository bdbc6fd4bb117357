"""Message assembly (replies and digests) against plain Python built from the same rows."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from shelfprice.operators import reports as R

TEMPLATE_SCHEMA = "command string, language string, status string, template string"
ALERT_SCHEMA = ("user_id string, sku string, supermarket string, promotion string, "
                "original_price decimal(18,4), unit_price decimal(18,4), brand string, name string, "
                "position int")


def _named(brand, name):
    return " ".join(x for x in (brand, name) if x)


def test_watchlist_digest_lists_items_in_order_or_the_empty_text(spark):
    # Made-up users, watch rows and templates; user "3" watches nothing.
    view = [("1", "B2", "bb", "nb", 2), ("1", "A1", None, "na", 1), ("1", "A1", None, "na", 3),
            ("2", "C3", "bc", "nc", 1)]
    users = [("1", "en"), ("2", "zh"), ("3", "zh")]
    templates = [("/list", "en", "empty", "Nothing yet."), ("/list", "zh", "empty", "空的。")]
    got = {r.user_id: (r.lines, r.text) for r in R.watchlist_digests(
        spark.createDataFrame(view, "user_id string, sku string, brand string, name string, position int"),
        spark.createDataFrame(users, "user_id string, display_language string"),
        spark.createDataFrame(templates, TEMPLATE_SCHEMA)).collect()}
    want = {}
    for uid, lang in users:
        rows = sorted((r for r in view if r[0] == uid), key=lambda r: r[4])
        if rows:
            lines = [f"• {_named(brand, name)} /{sku}" for _, sku, brand, name, _ in rows]
            want[uid] = (len(rows), "\n".join([f"{len(rows)} products on your list:", *lines]))
        else:
            want[uid] = (0, dict(((l, t) for c, l, s, t in templates))[lang])
    assert got == want


def _one_decimal(x):
    return str(Decimal(x).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def _label(unit, original, promotion):
    if abs(unit - original) <= Decimal("0.1"):
        return f"${_one_decimal(unit)}"
    return f"<s>${_one_decimal(original)}</s> → ${_one_decimal(unit)} ({promotion or ''})"


def _title(d, count, what):
    year, week, weekday = d.isocalendar()
    return f"{year} week {week}, day {(weekday + 1) % 7}: {count} {what}"


def test_alert_digest_text(spark):
    # Made-up alert rows and card rules: one store's card day is today, one's in two days, one's too late.
    d = Decimal
    alerts = [("1", "B2", "AEON", "2 for $30", d("20.0000"), d("15.0000"), "bb", "nb", 2),
              ("1", "A1", "AEON", None, d("9.9500"), d("9.9000"), None, "na", 1),
              ("2", "C3", "WELLCOME", "50% off", d("10.0500"), d("5.0250"), "bc", "nc", 1)]
    as_of = date(2025, 6, 22)
    rules = spark.createDataFrame([("AEON", 22, 5.0), ("WATSONS", 24, 8.0), ("JASONS", 30, 9.0)],
                                  "supermarket string, day_of_month int, discount_pct double")
    notes = ["AEON: 5.0% off with its card today", "WATSONS: 8.0% off with its card in 2 days"]
    got = {r.user_id: (r.lines, r.text) for r in R.alert_digests(
        spark.createDataFrame(alerts, ALERT_SCHEMA), rules, as_of).collect()}
    want = {}
    for uid in ("1", "2"):
        rows = sorted((a for a in alerts if a[0] == uid), key=lambda a: a[8])
        lines = [f"• {_named(brand, name)}: {_label(unit, orig, promo)}, {store} /{sku}"
                 for _, sku, store, promo, orig, unit, brand, name, _ in rows]
        want[uid] = (len(rows), "\n".join([_title(as_of, len(rows), "watched products are cheap"), *lines, *notes]))
    assert got == want


def test_draw_digest_notice_on_quiet_days_and_sku_order_otherwise(spark):
    # Made-up draws and users.
    draws = spark.createDataFrame(
        [("1", "B2", "AEON", None, 10.0, 10.0, 3, 11.0, 0.5, 9.5, 12.0, "bb", "nb"),
         ("1", "A1", "AEON", None, 5.0, 5.0, 2, 5.5, None, 5.0, 6.0, "ba", "na")],
        "user_id string, sku string, supermarket string, promotion string, original_price double, "
        "unit_price double, frequency int, average_price double, std_price double, q0_price double, "
        "q4_price double, brand string, name string")
    users = spark.createDataFrame([("1", "en"), ("2", "zh")], "user_id string, display_language string")
    friday = date(2025, 6, 20)
    quiet = {r.user_id: (r.lines, r.text) for r in R.draw_digests(draws, users, friday).collect()}
    assert quiet == {"1": (0, R.QUIET_NOTICE["en"]), "2": (0, R.QUIET_NOTICE["zh"])}
    sunday = date(2025, 6, 22)
    rows = {r.user_id: (r.lines, r.text) for r in R.draw_digests(draws, users, sunday).collect()}
    assert set(rows) == {"1"} and rows["1"][0] == 2
    assert rows["1"][1].split("\n") == [
        _title(sunday, 2, "random picks"),
        "• ba na: $5.0, AEON /A1", "  in 2 days: 5.0 to 6.0, mean 5.5, deviation unknown",
        "• bb nb: $10.0, AEON /B2", "  in 3 days: 9.5 to 12.0, mean 11.0, deviation 0.5"]
