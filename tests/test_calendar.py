from datetime import date

from shelfprice.operators import reports as R

# (date, iso year, iso week, day label, scheduled alerts, days to WELLCOME card day, to PARKNSHOP)
CASES = [
    (date(2025, 6, 19), 2025, 25, 5, True, None, None),
    (date(2025, 6, 20), 2025, 25, 6, False, 3, 2),
    (date(2025, 6, 21), 2025, 25, 0, False, 2, 1),
    (date(2025, 6, 22), 2025, 25, 1, True, 1, 0),
    (date(2025, 6, 23), 2025, 26, 2, True, 0, None),
    (date(2024, 12, 30), 2025, 1, 2, True, None, 3),
]


def _dates(spark):
    return spark.createDataFrame([(c[0],) for c in CASES], "date date")


def test_calendar(spark):
    got = {r.date: r for r in R.promo_calendar(_dates(spark)).collect()}
    for d, y, w, label, *_ in CASES:
        assert (got[d].iso_year, got[d].iso_week, got[d].day_label) == (y, w, label)


def test_alert_days(spark):
    got = {r.date: r.allowed for r in R.alert_days(_dates(spark)).collect()}
    for d, _, _, _, allowed, *_ in CASES:
        assert got[d] == allowed


def test_card_days(spark):
    rules = spark.createDataFrame(
        [("WELLCOME", 3, 8.0), ("WELLCOME", 13, 8.0), ("WELLCOME", 23, 8.0),
         ("PARKNSHOP", 2, 8.0), ("PARKNSHOP", 12, 8.0), ("PARKNSHOP", 22, 8.0)],
        "supermarket string, day_of_month int, discount_pct double")
    got = {(r.date, r.supermarket): r.days_until for r in R.card_days(_dates(spark), rules).collect()}
    for d, *_, wellcome, parknshop in CASES:
        assert got.get((d, "WELLCOME")) == wellcome
        assert got.get((d, "PARKNSHOP")) == parknshop


def test_price_labels(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [(Decimal("12.25"), Decimal("12.30"), "x"), (Decimal("10"), Decimal("20"), "$30 for 2")],
        "unit_price decimal(18,4), original_price decimal(18,4), promotion_en string")
    got = [r.l for r in df.select(R.price_label(F.col("unit_price"), F.col("original_price"),
                                                F.col("promotion_en")).alias("l")).collect()]
    assert got == ["$12.3", "<s>$20.0</s> → $10.0 ($30 for 2)"]
