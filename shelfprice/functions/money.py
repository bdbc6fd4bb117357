"""Price parsing, rounding and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(18,4)"


def parse_price(text: Column) -> Column:
    """First run of ASCII digits and dots as a decimal; 0 when null, absent or not a number.

    So "$19.90" is 19.9, "--" is 0, "1,299.00" is 1 and "1.2.3" is 0.
    """
    run = F.regexp_extract(F.coalesce(text, F.lit("")), r"[0-9.]+", 0)
    return F.coalesce(run.try_cast(PRICE), F.lit(0).cast(PRICE))


def round4(x: Column) -> Column:
    """Half-up rounding of a double to four decimals, as a price."""
    return (F.floor(x * F.lit(10000.0) + F.lit(0.5)) / F.lit(10000.0)).cast(PRICE)


def one_decimal(x: Column) -> Column:
    """Text of a decimal with one decimal place, rounded half up on the decimal value."""
    return F.round(x.cast(PRICE), 1).cast("decimal(19,1)").cast("string")
