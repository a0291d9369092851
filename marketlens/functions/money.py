"""Money helpers: exact decimal rounding of doubles and two-decimal amount text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: Dekker's constant that splits a double into two 26-bit halves.
_SPLITTER = 134217729.0


def round_exact(x: Column, digits: int = 4) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value, halves to even.

    ``y = x * 10**digits`` is rounded in floating point; Dekker's split gives
    the exact rounding error ``e`` of that product, so a ``y`` that lands on a
    half is sent the way the exact product lies: the double nearest 3/160 is
    just below 0.01875 and gives 0.0187, while 1/160 gives 0.0063.  Exact
    halves go to even, as ``rint`` does.  The scale must be exactly
    representable with few bits, hence the limit on ``digits``.
    """
    if not 0 <= digits <= 8:
        raise ValueError("digits must be between 0 and 8")
    scale = float(10 ** digits)
    y = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    high = c - (c - x)
    err = (high * F.lit(scale) - y) + (x - high) * F.lit(scale)
    half = (y - F.floor(y)) == F.lit(0.5)
    rounded = (F.when(half & (err > 0), F.ceil(y).cast("double"))
               .when(half & (err < 0), F.floor(y).cast("double"))
               .otherwise(F.rint(y)))
    return rounded / F.lit(scale)


def cofinancing_rate(my_price: Column | str, shelf_price: Column | str, digits: int = 4) -> Column:
    """``(my_price - shelf_price) / my_price`` rounded to four places; null when my_price is 0."""
    my = F.col(my_price) if isinstance(my_price, str) else my_price
    shelf = F.col(shelf_price) if isinstance(shelf_price, str) else shelf_price
    ratio = F.try_divide(F.try_subtract(my, shelf).cast("double"), my.cast("double"))
    return F.when(my != 0, round_exact(ratio, digits))


def amount_text(amount: Column | str) -> Column:
    """Decimal amount as text with exactly two decimals: 1299 gives ``"1299.00"``."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.cast("decimal(18,2)").cast("string")
