"""Text parsers for leaderboard cells, shelf prices, workbook SKUs and product links.

All are Column expressions.  Digits are ASCII only; whitespace inside
amounts may be any Unicode space separator (no-break and narrow no-break
spaces included), a tab or a line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUBLE_SIGN = "₽"
# Whitespace that may separate digit groups in an amount.
AMOUNT_SPACE = r"\p{Zs}\t\n\r\f\x{0B}"
PRODUCT_LINK_MARKER = "shelf.example/product"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line(cell: Column | str, index: int) -> Column:
    """Line ``index`` (0-based) of a cell split on line feeds; null when there is none."""
    return F.get(F.split(_col(cell), "\n"), index)


def split_rank_seller(cell: Column | str) -> tuple[Column, Column]:
    """Position (line 1) and seller name (line 2) of the first leaderboard cell."""
    return line(cell, 0), line(cell, 1)


def parse_ruble_amount(cell: Column | str) -> Column:
    """Whole rubles: the first run of digits and spaces directly before the ruble sign.

    ``'1 234 567 ₽'`` gives 1234567 and ``'1 299,50 ₽'`` gives 50 (the run
    stops at the comma); no run, or a run of spaces only, gives null.
    """
    run = F.regexp_extract(_col(cell), f"([0-9{AMOUNT_SPACE}]+){RUBLE_SIGN}", 1)
    # An empty run casts to null.
    return F.regexp_replace(run, f"[{AMOUNT_SPACE}]", "").try_cast("bigint")


def parse_comma_decimal(cell: Column | str) -> Column:
    """The first run of digits and commas, comma as the decimal point, as a double.

    Signs, dots and spaces end the run: ``'-3,5'`` gives 3.5, ``'12.5'``
    gives 12.0 and ``'1 234,5'`` gives 1.0; ``','`` or ``'1,2,3'`` give null.
    """
    run = F.regexp_extract(_col(cell), "([0-9,]+)", 1)
    # Only digits and points remain, so the cast rejects exactly the non-numbers
    # ("", ".", "1.2.3").
    return F.regexp_replace(run, ",", ".").try_cast("double")


def clean_price(text: Column | str) -> Column:
    """Delete everything but ASCII digits and ``-``, read as a whole number.

    ``'1 299 ₽'`` gives 1299 and ``'1 299,50 ₽'`` gives 129950; an empty
    result or one that is not a number (``'-'``, ``'1-2'``) gives null.
    """
    # Only digits and minus signs remain, so the cast rejects exactly the
    # non-numbers ("", "-", "1-2").
    return F.regexp_replace(_col(text), "[^0-9-]", "").try_cast("bigint")


def normalize_sku(number: Column | str) -> Column:
    """Integer part of a numeric SKU as decimal text: ``1400000123.0`` gives ``"1400000123"``."""
    return _col(number).try_cast("bigint").cast("string")


def first_product_url(hrefs: Column | str, marker: str = PRODUCT_LINK_MARKER) -> Column:
    """First link containing ``marker``; a protocol-relative ``//`` link gains ``https:``."""
    link = F.get(F.filter(_col(hrefs), lambda h: h.contains(marker)), 0)
    return F.when(link.startswith("//"), F.concat(F.lit("https:"), link)).otherwise(link)
