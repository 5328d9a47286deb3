"""Expressions for basket text lines and item arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_basket_line(line: str | Column) -> Column:
    """Items of a basket text line, in written order with repeats.

    Deletes every double quote and square bracket, splits on commas, trims
    spaces from each piece and drops empty pieces, so ``"[A, , B, A]"`` gives
    ``[A, B, A]``.
    """
    pieces = F.split(F.translate(_col(line), '"[]', ""), ",", -1)
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != "")


def item_set(items: str | Column) -> Column:
    """Distinct items sorted ascending by code point."""
    return F.array_sort(F.array_distinct(_col(items)))


def format_basket_line(items: str | Column) -> Column:
    """Renders an item array as one basket text line.

    Items are joined by ``', '``; two or more items are wrapped in double
    quotes, a single item is bare.  Items hold only ASCII letters and digits,
    so nothing needs escaping.
    """
    a = _col(items)
    joined = F.array_join(a, ", ")
    return F.when(F.size(a) >= 2, F.concat(F.lit('"'), joined, F.lit('"'))).otherwise(joined)
