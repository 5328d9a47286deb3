"""Expressions over review records: ratings, labels, ids and split buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review, user or business key: 22 URL-safe base64 characters.
ID_PATTERN = r"\A[A-Za-z0-9_-]{22}\z"
# A decimal number, with an exponent or without.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rating(stars: str | Column = "stars") -> Column:
    """The delivered rating as a number: spaces trimmed, read as a decimal.

    Junk such as ``'abc'``, ``'5 stars'`` or ``'4d'`` gives null instead of an error, so
    the expression is safe under ANSI mode.
    """
    trimmed = F.trim(_col(stars))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def valid_rating(stars: str | Column = "stars", low: float = 1.0, high: float = 5.0) -> Column:
    """The parsed rating when it lies in ``[low, high]``, else null."""
    r = parse_rating(stars)
    return F.when(r.between(F.lit(low), F.lit(high)), r)


def sentiment_label(rating: str | Column, threshold: float = 4.0) -> Column:
    """1 when the rating is at least ``threshold``, else 0; null stays null.

    With the default a 3-star review is negative.
    """
    r = _col(rating)
    return F.when(r.isNull(), F.lit(None).cast("int")).otherwise((r >= threshold).cast("int"))


def is_well_formed_id(c: str | Column) -> Column:
    """True when the key is exactly 22 characters of A-Z, a-z, 0-9, '-', '_'."""
    return F.coalesce(_col(c).rlike(ID_PATTERN), F.lit(False))


def split_bucket(key: str | Column, seed: int) -> Column:
    """Hash bucket 0-99 of a key: the first 8 hex digits of md5('<seed>:<key>').

    The bucket depends only on the key and the seed, never on partitioning or
    row order, so a split built on it is reproducible everywhere.
    """
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")
