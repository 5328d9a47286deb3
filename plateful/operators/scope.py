"""Analysis scope and review validity filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateful.functions.reviews import sentiment_label, valid_rating

DEFAULT_CATEGORY = "Restaurants"
DEFAULT_CITY = "Toronto"


def in_category(businesses: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Businesses whose categories contain the term (case-sensitive substring).

    'Restaurant Supplies' does not contain 'Restaurants'; null categories fail.
    """
    return businesses.where(F.col("categories").contains(category))


def scope_businesses(
    businesses: DataFrame, category: str = DEFAULT_CATEGORY, city: str = DEFAULT_CITY
) -> DataFrame:
    """Businesses inside the scope: a category term and a city term, both
    case-sensitive substrings, so 'North Toronto' is in and 'toronto' is out."""
    return in_category(businesses, category).where(F.col("city").contains(city))


def with_valid_rating(reviews: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Reviews whose stars read as a number from 1 to 5, with that number."""
    return reviews.withColumn(rating_col, valid_rating("stars")).where(F.col(rating_col).isNotNull())


def with_label(reviews: DataFrame, rating_col: str = "rating", threshold: float = 4.0) -> DataFrame:
    """Adds the 0/1 sentiment label: 1 from ``threshold`` stars up."""
    return reviews.withColumn("label", sentiment_label(rating_col, threshold))


def votes_complete(reviews: DataFrame, columns: tuple[str, ...] = ("useful", "funny", "cool")) -> DataFrame:
    """Drops a review when any of its vote counts is null."""
    return reviews.dropna(subset=list(columns))
