"""Review analytics on Spark.

Operators and jobs over businesses, reviewers and their reviews: cleaning and
de-duplicating review deliveries, liked-restaurant baskets and association
rules, a collaborative-filtering recommender, and a TF-IDF sentiment
classifier.  Every operator is a function from DataFrames to DataFrames (or to
a fitted Spark ML model); none of them creates a session.
"""

__version__ = "0.1.0"
