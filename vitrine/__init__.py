"""vitrine: competitor price analytics on Spark.

Offers captured from online stores land in a bronze table as raw text, are
cleaned into a numeric silver table, and are summarised per search term and
day into a gold table. Pricing rules compare the user's own price with the
market and raise repricing alerts. Every job is a DataFrame plan that covers
all search terms at once.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
