"""Continuous refresh with Structured Streaming: bronze to silver, silver to gold and alerts,
cards to bronze, and running counts of arrivals."""
