"""Rank securities from daily price panels with Spark: features, models, blends and backtests."""

__version__ = "0.1.0"
