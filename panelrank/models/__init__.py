"""Gradient-boosted regression trees: configuration, training on Spark, and model persistence."""
