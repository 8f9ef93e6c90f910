"""Classifiers: training on Spark, persistence, scoring and explanation."""
