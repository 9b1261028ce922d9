"""Runnable jobs. Each takes a SparkSession and the directory of landed tables and returns a DataFrame."""
