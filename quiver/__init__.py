"""Similarity search over tables of embedding vectors, built on Spark DataFrames."""

__version__ = "0.1.0"
