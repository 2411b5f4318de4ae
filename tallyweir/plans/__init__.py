"""Predefined queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Queries that write tables also take ``output_dir``, which defaults to scratch storage. Queries that
train classifiers take ``max_fit_rows``, the maximum number of labelled rows used to fit one model. The
``sql`` directory holds plain SQL versions of the exact queries, which the tests use as a reference.
"""
