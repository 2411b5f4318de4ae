"""Batch jobs that take DataFrames, write their output tables to a warehouse and return the main table."""
