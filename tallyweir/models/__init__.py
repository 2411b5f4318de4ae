"""Supervised learning: dataset splits, text vectorization, classification, forecasting and evaluation."""
