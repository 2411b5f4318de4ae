"""Unsupervised anomaly detectors and their voting ensemble.

Each detector takes ``points``: one row per debit with ``entry_id``, ``account_id`` and the standardised
feature vector ``point``. Lower scores are more anomalous, and about 5% of all rows are flagged.
"""
