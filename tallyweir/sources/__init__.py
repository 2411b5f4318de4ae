"""I/O for input tables, result tables, label sheets, saved models and scratch storage."""
