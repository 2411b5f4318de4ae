"""Column expressions shared by the operators: money, text, dates, statistics and keyword rules."""
