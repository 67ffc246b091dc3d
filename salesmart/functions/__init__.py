"""Column expressions shared by the analyses (rounding, division, dates, labels)."""
