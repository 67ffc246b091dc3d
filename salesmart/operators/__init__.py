"""Distributed building blocks that Spark does not ship as one call.

Global running totals and order statistics, quintile scoring, checked
broadcasts, an isolation forest, multi-start K-Means and a seasonal
forecasting model.
"""
