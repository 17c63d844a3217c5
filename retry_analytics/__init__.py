"""Spark-native analytics for recovering failed subscription payments.

The package rebuilds every step of a payment-retry ("dunning") system as
DataFrame jobs: enrichment of raw billing tables, time-zone aware features,
candidate retry slots and their scoring, the retry schedule and dispatch
audit, shadow-versus-actual evaluation, model training and backtests.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
