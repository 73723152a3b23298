"""candela: a Spark-native pipeline for daily market price bars.

Landed vendor deliveries become a Bronze table (newest delivery per ticker and
day, adjusted for splits and dividends), Silver adds returns, moving averages,
RSI and MACD, Gold holds per-ticker summaries and model features, and the
report and model jobs answer dashboard requests and train a next-day direction
classifier.  Every step is a DataFrame
transformation that Spark plans, partitions and shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
