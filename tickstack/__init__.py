"""tickstack: intraday market-data ingestion and analytics on Apache Spark.

Quote documents are flattened into open/high/low/close/volume bars, published and
consumed as keyed JSON messages, validated and routed into landing and archive
tables, and summarised (daily average volume, returns, volatility, sessions, ...)
with DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["session"]
