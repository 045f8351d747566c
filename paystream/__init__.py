"""paystream: payment anomaly detection as Spark DataFrame jobs.

The package turns raw payment data (a landing table, staged JSON files and a
payment-event topic) into windowed features, statistical anomaly signals,
response actions and plain-language alerts. Every operator is a
``DataFrame -> DataFrame`` function, so the same rules serve batch backfills
and Structured Streaming.
"""

__all__ = ["session"]
