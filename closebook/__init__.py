"""End-of-day equity and ETF market data pipelines on Spark, from raw feed payloads to research-ready features."""

__version__ = "0.1.0"
