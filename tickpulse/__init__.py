"""tickpulse: market-trade candles and social-post trends on Spark.

Trades become open/high/low/close/volume candles and posts become mention
counts with lexicon sentiment, per symbol at six calendar grains (minute to
year).  The same DataFrame functions serve batch jobs, Structured Streaming
micro-batches and the dashboard queries that read the stored results.
"""

from tickpulse.schemas import GRAINS, ROLLUP_KEY

__all__ = ["GRAINS", "ROLLUP_KEY"]
