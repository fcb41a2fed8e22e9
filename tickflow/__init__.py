"""tickflow: stock-market data pipelines as composable Spark DataFrame functions.

The package ingests vendor listings, index membership, quote boards, minute bars
and trades; loads them without duplicates; decodes change-data-capture streams
into a Parquet lake; compacts that lake to the latest row per key; resamples
trades into open-high-low-close-volume bars; and delivers results to files or
JDBC tables, in batch or with Structured Streaming.

Layout:
  functions/  column expressions (time conversion, price decoding, envelopes)
  sources/    readers for the landed tables, files, JDBC and streams
  sinks/      writers for Parquet, CSV, JSON and JDBC targets
  operators/  reusable DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming jobs (landing, delivery, live state)
"""

__version__ = "0.1.0"
