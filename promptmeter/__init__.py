"""promptmeter: usage-telemetry analytics for AI coding assistants on Spark.

Raw log batches (a log subscription's JSON envelopes) and an employee directory
go in; typed warehouse tables, dashboard metrics, forecasts, data-quality
reports and streaming aggregates come out, all as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
