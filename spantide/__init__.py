"""spantide: analytics over the execution traces of AI agents, on Spark.

Spans, trace summaries, ingest envelopes, export files, call logs and request
logs are read as DataFrames, resolved to their current versions, rolled up into
traces and aggregated into the statistics an observability dashboard shows.
"""

__version__ = "0.1.0"
