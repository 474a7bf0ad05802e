"""ridewire: taxi-ride stream analytics on Spark DataFrames, SQL and Structured Streaming.

Rides arrive as JSON messages on a topic, as headerless CSV files, as string-typed
staging records or as a landed typed table.  The package decodes and validates them,
enriches them with processing time and map-grid cells, aggregates them by taxi, cell
and event-time window, and publishes the results.  Every operator is a function from
DataFrame to DataFrame, so the same code serves batch tables and streams.

Layout:
  functions/  column expressions: grid and geofence math, text and time parsing
  sources/    topic, CSV-line and table readers and writers
  operators/  decoding, enrichment, aggregation, ordered scans, event-time replay,
              rankings, graphs, models
  plans/      named jobs over a folder of tables, each returning a DataFrame
  streaming/  Structured Streaming jobs with checkpoints and exactly-once sinks
"""

__version__ = "0.1.0"
