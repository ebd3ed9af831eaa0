"""quotewatch: daily stock-quote analytics on Apache Spark.

The library validates raw quote feeds, builds per-symbol 30-day bars and
7-day price-range alerts, attaches company names, keeps a keyed bar table
up to date, formats alert and report text, and runs the same logic as
Structured Streaming jobs.  Every operator is a DataFrame -> DataFrame
function built from Spark's own expressions, so batch tables and streams
share one definition.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
