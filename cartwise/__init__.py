"""cartwise: shopper-behaviour analytics on Apache Spark.

Every job is a pure function from DataFrames to a DataFrame, built from
Spark's own column expressions so that Catalyst can prune, push down and
code-generate the whole plan.  Sub-packages:

- ``sources``   typed readers for Parquet and CSV inputs, text sinks, merges
- ``functions`` reusable column expressions (day codes, packed entries, text)
- ``operators`` filters, joins, aggregates, top-k, sketches and ML steps
- ``plans``     the end-to-end jobs (leaderboards, demographics, features ...)
- ``streaming`` Structured Streaming versions of the log jobs
"""

__version__ = "0.1.0"
