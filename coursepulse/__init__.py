"""coursepulse: engagement, log and text analytics for an online course platform, on Spark.

Every job is a function from DataFrames to a lazy DataFrame, written with the
DataFrame API so that Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial aggregation, and adaptive execution splits skewed
partitions at run time.  The caller owns the session and chooses the action.

Subpackages:

* ``sources``   -- declared table schemas, readers and writers for files.
* ``functions`` -- column expressions: UTC calendar parts, log-time parsing,
  tokenizing, level normalization and completion scoring.
* ``operators`` -- reusable multi-step operators: salted counts, top-k per
  group, sessionizing, near-duplicate detection, connected components,
  keyed merges.
* ``plans``     -- the reports and jobs themselves, one function per query.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
