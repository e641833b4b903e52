"""pitlane: regularized linear regression and race-data preparation on Spark.

The package is organised the way a data team reads a job:

* ``sources``   -- reading the raw tables and writing results (run tables,
  merged tables, CSV artifacts, saved models).
* ``functions`` -- column expressions: lenient number parsing, lap-time and
  duration text, race start instants, hashing for reproducible splits.
* ``operators`` -- DataFrame-to-DataFrame building blocks: cleaning,
  profiling, splits, moment aggregation, elastic-net fitting, scoring,
  tuning, lap-feed reduction, run-record reduction.
* ``plans``     -- complete jobs that read the tables from a folder and
  return one result DataFrame each.
* ``streaming`` -- Structured Streaming versions of the feed merges.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
