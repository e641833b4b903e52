"""Complete jobs: each takes a Spark session and a folder of Parquet tables and returns one DataFrame.

* ``results_jobs``  -- profiles, audits, previews, features and splits of the raw results lines.
* ``lap_jobs``      -- lap-feed and pit-stop reductions, audits, joins and approximate summaries.
* ``race_jobs``     -- race-start instants, epoch seconds, local wall-clock times, elapsed seconds.
* ``run_jobs``      -- current run records, rankings, comparisons and consistency checks.
* ``model_jobs``    -- fits, predictions, metrics, sweeps, searches, learning curve and error reports.
* ``artifact_jobs`` -- the jobs that also keep what they compute: models, run tables, CSV, merged tables.
* ``stream_jobs``   -- the feed streams run over everything available.

Next to the jobs whose result SQL can state, a constant holds that SQL (DuckDB dialect) for tests.
"""
