"""Structured Streaming jobs: bronze ingest, silver and gold refinement, corrections,
quality counts and model scoring.  Each query has its own checkpoint, runs
``availableNow`` to drain its input (or a processing-time trigger for a
long-running deployment), and only the queries a job starts are stopped."""
