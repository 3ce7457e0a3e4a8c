"""Sinks: time-series protocol batches, bulk index requests, JDBC appends, a file-backed document
index and chunked Parquet tables.  Request bodies are cut on executors, one partition at a time."""
