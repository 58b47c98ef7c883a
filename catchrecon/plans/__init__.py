"""Runnable jobs: each takes a Spark session and the folder of source tables,
reads the sources with their fixed schemas and returns (and where the job
says so, writes) its result."""
