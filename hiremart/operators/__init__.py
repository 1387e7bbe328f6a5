"""Generic table operators over Spark DataFrames (no job-schema knowledge)."""
