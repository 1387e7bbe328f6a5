"""Job-market pipelines and analyses built from the generic operators.

Each public job takes ``(spark, base, **params)``, where ``base`` is a
warehouse folder holding ``<table>.parquet`` datasets, and returns a
DataFrame.  The DataFrame-level logic lives in separate functions that take
already loaded tables, so it can be reused on any source.
"""
