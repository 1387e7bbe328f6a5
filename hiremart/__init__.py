"""hiremart: a Spark-native job-market warehouse and analytics library.

Every operator is a function over Spark DataFrames.  The package is split into

* ``sources``   - declared schemas, table readers and file connectors,
* ``functions`` - column expressions (dates, text lists, bands, rounding),
* ``operators`` - generic table operators (numbering, windows, merges,
  storage, quality checks, text lines),
* ``plans``     - the job-market pipelines and analyses built from them,
* ``streaming`` - Structured Streaming jobs that keep tables current.
"""

__version__ = "0.1.0"
