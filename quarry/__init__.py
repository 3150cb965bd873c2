"""quarry: batch and streaming analytics over review, order, flight, text and
driver-risk data, written as PySpark DataFrame jobs.

Layout:

* ``quarry.functions`` - column expressions (tokenizers, field parsing, bands).
* ``quarry.sources`` - readers and writers: caret-delimited lines, CSV,
  compressed and archived corpus files, URL fetching, text sinks.
* ``quarry.operators`` - DataFrame-to-DataFrame operators grouped by domain.
* ``quarry.ml`` - the claim-risk model: label indexing, features, PCA, tuning.
* ``quarry.streaming`` - Structured Streaming versions of the running totals.
* ``quarry.plans`` - whole jobs over a folder of Parquet tables, one function
  per job, each taking ``(spark, tables_dir)`` and returning a DataFrame.
"""

__version__ = "0.1.0"
