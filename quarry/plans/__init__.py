"""Whole jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults of the report it produces, reads the tables it needs from
``tables_dir`` and returns a DataFrame.  Jobs that export files write below
the session's checkpoint folder unless given an ``output_dir``.
"""
