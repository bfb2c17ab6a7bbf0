"""Whole jobs over a folder of input tables.

Every job takes ``(spark, tables_dir, ...)``, reads the tables it needs with declared
schemas, and returns a DataFrame.  Jobs that persist outputs (indexes, rank vectors,
text files) write them under ``out_dir``, by default a new folder below the session's
checkpoint folder.
"""
