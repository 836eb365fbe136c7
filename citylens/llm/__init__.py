"""Operators that prepare training data: deduplication, quality, mixing,
packing, archives, chat formatting and exact vector search.

Every operator takes and returns DataFrames.  The functions named ``*_job``
take a Spark session and a source folder and apply one operator to its whole
table.
"""
