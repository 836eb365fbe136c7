"""citylens: Spark jobs and reports over city enforcement records.

Parking tickets, housing-code violations and construction violations are read
as Spark DataFrames, filtered, aggregated and reshaped into report panels with
built-in Spark expressions only.  Every public query is a lazy DataFrame; the
caller decides when to run it and where to write it.
"""

__version__ = "0.1.0"
