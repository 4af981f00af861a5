"""lakeport: a PySpark engine that turns raw travel-arrival records and their
lookup files into a checked, query-ready dimensional lake, plus analytic,
profiling, code-list and streaming jobs over it.

Every operator takes and returns DataFrames or Columns; only sources, sinks and
the check enforcer trigger Spark actions.
"""

__all__ = ["schemas"]
