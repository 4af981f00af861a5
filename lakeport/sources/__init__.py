"""Readers of the raw inputs (Parquet landing tables, delimited files, label
text, binary SAS files) and writers of lake tables."""

from lakeport.sources.raw import read_csv, read_source, register_views, source_path
from lakeport.sources.sinks import path_exists, read_table, refresh_periods, write_table

__all__ = ["read_csv", "read_source", "register_views", "source_path", "path_exists", "read_table", "refresh_periods", "write_table"]
