"""Batch operators over records, cursors and tables. Most take and return DataFrames."""
