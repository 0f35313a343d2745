"""Readers and writers: Parquet tables, delimited text and workbooks."""
