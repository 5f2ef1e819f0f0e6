"""Readers and writers: Parquet inputs, raw pages, CSV, table sets, downloads."""
