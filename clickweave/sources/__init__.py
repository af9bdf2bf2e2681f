"""Readers: Parquet tables, text files, CSV click files, broker records, generators."""
