"""Inputs: Parquet tables, the HTML page parse job, catalog export files."""
