"""Readers for the published datasets, and the Parquet tables that store job output."""
