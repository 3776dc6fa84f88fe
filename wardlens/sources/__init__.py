"""Readers and writers for Parquet and CSV tables, directory trees, images and job outputs."""
