"""Readers and writers for mail (Avro, JSON, text and Parquet) and job output tables."""
