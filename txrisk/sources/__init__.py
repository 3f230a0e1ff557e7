"""Readers and writers for Parquet tables, CSV deliveries, feature files and JSON documents."""
