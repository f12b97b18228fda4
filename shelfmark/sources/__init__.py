"""Readers and writers for Parquet extracts, the table store, CSV for BI tools and JDBC databases."""
