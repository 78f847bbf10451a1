"""Readers with declared schemas: Parquet tables, CSV extracts, nested JSON records, JDBC tables."""
