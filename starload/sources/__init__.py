"""Readers and writers for incoming CSV files and for folder, catalog and JDBC tables."""
