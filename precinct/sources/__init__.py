"""Readers and writers: raw tables, CSV-line ingestion, catalog tables, JDBC."""
