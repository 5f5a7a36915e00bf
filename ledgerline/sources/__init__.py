"""Readers and writers: landed lines, catalog labels, CRM feeds, CSV and Parquet sinks, catalog publishing."""
