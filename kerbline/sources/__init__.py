"""Readers and writers: CSV files, the Parquet lake, catalog tables, databases and topics."""
