"""Data quality checks for files, trips, for-hire bases and topics."""
